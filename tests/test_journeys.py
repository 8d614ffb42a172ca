"""Funnels, histories, replayed records and enriched events on small made-up rows, with the laws that they keep."""

import random

from pyspark.sql import functions as F

from eventfold.operators.funnel import step_times
from eventfold.operators.history import with_successor
from eventfold.plans import accounts, logs


def test_steps_are_reached_in_order(spark):
    rng = random.Random(1)
    steps = ["a", "b", "c"]
    rows = [(s, rng.choice([*steps, "other"]), rng.randint(0, 6)) for s in range(40) for _ in range(rng.randint(1, 8))]
    found = step_times(spark.createDataFrame(rows, "s int, step string, t int"), ["s"], "step", "t", steps)
    reached = {r.s: (r.step_0, r.step_1, r.step_2) for r in found.collect()}
    for s in range(40):
        own, best, since = [r for r in rows if r[0] == s], [], -1
        for step in steps:
            times = [t for _, name, t in own if name == step and t >= since and since is not None]
            since = min(times) if times else None
            best.append(since)
            if since is None:
                break
        expected = tuple(best + [None] * (3 - len(best)))
        assert reached.get(s, (None, None, None)) == expected


def test_successors_across_ranges(spark):
    rng = random.Random(2)
    rows = [(k, seq, f"{k}-{seq}") for k in range(5) for seq in rng.sample(range(-50, 1000), 60)]
    found = with_successor(spark.createDataFrame(rows, "k int, seq long, v string"), ["k"], "seq", ["v"], range_bits=4)
    following = {(r.k, r.seq): r.next and tuple(r.next) for r in found.collect()}
    assert len(following) == len(rows)
    for k in range(5):
        own = sorted(r[1:] for r in rows if r[0] == k)
        assert [following[k, seq] for seq, _ in own] == [*own[1:], None]


def test_versions_that_still_hold_are_the_current_accounts(spark, odd):
    current = accounts.cdc_apply(spark, odd).select("acct_id", "name", "balance", "status", F.col("last_seq").alias("seq"))
    held = accounts.account_history(spark, odd).where("next_seq is null").select(current.columns)
    assert current.exceptAll(held).isEmpty() and held.exceptAll(current).isEmpty()


def test_replay_has_every_position_once(spark, odd):
    assert logs.log_replay(spark, odd).count() == logs.log_records_dedup(spark, odd).count()
