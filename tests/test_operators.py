"""Operators on small rows built here: aggregates, flattening, de-duplication, change folding."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.operators import analytics, changes, dedup, nested, views
from eventfold.plans.accounts import current_accounts
from eventfold.plans.logs import kv_snapshot_table
from eventfold.schemas import ACCOUNT, CHANGE_EVENT, LOG_RECORD, USER_PROFILE


def test_word_count_law(spark):
    lines = spark.createDataFrame([("a b a",), ("",), ("A\ta",), ("  b  ",)], "value string")
    counts = {r.word: r["count"] for r in analytics.word_count(lines).collect()}
    assert counts == {"a": 3, "b": 2, "A": 1}


def _profiles(spark):
    rows = [
        (1, "male", "ua", [(1, "cc"), (3, "bb")]),
        (2, "male", "ub", [(2, "aa"), (3, "bb")]),
        (3, "female", "uc", [(2, "aa")]),
        (4, "female", "ud", [(3, "bb")]),
        (5, "male", "ue", [(1, "cc"), (3, "bb")]),
        (6, "male", "uf", [(2, "aa"), (3, "bb"), (1, "cc")]),
        (7, "male", "uf", [(2, "aa"), (3, "bb"), (1, "cc"), (4, "dd")]),
        (8, "male", "xx", [(2, "aa"), (3, "bb"), (1, "cc"), (4, "dd")]),
        (9, None, None, None),
        (10, " male", "x", []),
        (11, "Male", "y", [(5, None), (5, "e"), (None, "z")]),
    ]
    return spark.createDataFrame(rows, USER_PROFILE)


def test_friend_stats_breaks_ties_by_smallest_uid(spark):
    out = {r.gender: tuple(r[1:]) for r in analytics.friend_stats(_profiles(spark)).collect()}
    assert out["female"] == (2, 2, 1, 3)
    assert out["male"] == (6, 17, 4, 7)
    assert out[None] == (1, 0, 0, 9)
    assert out[" male"] == (1, 0, 0, 10)
    assert out["Male"] == (1, 3, 3, 11)


def test_friend_counts(spark):
    out = {r.uid: (r.friends, r.distinct_friends) for r in analytics.friend_counts(_profiles(spark)).collect()}
    assert out[9] == (0, 0) and out[10] == (0, 0) and out[11] == (3, 1) and out[6] == (3, 3)


def test_flatten_inner_and_outer(spark):
    df = _profiles(spark).withColumnRenamed("name", "user_name")
    fields = {"fid": "fid", "name": "friend_name"}
    inner = nested.flatten_array(df, "friends", fields, ["uid", "gender", "user_name"])
    outer = nested.flatten_array(df, "friends", fields, ["uid", "gender", "user_name"], keep_empty=True)
    assert inner.count() == 22
    assert outer.count() == 24
    assert outer.where("uid = 9").first().position is None
    assert [r.position for r in inner.where("uid = 11").orderBy("position").collect()] == [0, 1, 2]


def test_map_repeats_compare_by_entries(spark):
    schema = "id long, m map<string,string>"
    rows = [(1, {"a": "1", "b": None}), (1, {"b": None, "a": "1"}), (1, None), (1, None), (1, {}), (2, {"a": "1"})]
    out = dedup.drop_exact_repeats(spark.createDataFrame(rows, schema))
    assert out.count() == 4


def test_map_key_stats(spark):
    rows = [({"k": "ab", "n": None},), ({"k": "abc"},), ({"k": "ab"},), (None,), ({},), ({"n": None},)]
    df = spark.createDataFrame(rows, "m map<string,string>")
    out = {r.info_key: tuple(r[1:]) for r in analytics.map_key_stats(df, "m").collect()}
    assert out == {"k": (3, 0, 2, 3), "n": (2, 2, 0, None)}


def _accounts(spark):
    return spark.createDataFrame(
        [(1, "a", 1.0, "active", 10), (2, "b", 2.0, "active", 10), (3, "c", 3.0, "frozen", 10)], ACCOUNT
    )


def test_change_folding_rules(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    feed = [
        (11, "u", 1, t, "a2", None, "active"),  # after-image with a null is kept as given
        (11, "u", 1, t, "a2", None, "active"),  # a replayed copy
        (12, "d", 2, t, None, None, None),
        (11, "u", 2, t, "late", 9.0, "active"),  # older than the delete, arrives later
        (10, "u", 3, t, "same-seq", 5.0, "closed"),  # equal seq: the change beats the snapshot
        (20, "c", 4, t, "new", 4.0, "pending"),
        (21, "d", 4, t, None, None, None),
        (22, "u", 4, t, "back", 4.5, "active"),  # written again after a delete
    ]
    changes_df = spark.createDataFrame(feed, CHANGE_EVENT)
    out = {r.acct_id: tuple(r[1:]) for r in current_accounts(_accounts(spark), changes_df).collect()}
    assert out == {
        1: ("a2", None, "active", 11),
        3: ("same-seq", 5.0, "closed", 10),
        4: ("back", 4.5, "active", 22),
    }


def test_last_write_wins_with_tombstones(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    rows = [
        (b"k", b"v1", "app", 0, 1, t, 0, None),
        (b"k", None, "app", 0, 2, t, 0, None),
        (b"j", b"v1", "app", 0, 3, t, 0, None),
        (b"j", None, "app", 0, 4, t, 0, None),
        (b"j", b"v2", "app", 0, 5, t, 0, None),
        (b"J", b"x", "app", 0, 6, t, 0, None),
        (None, b"y", "app", 0, 7, t, 0, None),
        (b"j", b"v2", "app", 0, 5, t, 0, None),
        (b"k", b"v1", "app", 1, 1, t, 0, None),
    ]
    out = {(r.partition, r.key): (r.value, r.offset) for r in kv_snapshot_table(spark.createDataFrame(rows, LOG_RECORD)).collect()}
    assert out == {(0, "j"): ("v2", 5), (0, "J"): ("x", 6), (1, "k"): ("v1", 1)}


def test_latest_per_key_keeps_whole_payload(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, None), (1, 2, "b")], "k int, s int, v string")
    out = changes.latest_per_key(df, ["k"], ["s"], ["v"]).collect()
    assert [tuple(r) for r in out] == [(1, 3, None)]


def test_computed_columns_never_replace(spark):
    df = spark.createDataFrame([(1, "a")], "f0 int, f1 string")
    with pytest.raises(ValueError):
        views.with_computed_columns(df, {"f0": F.lit(1)})


def test_declared_schema_checked_before_reading(spark):
    df = spark.createDataFrame([(1, "a")], "f0 int, f1 string")
    declared = T.StructType([T.StructField("f0", T.IntegerType()), T.StructField("f2", T.IntegerType())])
    with pytest.raises(ValueError, match="missing column f2"):
        views.declare_physical(df, declared)
    wrong = T.StructType([T.StructField("f0", T.LongType())])
    with pytest.raises(ValueError, match="declared bigint"):
        views.declare_physical(df, wrong)


def test_typed_records_match_by_position(spark):
    df = spark.createDataFrame([("zs", 1, 28)], "name string, id int, age int")
    schema = T.StructType(
        [T.StructField("f0", T.StringType()), T.StructField("f1", T.IntegerType()), T.StructField("f2", T.IntegerType())]
    )
    out = views.to_typed_records(df, schema)
    assert out.columns == ["f0", "f1", "f2"] and tuple(out.first()) == ("zs", 1, 28)


def test_score_mean_is_order_independent(spark):
    rows = [(i, "n", "male" if i % 2 else None, (i * 7 % 1000) / 10) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, name string, gender string, score double")
    a = {r.gender: r.avg_score for r in analytics.score_stats(df).collect()}
    b = {r.gender: r.avg_score for r in analytics.score_stats(df.repartition(7)).collect()}
    assert a == b


@pytest.mark.parametrize("bits", [1, 2, 3, 16])
def test_sequence_gaps_match_brute_force(spark, bits):
    from eventfold.operators.gaps import sequence_gaps

    present = {("a", 0): [0, 1, 2, 5, 6, 7, 8, 15, 16, 17, 30, 30, 31], ("a", 1): [4], ("b", 0): [3, 3, 4, 9]}
    rows = [(t, p, o) for (t, p), offs in present.items() for o in offs]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in sequence_gaps(df, ["topic", "partition"], "offset", bits).collect())
    want = []
    for (t, p), offs in present.items():
        s = sorted(set(offs))
        want += [(t, p, a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1]
    assert got == sorted(want)


@pytest.mark.parametrize("gap_ms", [0, 1, 5, 25])
def test_gap_sessions_match_brute_force(spark, gap_ms):
    import random

    from eventfold.operators.sessionize import gap_sessions

    rng = random.Random(gap_ms)
    rows = [(rng.choice([1, 2, 3, 7, 7, 7]), rng.randint(-40, 200), rng.randint(0, 9)) for _ in range(300)]
    rows += [(9, 5, 1), (9, 5, 2), (9, 10, 0), (9, 11, 0), (9, 22, 4)]
    rows += [(10, t, 1) for t in (-(2**63), -(2**63) + 1, 0, 2**63 - 1)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "t", "v", gap_ms).collect())
    want = []
    for key in sorted({r[0] for r in rows}):
        events = sorted((t, v) for k, t, v in rows if k == key)
        cur = [events[0]]
        for t, v in events[1:]:
            if t - cur[-1][0] > gap_ms:
                want.append((key, cur[0][0], cur[-1][0], len(cur), sum(x[1] for x in cur)))
                cur = []
            cur.append((t, v))
        want.append((key, cur[0][0], cur[-1][0], len(cur), sum(x[1] for x in cur)))
    assert got == sorted(want)
