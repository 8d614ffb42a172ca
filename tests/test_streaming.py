"""Streaming jobs on small files built here: batches, restarts and replayed batches."""

import datetime as dt
import os
import time
import uuid
from eventfold.session import scratch_path
from tests.oracle import bag


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _log(ms, event="view", guid=1):
    return (guid, "s", event, ms, None)


def _record(key, value, offset, partition=0):
    t = dt.datetime(2026, 3, 2)
    return (key, value, "app", partition, offset, t, 0, None)


def _change(seq, op, acct, name=None, balance=None, status=None):
    return (seq, op, acct, dt.datetime(2026, 3, 2), name, balance, status)


def _drop_last_commit(checkpoint):
    commits = os.path.join(_local(checkpoint), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return last


def test_latest_numbers_are_found_without_sorting(spark):
    from eventfold.sinks.streams import read_latest

    out = scratch_path(spark, "latest")
    for batch, rows in enumerate(([(1, 5, 1), (None, 1, 2), (2, 9, None)], [(1, None, 3), (3, 0, 0)])):
        spark.createDataFrame(rows, "k int, n long, m long").write.parquet(f"{out}/batch_id={batch}")
    found = read_latest(spark, out, ["k"])
    assert found.columns == ["k", "n", "m"]
    assert bag(found.collect()) == bag([(1, None, 3), (None, 1, 2), (2, 9, None), (3, 0, 0)])
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
