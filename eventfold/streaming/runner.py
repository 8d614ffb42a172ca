"""Running streaming queries to completion over the data available now."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
# Commit only the changes of each batch, not a full state snapshot.
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
# Counting all stored keys takes a lookup before every write, for a progress figure that no result needs.
COUNT_KEYS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: on local disk, spilled and checkpointed
    incrementally, so state larger than executor memory is fine.

    Applies to queries whose checkpoint is new; a checkpoint keeps the
    provider it was created with.
    """
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    spark.conf.set(CHANGELOG_CONF, "true")
    spark.conf.set(COUNT_KEYS_CONF, "false")


def run_available(writer: DataStreamWriter, timeout_s: float | None = None, name: str | None = None) -> None:
    """Process everything available now in as many micro-batches as the source
    allows, then stop. Raises the query's error, or after ``timeout_s`` if given."""
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    if not finished:
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
