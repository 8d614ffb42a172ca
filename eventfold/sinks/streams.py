"""Streaming sinks with exactly-once results across failures and restarts.

Two shapes of output:

- ``append_files``: Spark's file sink. Its metadata log, kept next to the
  data, lists the files of committed batches only, so a replayed batch never
  shows twice to a reader of the folder.
- ``batch_changes``: for keyed tables. The rows that a micro-batch changed go
  to their own folder named by batch id, written with overwrite, so a replayed
  batch rewrites the same folder and a batch writes no more than it changed.
  The current row of every key is found on reading (``read_latest``): the one
  of the greatest batch id, or of the greatest position that the rows carry.
  Every so many batches the current table is stored as a whole, and readers
  start from the newest such table, so they never scan a stream's whole past.
- ``new_positions``: for logs that deliver records more than once. Each
  position is stored once; the positions seen so far are kept as ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventfold.operators.position_ranges import outside_ranges, ranges_of

BATCH_COLUMN = "batch_id"
#: Batches between two stored tables of ``batch_changes``.
COMPACT_EVERY = 50
#: Where they are stored, inside the folder of changes; readers of that folder pass it over.
TABLES = "_tables"

# The short name "avro" needs the external module registered; the file
# format class ships with Spark and serves reads and writes alike.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def avro_format(spark: SparkSession) -> str:
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            AVRO_FORMATS[0], spark._jsparkSession.sessionState().conf()
        )
        return AVRO_FORMATS[0]
    except Exception:
        return AVRO_FORMATS[1]


def append_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataStreamWriter:
    """Append every row once to files under ``path`` (one folder per partition value)."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_changes(
    df: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    order: list[str] | None = None,
    fold: Callable[[DataFrame], DataFrame] | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataStreamWriter:
    """The rows each batch changed, in ``path/batch_id=<n>``, rewritten on replay.

    ``fold`` reduces a batch of changes to its latest row per key before it is
    stored. After every ``compact_every`` batches the current table is stored
    for readers, see ``compact_changes``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = fold(batch) if fold else batch
        changed.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, path, keys, order)

    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )


def new_positions(
    df: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    position: str,
    rows: Callable[[DataFrame], DataFrame] | None = None,
    partition_by: list[str] | None = None,
) -> DataStreamWriter:
    """Store the first record of every position, as ``rows`` makes it, in ``path/rows``; drop later copies.

    Next to it, ``path/seen`` has the ranges of positions seen up to each
    batch. A replayed batch starts from those of the batch before it and
    rewrites its own rows and ranges. Each batch is read once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        before = _newest_version(spark, f"{path}/seen", f"{BATCH_COLUMN}=", below=batch_id)
        seen = None if before is None else spark.read.parquet(f"{path}/seen/{BATCH_COLUMN}={before}")
        # The ranges scan the batch in one place, and so fill the cache. The rows scan it in two: run
        # first, both would read the input, and the plan could rest on row counts that are not complete.
        ranges = ranges_of(batch, keys, position, seen)
        ranges.write.mode("overwrite").parquet(f"{path}/seen/{BATCH_COLUMN}={batch_id}")
        fresh = batch.dropDuplicates([*keys, position])
        if seen is not None:
            fresh = outside_ranges(fresh, seen, keys, position)
        stored = (rows(fresh) if rows else fresh).withColumn(BATCH_COLUMN, F.lit(batch_id))
        writer = stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*(partition_by or []), BATCH_COLUMN).parquet(f"{path}/rows")
        batch.unpersist()

    return df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def write_base_table(table: DataFrame, path: str) -> None:
    """Store the table that changes start from, as batch -1, once; a restarted job finds it and leaves it."""
    base = f"{path}/{BATCH_COLUMN}=-1"
    if not path_exists(table.sparkSession, base + "/_SUCCESS"):
        table.write.mode("overwrite").parquet(base)


def read_latest(
    spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None, through: int | None = None
) -> DataFrame:
    """Each key's row with the greatest ``order`` columns, by default from the latest batch that changed it.

    Starts from the newest stored table (see ``compact_changes``) and reads
    only the batch folders after it. One grouped aggregation keeps one row per
    key and task before the shuffle. ``through`` ignores batches after the
    given id.
    """
    changes = spark.read.parquet(path)
    if through is not None:
        changes = changes.where(F.col(BATCH_COLUMN) <= F.lit(through))
    upto = _newest_version(spark, f"{path}/{TABLES}", "upto=", None if through is None else through + 1)
    if upto is not None:
        stored = spark.read.parquet(f"{path}/{TABLES}/upto={upto}").withColumn(BATCH_COLUMN, F.lit(upto))
        changes = changes.where(F.col(BATCH_COLUMN) > F.lit(upto)).unionByName(stored)
    if not order:
        # Numbers and times next to their batch id are aggregated by hash; a struct of them would be sorted.
        values = [c for c in changes.columns if c not in (*keys, BATCH_COLUMN)]
        latest = changes.groupBy(*keys).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in values])
        return latest.select([c for c in changes.columns if c != BATCH_COLUMN])
    values = [c for c in changes.columns if c not in (*keys, *order, BATCH_COLUMN)]
    best = F.max(F.struct(*order, *values))
    latest = changes.groupBy(*keys).agg(best.alias("_best"))
    ordered = [c for c in changes.columns if c != BATCH_COLUMN]
    return latest.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in ordered])


def compact_changes(spark: SparkSession, path: str, keys: list[str], order: list[str] | None = None) -> int:
    """Store the current table as of the newest batch, and return that batch's id.

    Readers switch to it once it is complete. They then no longer read the
    folders of that batch and of those before it, so a retention job may
    remove these when reads that began earlier have ended.
    """
    newest = spark.read.parquet(path).agg(F.max(BATCH_COLUMN)).first()[0]
    target = f"{path}/{TABLES}/upto={newest}"
    if not path_exists(spark, target + "/_SUCCESS"):
        read_latest(spark, path, keys, order, newest).write.mode("overwrite").parquet(target)
    return int(newest)


def _newest_version(spark: SparkSession, root: str, prefix: str, below: int | None = None) -> int | None:
    """The greatest ``<prefix><n>`` folder under ``root`` that was completely written, with n less than ``below``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    versions = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[len(prefix):]))
    return max((n for n in versions if below is None or n < below), default=None)
