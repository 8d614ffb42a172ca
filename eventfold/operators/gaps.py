"""Missing positions in numbered sequences, such as the offsets of a log partition.

A log partition can hold a large share of all records, so its offsets are
never sorted in one task. They are cut into buckets of ``2 ** bucket_bits``
consecutive positions: gaps inside a bucket come from a window over that
bucket alone, and gaps between buckets from each bucket's lowest and highest
position, a table ``2 ** bucket_bits`` times smaller than the input. One
shuffle places each bucket in one task, and every step after it keeps that
placement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def sequence_gaps(df: DataFrame, keys: list[str], position: str, bucket_bits: int = 16) -> DataFrame:
    """Per key, each run of missing positions between the lowest and highest
    present one: ``gap_start``, ``gap_end`` (inclusive) and ``missing``.
    Repeated positions count once."""
    bucketed = df.select(*keys, position).withColumn(BUCKET, F.shiftright(F.col(position), bucket_bits))
    placed = bucketed.repartition(*keys, BUCKET).dropDuplicates([*keys, BUCKET, position])

    within = Window.partitionBy(*keys, BUCKET).orderBy(position)
    inner = placed.select(*keys, F.lag(position).over(within).alias("_prev"), F.col(position).alias("_next"))

    spans = placed.groupBy(*keys, BUCKET).agg(F.min(position).alias("_lo"), F.max(position).alias("_hi"))
    between = Window.partitionBy(*keys).orderBy(BUCKET)
    across = spans.select(*keys, F.lag("_hi").over(between).alias("_prev"), F.col("_lo").alias("_next"))

    steps = inner.unionByName(across).where(F.col("_next") - F.col("_prev") > 1)
    return steps.select(
        *keys,
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("_prev") - 1).alias("missing"),
    )
