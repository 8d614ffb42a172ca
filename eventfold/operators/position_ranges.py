"""Sets of positions kept as ranges, such as the offsets of a log that have been read.

A log is read nearly in order, so the positions seen so far are a few long
ranges with gaps between them: a set of any age takes one row per gap. Ranges
are compared with positions inside blocks of ``2 ** 16`` consecutive ones, so a
busy log partition is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, BLOCK_BITS = "_block", 16


def _block(position: Column) -> Column:
    return F.shiftright(position, BLOCK_BITS)


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The fewest ranges (``first``, ``last``, inclusive) per key that cover the same positions."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_starts", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    numbered = starts.withColumn("_range", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def ranges_of(positions: DataFrame, keys: list[str], position: str, known: DataFrame | None = None) -> DataFrame:
    """The ranges that the positions of each key form, with those of ``known`` ranges if given; repeated ones count once."""
    blocked = positions.select(*keys, F.col(position).alias("_at"), _block(F.col(position)).alias(BLOCK)).distinct()
    row = F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy("_at"))
    # Consecutive positions are equally far ahead of their row numbers.
    inside = blocked.withColumn("_ahead", F.col("_at") - row).groupBy(*keys, BLOCK, "_ahead")
    ranges = inside.agg(F.min("_at").alias("first"), F.max("_at").alias("last")).drop(BLOCK, "_ahead")
    return merge_ranges(ranges if known is None else ranges.unionByName(known), keys)


def outside_ranges(rows: DataFrame, ranges: DataFrame, keys: list[str], position: str) -> DataFrame:
    """The rows whose position is in none of their key's ranges."""
    at = F.col(position)
    reach = rows.groupBy(*keys).agg(F.min(_block(at)).alias("_low"), F.max(_block(at)).alias("_high"))
    # Ranges are cut into the blocks that the rows reach into; blocks before them cost nothing.
    first = F.greatest(_block(F.col("first")), F.col("_low"))
    last = F.least(_block(F.col("last")), F.col("_high"))
    cut = ranges.join(reach, keys).withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    cut = cut.select(*keys, "first", "last", F.explode(F.sequence("_first", "_last")).alias(BLOCK))
    cut = cut.select(*[F.col(k).alias(f"_{k}") for k in keys], "first", "last", F.col(BLOCK).alias("_its_block"))
    same = (_block(at) == F.col("_its_block")) & at.between(F.col("first"), F.col("last"))
    for key in keys:
        same = same & (F.col(key) == F.col(f"_{key}"))
    return rows.join(cut, same, "left_anti")
