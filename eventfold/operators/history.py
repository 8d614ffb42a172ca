"""Validity spans: each version of a record with the one that replaced it.

A version's successor is the next one of the same key by sequence number. One
key can hold a large share of all versions, so they are not sorted as a whole:
sequence numbers are cut into ranges of ``2 ** range_bits``. Successors are
found inside each range; the last version of a range is followed by the first
of the key's next range, found in a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def with_successor(versions: DataFrame, keys: list[str], seq: str, carry: list[str], range_bits: int = 16) -> DataFrame:
    """``versions`` with ``next``, a struct of ``seq`` and the ``carry`` columns of the key's next version, or null.

    A key has at most one version per sequence number.
    """
    ranged = versions.withColumn(RANGE, F.shiftright(F.col(seq), range_bits)).repartition(*keys, RANGE)
    own = F.struct(seq, *carry)
    inside = F.lead(own).over(Window.partitionBy(*keys, RANGE).orderBy(seq))
    firsts = ranged.groupBy(*keys, RANGE).agg(F.min_by(own, seq).alias("_first"))
    across = firsts.select(*keys, RANGE, F.lead("_first").over(Window.partitionBy(*keys).orderBy(RANGE)).alias("_across"))
    linked = ranged.withColumn("_inside", inside).join(across.where("_across is not null"), [*keys, RANGE], "left")
    return linked.select(*versions.columns, F.coalesce("_inside", "_across").alias("next"))
