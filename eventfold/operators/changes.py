"""Folding change records into current-state tables.

Both folds keep, per key, the entry with the greatest position, computed as
the maximum of a struct ``(position, tie-breaker, payload...)``. That is an
ordinary aggregate: it is combined partially inside each task, so a key that
receives a third of all changes still sends one row per task to the shuffle,
never its whole history to one task. Deletes are kept through the fold and
dropped only afterwards, so an older change can never bring a deleted key
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: list[str], order: list[str], payload: list[str]
) -> DataFrame:
    """Per key, the payload of the row with the greatest ``order`` tuple."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    agg = df.groupBy(*keys).agg(best.alias("_best"))
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload])


def apply_changes(
    changes: DataFrame,
    keys: list[str],
    seq: str,
    op: str,
    columns: list[str],
    base: DataFrame | None = None,
    base_seq: str | None = None,
    delete_op: str = "d",
) -> DataFrame:
    """The current table after applying create/update/delete changes by sequence.

    ``base`` is an earlier snapshot whose rows count as changes of op ``r``
    at ``base_seq``; at an equal sequence a change beats a snapshot row.
    Every non-delete op writes its after-image as given, nulls included.
    Returns the live rows with ``last_seq``; deleted keys are absent.
    """
    feed = changes.select(
        *keys, F.col(seq).alias("_seq"), F.lit(1).alias("_rank"), F.col(op).alias("_op"), *columns
    )
    if base is not None:
        snap = base.select(
            *keys, F.col(base_seq or seq).alias("_seq"), F.lit(0).alias("_rank"), F.lit("r").alias("_op"), *columns
        )
        feed = feed.unionByName(snap)
    latest = latest_per_key(feed, keys, ["_seq", "_rank"], ["_op", *columns])
    live = latest.where(F.col("_op") != F.lit(delete_op))
    return live.select(*keys, *columns, F.col("_seq").alias("last_seq"))


def last_write_wins(
    records: DataFrame, keys: list[str], position: str, value: str
) -> DataFrame:
    """Key/value table where the greatest position wins and a null value deletes the key."""
    latest = latest_per_key(records, keys, [position], [value])
    return latest.where(F.col(value).isNotNull()).select(*keys, value, position)
