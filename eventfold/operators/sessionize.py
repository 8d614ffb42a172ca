"""Sessions cut by inactivity: a user's events belong to one session while
consecutive events are at most ``gap_ms`` apart.

Sorting all events of a user in one task would put a crawler holding a large
share of the data into a single task. Events of one user that fall into the
same stretch of ``gap_ms`` are never more than a gap apart, so they are first
summed up per (user, stretch), partially before the shuffle. Only these
summaries, one row per stretch in which the user was active, are put in order
and cut into sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, key: str, time_ms: str, value: str, gap_ms: int) -> DataFrame:
    """Per session: key, first and last time (epoch ms), events and the sum of ``value`` (null if it overflows)."""
    # The start of a stretch; null stands for the one that starts before the smallest 64-bit time.
    stretch = F.try_subtract(F.col(time_ms), F.pmod(F.col(time_ms), F.lit(max(gap_ms, 1)).cast("bigint")))
    active = events.groupBy(key, stretch.alias("_stretch")).agg(
        F.min(time_ms).alias("_first"),
        F.max(time_ms).alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        F.try_sum(value).alias("_value"),
    )
    in_order = Window.partitionBy(key).orderBy("_first")
    pause = F.try_subtract(F.col("_first"), F.lag("_last").over(in_order))
    continues = F.coalesce(pause <= F.lit(gap_ms), F.lit(False))
    flagged = active.select("*", F.when(continues, 0).otherwise(1).alias("_starts"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.select("*", F.sum("_starts").over(so_far).alias("_session"))
    sessions = numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("first_ms"),
        F.max("_last").alias("last_ms"),
        F.sum("_events").alias("events"),
        F.try_sum("_value").alias("value_sum"),
    )
    return sessions.drop("_session")
