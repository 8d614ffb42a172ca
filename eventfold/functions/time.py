"""Event-time column expressions.

Dates are computed from epoch milliseconds by arithmetic, so they are UTC
dates whatever the session time zone is. Timestamps are instants and need no
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Years 1 to 9999; a time beyond them is a sender's mistake and becomes null.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(ms: Column) -> Column:
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp with millisecond precision."""
    return F.timestamp_millis(_in_range(_col(c)))


def epoch_ms_to_utc_date(c: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar date, independent of the session zone."""
    days = F.floor(_in_range(_col(c)) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def ingest_time() -> Column:
    """Wall-clock processing time, truncated to milliseconds.

    Spark reads the clock once per query (once per micro-batch in a stream),
    so all rows of one run share it.
    """
    return F.date_trunc("millisecond", F.current_timestamp())


def no_time_to_null(c: Column | str) -> Column:
    """Message logs write -1 ms for "no timestamp"; turn that into null."""
    c = _col(c)
    return F.when(F.unix_millis(c) != F.lit(-1), c)
