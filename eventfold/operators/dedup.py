"""De-duplication of exact repeats.

``dropDuplicates`` becomes a hash aggregate with a partial (map-side) step,
so a row repeated very often is collapsed inside each task before the
shuffle. Map columns cannot be grouped directly; they are compared through
their entries sorted by key, which makes two maps with the same entries
equal whatever their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_fingerprint(col: str) -> Column:
    """A groupable stand-in for a map: its entries sorted by key (null stays null)."""
    return F.array_sort(F.map_entries(F.col(col)))


def map_digest(col: str) -> Column:
    """32 bytes that are equal for string maps with the same entries (null stays null)."""
    return F.unhex(F.sha2(F.to_json(map_fingerprint(col)), 256))


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row; map columns compare by their set of entries."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    # Only the sorted entries cross the shuffle; each map is rebuilt from them,
    # so a map's data is shuffled once, not twice.
    keyed = df.select(*[map_fingerprint(c).alias(c) if c in maps else F.col(c) for c in df.columns])
    distinct = keyed.dropDuplicates()
    return distinct.select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])
