"""Nested data: one row per array element or map entry, promoted map keys.

Generators (``posexplode``, ``explode``) run inside the scan's stage: no
shuffle, and a list of any length is expanded inside one task row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_array(
    df: DataFrame,
    col: str,
    fields: dict[str, str],
    keep: list[str],
    position: str = "position",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per parent row and element of an array of structs.

    ``fields`` maps element field names to output names (a user and a friend
    both have ``name``, so they need prefixes). ``position`` is the element's
    0-based index; repeated elements give repeated rows. With ``keep_empty``
    a parent whose array is null or empty gives one row with null element
    fields and position.
    """
    gen = F.posexplode_outer if keep_empty else F.posexplode
    exploded = df.select(*keep, gen(F.col(col)).alias("_pos", "_elem"))
    return exploded.select(
        *keep,
        F.col("_pos").cast("int").alias(position),
        *[F.col("_elem")[src].alias(dst) for src, dst in fields.items()],
    )


def promote_keys(df: DataFrame, col: str, keys: list[str], keep: list[str]) -> DataFrame:
    """Chosen map keys as their own columns; a missing key, null map or null value is null."""
    return df.select(*keep, *[F.try_element_at(F.col(col), F.lit(k)).alias(k) for k in keys])


def map_entry_rows(
    df: DataFrame, col: str, keep: list[str], key_name: str = "key", value_name: str = "value"
) -> DataFrame:
    """One row per map entry; null and empty maps give no rows, null values stay null."""
    return df.select(*keep, F.explode(F.col(col)).alias(key_name, value_name))
