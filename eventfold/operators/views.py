"""Views over streams and tables: computed columns, declared schemas, renames.

A view is a temporary view in the session catalog, over a batch or a
streaming DataFrame alike. Computed columns are appended after the physical
ones and a record-time column goes last, as a table declaration lists them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def with_computed_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append named expressions after the existing columns.

    A name already in use is an error: computed columns add, never replace.
    """
    taken = set(df.columns)
    clash = [n for n in exprs if n in taken]
    if clash:
        raise ValueError(f"computed column names already in use: {clash}")
    return df.withColumns(dict(exprs))


def with_rowtime(df: DataFrame, expr: Column, name: str = "rowtime") -> DataFrame:
    """Put the record-time column last, whatever it is computed from."""
    return df.select(*[c for c in df.columns if c != name], expr.alias(name))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for SQL in this session; returns it unchanged."""
    df.createOrReplaceTempView(name)
    return df


def scan_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a view by its name, without SQL."""
    return spark.table(name)


def check_declared(df: DataFrame, declared: T.StructType) -> None:
    """Fail before any data is read unless each declared column exists with its type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise ValueError("declared schema does not match: " + "; ".join(problems))


def declare_physical(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Check the declared physical columns, then keep exactly them, in order."""
    check_declared(df, declared)
    return df.to(declared)


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position; the count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def to_typed_records(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert to records of the given field types, matched by position.

    ``DataFrame.to`` alone matches by name, so the columns are renamed to
    the record's field names first; each value must fit its field's type.
    """
    return rename_by_position(df, schema.names).to(schema)
