"""Batch file writers and readers that give back exactly what was written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect for exact round trips: quotes inside a field are doubled, no
# white space is trimmed, an empty string is written as "" and null as \N.
# In text, a backslash is written as \b and line breaks as \n and \r. So no text
# reads as null, and every line is a record: large files are read in parallel.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}
TEXT_ESCAPES = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


def _escaped(text: Column) -> Column:
    for plain, escape in TEXT_ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def _unescaped(text: Column) -> Column:
    for plain, escape in reversed(TEXT_ESCAPES):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def write_csv(df: DataFrame, path: str) -> None:
    _each_text(df, _escaped).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``write_csv`` wrote, with every text and null as it was."""
    stored = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="", mode="FAILFAST").csv(path)
    return _each_text(stored, _unescaped)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet (optionally one folder per partition value)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store a result table and return the stored copy.

    Reading the written files back cuts the lineage: what follows reads a
    durable table, not a recomputation of the whole plan.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
