"""Keeping the rows that pass a check computed from expensive expressions.

A plain ``where`` after a projection is pushed by the optimizer below that
projection with the projected expressions inlined, so a costly expression
(parsing a JSON payload, splitting and checking a line) would run once in
the filter and again in the projection. ``select_where`` evaluates the
columns and the condition together, once per row, and emits the row only
when the condition holds; it is a narrow, per-row step like a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP = "_keep"


def select_where(df: DataFrame, columns: list[Column], condition: Column) -> DataFrame:
    """``df.select(*columns).where(condition)`` with every expression evaluated once per row."""
    # Columns and check in one projection, where generated code computes
    # shared subexpressions once; the generator then only unpacks plain
    # column references, and a null array gives no row.
    staged = df.select(*columns, F.coalesce(condition, F.lit(False)).alias(KEEP))
    row = F.struct(*[F.col(c) for c in staged.columns])
    return staged.select(F.inline(F.when(F.col(KEEP), F.array(row)))).drop(KEEP)
