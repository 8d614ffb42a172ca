"""User functions applied row by row with a declared result type.

For logic that no column expression can state. The function runs in Python
workers on Arrow batches (``useArrow=True``), so rows cross the JVM boundary
in columnar chunks, not one by one; everything around it stays in the JVM.
A function returning ``None`` drops its row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_map(df: DataFrame, fn: Callable, result: T.StructType, inputs: list[str]) -> DataFrame:
    """Apply ``fn(*inputs) -> tuple | None`` to every row; the result's fields become columns."""
    # Marked so that the filter and the columns share one call of the function.
    udf = F.udf(fn, result, useArrow=True).asNondeterministic()
    mapped = df.select(udf(*[F.col(c) for c in inputs]).alias("_out"))
    return mapped.where(F.col("_out").isNotNull()).select("_out.*")


def make_person_parser() -> Callable[[str | None], tuple[int, str, int] | None]:
    """A self-contained parser of ``id,name,age`` lines.

    Built inside this factory so that it is shipped to the Python workers by
    value, with nothing to import there.
    """
    signed_digits = re.compile(r"[+-]?[0-9]+")
    int_min, int_max = -(2**31), 2**31 - 1

    def strict_int(text: str) -> int | None:
        if not signed_digits.fullmatch(text):
            return None
        value = int(text)
        return value if int_min <= value <= int_max else None

    def parse_person(line: str | None) -> tuple[int, str, int] | None:
        """Split on every comma, drop trailing empty fields, signed ASCII
        integers in 32-bit range; None for a bad line."""
        if line is None:
            return None
        fields = line.split(",")
        while fields and fields[-1] == "":
            fields.pop()
        if len(fields) < 3:
            return None
        pid, age = strict_int(fields[0]), strict_int(fields[2])
        if pid is None or age is None:
            return None
        return pid, fields[1], age

    return parse_person


parse_person = make_person_parser()
