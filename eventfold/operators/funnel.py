"""How far sessions get through an ordered list of steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def step_times(events: DataFrame, keys: list[str], step: str, time: str, steps: list[str]) -> DataFrame:
    """Per group of ``keys`` that has the first step: columns ``step_0``, ``step_1``, ... with when it reached each.

    A step is reached at its earliest event at or after the time at which the
    step before was reached; later ones would leave less room for what follows.
    So each step is a grouped minimum, combined before the shuffle, and no
    group's events are ever sorted or gathered. Null where a step was not reached.
    """

    def earliest(rows: DataFrame, i: int) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min(time).alias(f"step_{i}"))

    def add(reached: DataFrame, i: int) -> DataFrame:
        rows = events.where(F.col(step) == steps[i]).select(*keys, time)
        before = reached.select(*keys, F.col(f"step_{i - 1}").alias("_before"))
        later = rows.join(before, keys).where(F.col(time) >= F.col("_before"))
        return reached.join(earliest(later, i), keys, "left")

    first = earliest(events.where(F.col(step) == steps[0]).select(*keys, time), 0)
    return reduce(add, range(1, len(steps)), first)
