"""Positions in a linked list, and sums along it, for lists too long for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.session import scratch_path

#: Lists of up to so many items are followed inside one task.
SHORT_LIST = 100_000
#: One item in so many is kept when a list is shortened.
KEPT = 32
#: Positions summed up in one task.
SUM_BLOCK = 65_536


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "tour")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _follow(table: pa.Table) -> pa.Table:
    """Distance of each item from the end of the list, by doubling jumps."""
    items, steps = table["item"].to_numpy(), table["steps"].to_numpy().copy()
    order = np.argsort(items)
    follows = table["next"].to_numpy()
    ends = np.isnan(follows) if follows.dtype.kind == "f" else np.zeros(len(items), bool)
    known = table["next"].combine_chunks().fill_null(items[0]).to_numpy()
    to = order[np.searchsorted(items[order], known)]
    to[ends] = np.flatnonzero(ends)
    steps[ends] = 0
    while steps[to].any():
        steps, to = steps + steps[to], to[to]
    return pa.table({"item": items, "to_end": steps})


def distances_to_end(links: DataFrame, draw: int = 0) -> DataFrame:
    """``item`` and ``to_end``, the steps from it to the last item of its list.

    ``links`` has ``item``, the ``next`` item (null for the last) and ``steps``,
    the distance between them. A long list is first shortened to one item in 32,
    drawn by hash: every item jumps on, twice as far each time, until it reaches
    a drawn one, which takes a few rounds at any length. The short list is
    ranked in the same way, by another ``draw``, and the other items follow from it.
    """
    if links.count() <= SHORT_LIST:
        return links.withColumn("one", F.lit(0)).groupBy("one").applyInArrow(_follow, "item long, to_end long")
    kept = (F.pmod(F.xxhash64("item", F.lit(draw)), F.lit(KEPT)) == 0) | F.col("next").isNull()
    stops = links.where(kept).select(F.col("item").alias("next"), F.lit(True).alias("stop"))
    jumps = _stored(links.where("next is not null").join(stops, "next", "left").select("item", "next", "steps", F.coalesce("stop", F.lit(False)).alias("stop")))
    while not jumps.where("not stop").isEmpty():
        ahead = jumps.select(F.col("item").alias("next"), F.col("next").alias("after"), F.col("steps").alias("more"), F.col("stop").alias("ends"))
        on = jumps.where("not stop").join(ahead, "next")
        on = on.select("item", F.col("after").alias("next"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("stop"))
        jumps = _stored(jumps.where("stop").unionByName(on))
    last = links.where("next is null")
    short = links.where(kept).select("item").join(jumps, "item").select("item", "next", "steps").unionByName(last.select("item", "next", "steps"))
    ranks = _stored(distances_to_end(_stored(short), draw + 1))
    rest = jumps.join(ranks.select(F.col("item").alias("next"), F.col("to_end").alias("beyond")), "next")
    ends = last.select("item", F.lit(0).cast("long").alias("to_end"))
    return rest.select("item", (F.col("steps") + F.col("beyond")).alias("to_end")).unionByName(ends)


def sums_from_end(ranked: DataFrame, values: list[str]) -> DataFrame:
    """``ranked`` with each of ``values`` summed from the end of the list up to the item itself.

    Positions are dense, so blocks of them are of equal size: each is summed by
    itself and then raised by the total of those nearer to the end.
    """
    blocked = ranked.withColumn("block", F.floor(F.col("to_end") / SUM_BLOCK))
    nearer = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy("block").agg(*[F.sum(v).alias(v) for v in values])
    before = totals.select("block", *[F.coalesce(F.sum(v).over(nearer), F.lit(0)).alias(f"{v}_before") for v in values])
    inside = Window.partitionBy("block").orderBy("to_end").rowsBetween(Window.unboundedPreceding, 0)
    summed = blocked.select("*", *[F.sum(v).over(inside).alias(f"{v}_inside") for v in values]).join(before, "block")
    rest = [c for c in ranked.columns if c not in values]
    return summed.select(*rest, *[(F.col(f"{v}_inside") + F.col(f"{v}_before")).alias(v) for v in values])
