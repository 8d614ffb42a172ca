"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start from the files."""
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these; every link points down."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").unionByName(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes with links (``a``, ``b``).

    Two steps alternate until all nodes point straight at their component:
    each keeps components as they are and shortens the paths in them, so the
    number of rounds grows with the logarithm of the longest path. Minima are
    aggregated before they are shuffled; no node's neighbours are gathered.
    """
    links = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = _stored(_hook_smaller(_hook_larger(links)))
        new = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
