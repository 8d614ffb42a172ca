"""What conversations have in common from their start, as a tree of shared prefixes.

Each distinct sequence of first turns is a node. A model that reads a shared
prefix once saves reading it again for every further conversation; the tree
tells how much, for every prefix and all that continues it.

Totals over a subtree need no walk through the tree. An Euler tour enters and
leaves every node once: the arcs of the tour form one list, in which a subtree
is everything between its top's two arcs. The list is ranked distributedly, and
a subtree's total is the difference of two running sums along it. That works
alike for wide trees and for conversations of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.list_ranks import distances_to_end, sums_from_end
from eventfold.session import scratch_path

#: Turns that are put in order in one task; longer conversations are cut by turn number.
TURN_BLOCK = 10_000
#: Parts in which the children of one node are put in order.
SIBLING_PARTS = 1024
#: Conversation ids joined into one piece of text before they are hashed.
ID_BLOCK = 4096

_PREFIX = ["depth", "left", "right"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` and a 128-bit name of all turns up to it, and that of those before.

    The name combines the hashes of all numbered turns, so it can be summed up
    in parts: first within blocks of turn numbers, then over the blocks.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.floor(F.coalesce("turn", F.lit(0)) / TURN_BLOCK).alias("block"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "block").agg(F.count("*").alias("turns"))
    starts = sizes.select("conv_id", "block", F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("start"))
    placed = rows.withColumn("place", F.row_number().over(inside)).join(starts, ["conv_id", "block"])
    depth = F.col("start") + F.col("place")
    placed = placed.select(
        "conv_id",
        "block",
        depth.alias("depth"),
        F.length("text").cast("long").alias("n_chars"),
        F.xxhash64(depth, "role", "text").alias("l"),
        F.xxhash64("text", "role", depth, F.lit("right")).alias("r"),
    )
    xors = [F.expr(f"bit_xor({c})") for c in "lr"]
    blocks = placed.groupBy("conv_id", "block").agg(*[x.alias(c) for x, c in zip(xors, "lr")])
    earlier = blocks.select("conv_id", "block", *[F.coalesce(x.over(before), F.lit(0)).alias(f"{c}0") for x, c in zip(xors, "lr")])
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = placed.select("*", *[x.over(upto).alias(f"{c}1") for x, c in zip(xors, "lr")]).join(earlier, ["conv_id", "block"])
    left, right = (F.col(f"{c}0").bitwiseXOR(F.col(f"{c}1")) for c in "lr")
    return named.select(
        "conv_id",
        "depth",
        "n_chars",
        left.alias("left"),
        right.alias("right"),
        left.bitwiseXOR(F.col("l")).alias("parent_left"),
        right.bitwiseXOR(F.col("r")).alias("parent_right"),
    )


def _tour(nodes: DataFrame) -> DataFrame:
    """The list of arcs: node ``n`` is entered by item ``2n`` and left by item ``2n + 1``."""
    part = F.pmod(F.xxhash64("node"), F.lit(SIBLING_PARTS))
    children = nodes.where("parent is not null").select("parent", "node", part.alias("part"))
    beside = F.lead("node").over(Window.partitionBy("parent", "part").orderBy("node"))
    parts = children.groupBy("parent", "part").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    following = F.lead("first").over(Window.partitionBy("parent").orderBy("part"))
    bridges = parts.select(F.col("last").alias("node"), following.alias("across"))
    firsts = parts.groupBy("parent").agg(F.min(F.struct("part", "first")).alias("low"))
    firsts = firsts.select(F.col("parent").alias("node"), F.col("low.first").alias("child"))

    entered = nodes.select("node").join(firsts, "node", "left")
    entered = entered.select((2 * F.col("node")).alias("item"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"))
    siblings = children.withColumn("beside", beside).join(bridges, "node", "left")
    onward = F.coalesce(2 * F.coalesce("beside", "across"), 2 * F.col("parent") + 1)
    left = siblings.select((2 * F.col("node") + 1).alias("item"), onward.alias("next"))
    root = nodes.where("parent is null").select((2 * F.col("node") + 1).alias("item"), F.lit(None).cast("long").alias("next"))
    return entered.unionByName(left).unionByName(root).withColumn("steps", F.lit(1).cast("long"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of shared prefixes, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow
    each other by number, null first, equal numbers by role and text. A null
    role or text counts as empty. Rows without ``conv_id`` are ignored, and so
    are other columns. ``conversations`` may name more conversations by
    ``conv_id``: those without turns end at the root.

    Returns ``nodes``: ``node``, ``parent``, ``conv_id`` (smallest conversation
    that starts with this prefix), ``depth`` (its turns), ``parent_conv_id``,
    ``n_convs`` (conversations that start with it), ``n_children``, and over its
    whole subtree ``n_leaves`` and ``saved_tokens``: for each node, the
    characters of its last turn times the conversations beyond the first. And
    ``ends``: ``conv_id`` and ``node``. Without conversations both are empty.
    """
    spark = turns.sparkSession
    base = scratch_path(spark, "trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    turns = turns.where("conv_id is not null")
    prefixes = stored(_prefixes(turns), "prefixes")
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    members = named.where("conv_id is not null").distinct()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(*[zero.alias(c) for c in _PREFIX], "conv_id", "n_convs", zero.alias("n_chars"), *[F.lit(None).cast("long").alias(f"parent_{c}") for c in ("left", "right")])
    shared = prefixes.groupBy(_PREFIX).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("n_chars", "parent_left", "parent_right")],
    )
    keyed = stored(shared.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "keyed")
    above = keyed.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("left").alias("parent_left"),
        F.col("right").alias("parent_right"),
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = stored(keyed.join(above, ["depth", "parent_left", "parent_right"], "left"), "nodes")

    n_children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    counted = nodes.join(n_children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    ranked = distances_to_end(stored(_tour(nodes), "tour"))
    entry = F.col("item") % 2 == 0
    values = counted.select(
        (2 * F.col("node")).alias("item"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"),
    )
    weighted = ranked.join(values, "item", "left").fillna(0, ["n_leaves", "saved_tokens"])
    sums = sums_from_end(weighted, ["n_leaves", "saved_tokens"])
    sign = F.when(entry, 1).otherwise(-1)
    subtrees = sums.groupBy(F.floor(F.col("item") / 2).alias("node")).agg(
        *[F.sum(sign * F.col(c)).alias(c) for c in ("n_leaves", "saved_tokens")]
    )
    nodes = counted.join(subtrees, "node").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("last"))
    last = members.join(last, "conv_id", "left")
    last = last.select("conv_id", *[F.coalesce(F.col(f"last.{c}"), zero).alias(c) for c in _PREFIX])
    return nodes, last.join(keyed.select(*_PREFIX, "node"), _PREFIX).select("conv_id", "node")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces of text, which arrive in order; none is kept."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for next_, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if next_ == node:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = next_, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "ends_sha256": pa.array(digests, pa.string())})
    if digest:
        yield pa.record_batch({"node": pa.array([node], pa.int64()), "ends_sha256": pa.array([digest.hexdigest()])})


def trie_report(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Per node its place and totals, and a digest of the ids of conversations that end there."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("piece")).agg(ids.alias("ids"))
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    digests = ordered.mapInArrow(_hash_ids, "node long, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.join(digests, "node", "left").select(*columns, F.coalesce("ends_sha256", none).alias("ends_sha256"))
