"""Finding which sets of large groups are alike, without comparing all pairs of a group.

A group gathers sets that may be alike: near copies of one text, or texts that
merely share a long passage. Each group has a hub, its most typical member,
with which all others are compared; that alone connects most groups. Two sets ``x``
and ``y`` that are still apart are then described by how they differ from the
hub: what one has beyond the hub, or lacks, is all that tells them apart, so
``x`` and ``y`` are alike only if they share most of these differences. Ordered
by how few members of the group have them, the first few differences of each
must have one in common. Members that share one form the next, smaller groups.

Texts around a common passage differ from the hub in words of their own, and
copies with edits of their own differ in those, so neither meets again. The
work therefore follows the number of members, not of pairs, and no pair that
could be alike is left out.

Small groups are compared pair by pair, first by short parity maps: for each of
some thousand bins, whether an odd number of a set's members fall into it. Two
sets differ in at least as many members as their maps do in bins, so most pairs
are ruled out without moving the sets themselves. What remains of many groups is
the same few nodes, whose sets are then compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import connected_components
from eventfold.session import scratch_path

#: Groups of up to so many members are compared pair by pair, inside a task.
SMALL_GROUP = 256
#: Bins of a parity map, one bit each.
PARITY_BINS = 2048


def most_differences(size: Column, percent: int) -> Column:
    """How many members can be in only one of two sets ``percent`` % alike, of which one has ``size``."""
    return F.floor(size * (100 - percent) / percent)


def _alike(common: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (size + other - common)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``hub``, ``node``) with both sets."""
    hubs = sets.select(F.col("node").alias("hub"), F.col("members").alias("hub_members"))
    return pairs.join(sets, "node").join(hubs, "hub")


def _alike_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    common = F.size(F.array_intersect("members", "hub_members"))
    both = _compared(pairs, sets).where(_alike(common, F.size("members"), F.size("hub_members"), percent))
    return both.select(F.col("node").alias("a"), F.col("hub").alias("b"))


def _hubs(members: DataFrame, typical: DataFrame) -> DataFrame:
    """``hub`` and ``node`` for the other members of each ``group``: the hub is the most typical one."""
    first = F.max(F.struct("shared", (-F.col("node")).alias("minus"))).alias("first")
    hubs = members.join(typical, "node").groupBy("group").agg(first).select("group", (-F.col("first.minus")).alias("hub"))
    return members.join(hubs, "group").where("node <> hub").select("hub", "node").distinct()


def _apart(groups: DataFrame, components: DataFrame, by: list[str]) -> DataFrame:
    """Members of the groups that more than one component has a part in, with ``n``, the group's size.

    Of groups with the same members on the same sides, one is returned.
    """
    members = groups.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = members.groupBy(by).agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.min("side").alias("one_side"),
        F.max("side").alias("other_side"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.count("*").alias("n"),
        F.expr("bit_xor(xxhash64(node, side))").alias("who"),
    )
    once = split.where("low < high and one_side < other_side").groupBy("first", "last", "n", "who").agg(F.min(F.struct(by)).alias("by"))
    return members.join(once.select("by.*", "n"), by)


def _differences(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """How each node differs from its hub: what it has beyond the hub, and what it lacks."""
    beyond, lacking = F.array_except("members", "hub_members"), F.array_except("hub_members", "members")
    return _compared(groups, sets).select(
        "hub",
        "node",
        F.size("members").alias("size"),
        F.size("hub_members").alias("hub_size"),
        F.concat(beyond, lacking).alias("differences"),
    )


def _shared_differences(compared: DataFrame, percent: int) -> DataFrame:
    """The next groups (``hub``, ``met``, ``difference``, ``node``) of members that can be alike.

    Members unlike the hub meet each other (``met`` 0), and those like it
    (``met`` 1). Members of a group must be on different sides to be compared.
    """
    n, most = F.size("differences"), most_differences(F.col("size"), percent)
    near = _alike((F.col("size") + F.col("hub_size") - n) / 2, F.col("size"), F.col("hub_size"), percent)
    # A set that is not like the hub differs from it in at least so many members, if it can be like this one.
    least = F.floor((100 - percent) * (F.ceil(F.col("size") * percent / 100) + F.col("hub_size")) / (100 + percent)) + 1
    # Members like the hub are connected already: they need to meet only those that are not.
    with_far = F.ceil((n + F.greatest(least, n - most) - most) / 2)
    with_near = F.ceil((n + F.greatest(F.lit(1), n - most) - most) / 2)
    reach = F.when(near, F.array(F.lit(0), n - F.greatest(F.lit(1), with_far) + 1)).otherwise(
        F.array(n - F.greatest(F.lit(1), with_far) + 1, n - F.greatest(F.lit(1), with_near) + 1)
    )
    rows = compared.select("hub", "node", near.alias("near"), n.alias("n"), reach.alias("reach"), F.explode("differences").alias("difference"))
    held = rows.groupBy("hub", "difference").agg(F.count("*").alias("held")).where("held > 1")
    # Differences that nobody else has come first in the order and meet nobody: only their number counts.
    shared = rows.join(held, ["hub", "difference"])
    ranked = shared.groupBy("hub", "node", "near", "n", "reach").agg(
        F.array_sort(F.collect_list(F.struct("held", "difference"))).alias("shared")
    )
    own = F.col("n") - F.size("shared")
    reached = F.slice("shared", 1, F.greatest(F.lit(0), F.element_at("reach", F.col("met") + 1) - own).cast("int"))
    met = ranked.withColumn("met", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("shared", F.explode(reached))
    side = F.when(F.col("met") == 0, F.col("node")).otherwise(F.col("near").cast("long"))
    return met.select("hub", "met", F.col("shared.difference").alias("difference"), "node", side.alias("side"))


def _parity_maps(sets: DataFrame) -> DataFrame:
    """``node``, ``size`` and ``parity`` (the map, as bytes) of every set."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(members.offsets.to_numpy())
            maps = []
            for codes in np.split(members.flatten().to_numpy(), np.cumsum(sizes)[:-1])[: len(sizes)]:
                odd = np.bincount(codes & (PARITY_BINS - 1), minlength=PARITY_BINS) & 1
                maps.append(np.packbits(odd.astype(np.uint8)).tobytes())
            columns = [batch.column("node"), pa.array(sizes, pa.int64()), pa.array(maps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "parity"])

    return sets.select("node", "members").mapInArrow(mapped, "node long, size long, parity binary")


def _first_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` places, the first one that links between ``a`` and ``b`` lead to."""
    first, before = np.arange(count), None
    while not np.array_equal(first, before):
        before = first.copy()
        np.minimum.at(first, b, first[a])
        np.minimum.at(first, a, first[b])
    return first


def _possible_in_table(percent: int):
    """Splits a group into the parts (``part``, ``node``) within which sets may be alike, judged by their parity maps.

    Only pairs from different components and on different sides count. Parts
    are named by their nodes, so the same part of another group has the same name.
    """

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes, component, side, sizes = (table[c].to_numpy() for c in ("node", "component", "side", "size"))
        maps = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(len(nodes), -1)
        a, b = np.nonzero(np.triu((component[:, None] != component) & (side[:, None] != side), 1))
        apart = np.zeros(len(a), np.int64)
        for bins in maps.T:
            apart += np.bitwise_count(bins[a] ^ bins[b])
        apart = np.maximum(apart, np.abs(sizes[a] - sizes[b]))
        possible = (100 + percent) * apart <= (100 - percent) * (sizes[a] + sizes[b])
        a, b = a[possible], b[possible]
        first = _first_reached(len(nodes), a, b)
        parts, members = [], []
        for part in np.unique(first[a]):
            own = nodes[first == part]
            parts += [hashlib.blake2b(own.tobytes(), digest_size=16).digest()] * len(own)
            members.append(own)
        return pa.table({"part": pa.array(parts, pa.binary()), "node": np.concatenate([nodes[:0], *members])})

    return split


def _links_in_table(percent: int):
    """Verifies all pairs of a group of documents, from how often they share members.

    Returns what connects them: each document that has links with the first of those it is connected to.
    """

    def verify(table: pa.Table) -> pa.Table:
        nodes, members = table["node"].to_numpy(), table["members"].combine_chunks()
        sizes = np.diff(members.offsets.to_numpy())
        _, codes, seen = np.unique(members.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(nodes)), sizes)
        shared = seen[codes] > 1
        columns = np.cumsum(seen > 1) - 1
        owners, codes = owners[shared], columns[codes[shared]]
        order = np.argsort(codes, kind="stable")
        owners, codes = owners[order], codes[order]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
            a, z = np.searchsorted(codes, [first, first + 4096])
            held = np.zeros((len(nodes), 4096), np.float32)
            held[owners[a:z], codes[a:z] - first] = 1
            common += held @ held.T
        union = sizes[:, None] + sizes[None, :] - common
        a, b = np.nonzero(np.triu(100 * common >= percent * union, 1))
        first = _first_reached(len(nodes), a, b)
        linked = np.flatnonzero(first != np.arange(len(nodes)))
        return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})

    return verify


def links_in_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Which components the members of groups form: ``node`` and ``component``, for nodes with links.

    ``members`` has distinct rows (``group``, ``node``); ``sets`` has the
    distinct ``members`` (64-bit codes) of the set of every ``node``. Two nodes
    of a group are linked if their sets are ``percent`` % alike or more;
    components are named by their smallest node. Nodes without links are left out.
    """
    spark, base = sets.sparkSession, scratch_path(sets.sparkSession, "groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    # Of copies with edits of their own, the one with the fewest edits is in most groups. The order stays the
    # same throughout, so that every hub comes after those of the groups before, and the groups run out.
    typical = stored(members.groupBy("node").agg(F.count("*").alias("shared")), "typical")
    groups = stored(_hubs(members, typical), "groups-0")
    links = stored(_alike_pairs(groups, sets, percent), "links-0")
    maps = stored(_parity_maps(sets), "parity")
    by = ["hub", "met", "difference"]
    step = 0
    while True:
        step += 1
        components = stored(connected_components(links), f"components-{step}")
        with_hubs = groups.unionByName(groups.select("hub", F.col("hub").alias("node")).distinct())
        apart = stored(_apart(with_hubs.withColumn("side", F.col("node")), components, ["hub"]), f"apart-{step}")
        far = apart.where((F.col("n") > SMALL_GROUP) & (F.col("node") != F.col("hub"))).select("hub", "node")
        compared = stored(_differences(far, sets), f"compared-{step}")
        met = stored(_apart(_shared_differences(compared, percent), components, by), f"met-{step}")
        large = met.where(F.col("n") > SMALL_GROUP).select(F.struct(by).alias("group"), "node")
        groups = stored(_hubs(large, typical), f"groups-{step}")
        whole = apart.withColumns({"met": F.lit(-1), "difference": F.lit(0).cast("long")})
        small = whole.unionByName(met).where(F.col("n") <= SMALL_GROUP).select(*by, "node", "component", "side").join(maps, "node")
        possible = small.groupBy(by).applyInArrow(_possible_in_table(percent), "part binary, node long").distinct()
        inside = possible.join(sets, "node").groupBy("part").applyInArrow(_links_in_table(percent), "a long, b long")
        found = inside.unionByName(_alike_pairs(groups, sets, percent)).distinct()
        for end in ("a", "b"):
            named = components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
            found = found.join(named, end, "left").withColumn(end, F.coalesce(f"{end}_component", end)).drop(f"{end}_component")
        found = stored(found.where("a <> b"), f"links-{step}")
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found)
        if groups.isEmpty():
            return components if found.isEmpty() else connected_components(links)
