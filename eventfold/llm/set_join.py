"""Exact join of documents whose sets of word runs are nearly equal.

Two sets that are 90 % alike differ in few members. All possible members are
dealt by hash into segments, a few more than there can be differences, so that
at least one segment of both sets is the same: a set is indexed under the
content of each of its segments. A segment can also be indexed with all its
one-deletion neighbours; it then still matches where it differs by one member,
and counts for two.

How many segments there must be depends on the sizes of the sets, so they are
indexed by size band: once among sets of their own band, and once among those
of the band below. Neighbours cost more index entries, but allow segments twice
as long, which fewer sets share by chance. How many segments get them is
allotted per band, by the expected cost for the number of documents in it.

Sets that share an entry are then verified in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.similar_sets import links_in_groups
from eventfold.llm.tasks import text_rows, utf8_bytes, with_text_results
from eventfold.llm.textcodes import mix, shingle_sets
from eventfold.session import scratch_path

SHINGLE_WORDS = 3
#: Bytes that a word and its gap take on average, to tell how many documents have about the same size.
WORD_BYTES = 7


def size_bands(largest: int, percent: int) -> np.ndarray:
    """First size of each band: sets that can be alike are in the same band or in neighbouring ones."""
    edges = [1, 2]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array(edges)


def allot(differences: int, size: int, documents: int) -> tuple[int, int]:
    """Number of segments, and of those that are indexed with their neighbours, at the least expected cost.

    A segment counts for one difference, or for two with neighbours; together
    they must count for more than there can be. The cost is that of index
    entries and of pairs of documents that share one by chance, mostly because
    a segment of theirs is all but empty.
    """
    with_neighbours = np.arange((differences + 1) // 2 + 1)
    segments = differences + 1 - with_neighbours
    held = size / segments
    entries = segments + with_neighbours * held
    chance = np.exp(-2 * held) * (segments + 2 * with_neighbours * held)
    best = int(np.argmin(documents * entries + documents**2 / 2 * chance))
    return int(segments[best]), int(with_neighbours[best])


def index_entries(members: np.ndarray, band: int, segments: int, with_neighbours: int) -> np.ndarray:
    """Codes of a set's segments, and of the one-deletion neighbours of the first ``with_neighbours``."""
    values = mix(members ^ np.uint64(band + 1))
    segment = (values % np.uint64(segments)).astype(np.intp)
    values = mix(values)
    content = np.zeros(segments, np.uint64)
    np.add.at(content, segment, values)
    place = mix(np.arange(segments, dtype=np.uint64) + (np.uint64(band + 1) << np.uint64(32)))
    entries = mix(content ^ place)
    if with_neighbours:
        near = segment < with_neighbours
        segment = segment[near]
        entries = np.concatenate([entries, mix((content[segment] - values[near]) ^ place[segment])])
    return entries


def _indexed(edges: np.ndarray, plan: dict[int, tuple[int, int]]):
    def compute(texts: list[bytes | None]) -> list[list]:
        sizes, shapes, entries = [], [], []
        for members in shingle_sets([t or b"" for t in texts], SHINGLE_WORDS):
            sizes.append(len(members))
            shapes.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
            own = int(np.searchsorted(edges, len(members), "right")) - 1
            found = [index_entries(members, band, *plan[band]) for band in (own - 1, own) if band in plan]
            entries.append(np.concatenate(found).view(np.int64) if found else None)
        return [sizes, shapes, entries]

    return compute


def _sets(texts: list[bytes | None]) -> list[list]:
    members = list(shingle_sets([t or b"" for t in texts], SHINGLE_WORDS))
    shapes = [hashlib.blake2b(m.tobytes(), digest_size=16).digest() for m in members]
    return [shapes, [m.view(np.int64) for m in members]]


def _allotment(rows: DataFrame, percent: int) -> tuple[np.ndarray, dict[int, tuple[int, int]]]:
    """Bands up to the longest text, and the segments of each, from how many documents have about its size."""
    size, ratio = utf8_bytes(), float(np.log(100 / percent))
    # A band is a tenth wider than the last, so there are few of them at any size.
    scale = F.floor(F.log(F.greatest(size / WORD_BYTES, F.lit(1))) / ratio).cast("int")
    counts = rows.groupBy(scale.alias("scale")).agg(F.count("*").alias("n"), F.max(size).alias("longest")).collect()
    edges = size_bands(max((r.longest // 2 + 1 for r in counts), default=1), percent)
    documents = {r.scale: r.n for r in counts}
    plan = {}
    for band, (first, after) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        if differences := (after - 1) * (100 - percent) // percent:
            near = int(np.log(after) / ratio)
            plan[band] = allot(differences, first, sum(documents.get(near + i, 0) for i in (-1, 0, 1)))
    return edges, plan


def nearly_equal_documents(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Classes of documents whose sets of three-word runs are ``percent`` % alike or more.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document row: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id`` (smallest id that links lead to). Documents
    without words are linked with nothing. Repeated rows share an id and so a
    result. Rows without an id are in the class of their text, or in none.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "set-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    rows = text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    fields = "n_shingles long, shape binary, entries array<long>"
    coded = stored(with_text_results(rows, fields, _indexed(*_allotment(rows, percent))), "coded")

    # Equal sets are one node, named by its smallest document.
    named = coded.where("n_shingles > 0").groupBy("shape").agg(F.min("doc_id").alias("node"))
    nodes = stored(named.where("node is not null"), "nodes")
    own = coded.select("shape", F.col("doc_id").alias("node"), "entries").join(nodes, ["shape", "node"])
    entries = own.select("node", F.explode("entries").alias("entry"))
    last = F.max("node").over(Window.partitionBy("entry"))
    shared = entries.withColumn("first", F.min("node").over(Window.partitionBy("entry"))).withColumn("last", last)
    members = stored(shared.where("first < last").select(F.col("entry").alias("group"), "node").distinct(), "members")

    met = members.select("node").distinct()
    wanted = nodes.join(met, "node").select(F.col("node").alias("doc_id"), "shape")
    texts = rows.join(wanted.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    # A repeated id can stand for several texts; the node's is the one of its shape.
    sets = with_text_results(texts, "shape binary, members array<long>", _sets).join(wanted, ["doc_id", "shape"])
    sets = stored(sets.select(F.col("doc_id").alias("node"), "members").dropDuplicates(["node"]), "sets")

    classes = nodes.join(links_in_groups(members, sets, percent), "node", "left")
    classes = classes.select("shape", F.coalesce("component", "node").alias("class"))
    found = coded.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("shape")).alias("shape"))
    return found.join(classes, "shape", "left").select(
        "doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id")
    )
