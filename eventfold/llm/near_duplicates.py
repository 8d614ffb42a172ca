"""Groups of near-duplicate documents, by fast similarity sketching and exact verification.

A document's set is its distinct runs of five words. A sketch places each
member of the set into one of 128 bins by a hash, round after round, until
every bin has a value; a bin keeps its first and smallest. Two sets agree in
about as many bins as they share members, and a few rounds fill all bins where
one hash per bin would need 128.

Bands of four bins make documents candidates. At a similarity of 0.8, a pair
shares none of 32 bands once in 20 million. Candidates are verified on their
full sets, in time linear in the size of a band.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.similar_sets import links_in_groups
from eventfold.llm.tasks import text_rows, with_text_results
from eventfold.llm.textcodes import mix, shingle_sets
from eventfold.session import scratch_path

SHINGLE_WORDS = 5
BINS, BAND_BINS = 128, 4

_ROUNDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_EMPTY = np.uint64(2**64 - 1)


def similarity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The 128 bins of each set of 64-bit codes, one row a set; empty sets have empty bins.

    The first 128 rounds place members by hash; the next 128 put all members
    into one bin each, so that even one member fills every bin. Values of an
    earlier round are smaller. A set takes part until its bins are full.
    """
    bins = np.full((len(sets), BINS), _EMPTY)
    members, owners = np.concatenate([np.empty(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for round_, seed in enumerate(_ROUNDS):
        values = mix(members ^ seed)
        ranked = (np.uint64(round_) << np.uint64(55)) | (values >> np.uint64(9))
        places = (values & np.uint64(BINS - 1)).astype(np.intp) if round_ < BINS else round_ - BINS
        np.minimum.at(bins.reshape(-1), owners * BINS + places, ranked)
        open_ = (bins == _EMPTY).any(axis=1)[owners]
        members, owners = members[open_], owners[open_]
        if not len(members):
            break
    return bins


def similarity_sketch(members: np.ndarray) -> np.ndarray:
    """The 128 bins of one set."""
    return similarity_sketches([members])[0]


def band_codes(bins: np.ndarray) -> np.ndarray:
    """One code per band of four bins, for each row of ``bins``; bands at different places have different codes."""
    bands = bins.reshape(len(bins), -1, BAND_BINS)
    codes = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (len(bins), 1))
    for column in range(BAND_BINS):
        codes = mix(codes ^ bands[:, :, column])
    return codes


def _as_longs(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.int64)


def _coded(texts: list[bytes | None]) -> list[list]:
    sets = list(shingle_sets([t or b"" for t in texts], SHINGLE_WORDS))
    shapes = [hashlib.blake2b(members.tobytes(), digest_size=16).digest() for members in sets]
    bands = _as_longs(band_codes(similarity_sketches(sets)))
    return [[len(members) for members in sets], shapes, [b if len(m) else None for b, m in zip(bands, sets)]]


def _sets(texts: list[bytes | None]) -> list[list]:
    members = list(shingle_sets([t or b"" for t in texts], SHINGLE_WORDS))
    return [[hashlib.blake2b(m.tobytes(), digest_size=16).digest() for m in members], [_as_longs(m) for m in members]]


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` % or more.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id of its group) and ``kept`` (it is that
    document). Documents without words are linked with nothing, so each is its
    own group. Repeated rows share an id and so a result. Rows without an id
    join the group of their text, or have a null group and are kept.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    rows = text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    coded = stored(with_text_results(rows, "n_shingles long, shape binary, bands array<long>", _coded), "coded")

    # Equal sets are one node, named by its smallest document.
    named = coded.where("n_shingles > 0").groupBy("shape").agg(F.min("doc_id").alias("node"))
    nodes = stored(named.where("node is not null"), "nodes")
    own = coded.select("shape", F.col("doc_id").alias("node"), "bands").join(nodes, ["shape", "node"])
    # Repeated rows would cancel each other in the combined hash below; they are dropped while a node is one row.
    slots = stored(own.dropDuplicates(["shape", "node"]).select("node", F.explode("bands").alias("band")), "slots")
    bands = (
        slots.groupBy("band")
        .agg(
            F.min("node").alias("hub"),
            F.max("node").alias("last"),
            F.count("*").alias("n"),
            F.expr("bit_xor(xxhash64(node))").alias("who"),
        )
        .where("hub < last")
        # Bands with the same documents are looked at once.
        .groupBy("hub", "last", "n", "who")
        .agg(F.min("band").alias("band"))
        .select("band")
    )
    members = stored(slots.join(bands, "band"), "members")

    wanted = nodes.join(members.select("node").distinct(), "node").select(F.col("node").alias("doc_id"), "shape")
    texts = rows.join(wanted.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    # A repeated id can stand for several texts; the node's is the one of its shape.
    sets = with_text_results(texts, "shape binary, members array<long>", _sets).join(wanted, ["doc_id", "shape"])
    sets = stored(sets.select(F.col("doc_id").alias("node"), "members"), "sets")

    linked = links_in_groups(members.withColumnRenamed("band", "group"), sets, percent)
    groups = nodes.join(linked, "node", "left").select("shape", F.coalesce("component", "node").alias("group"))
    found = coded.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("shape")).alias("shape"))
    component = F.coalesce("group", "doc_id")
    return found.join(groups, "shape", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, with one document of each near-duplicate group.

    Rows equal in all columns count as copies of each other, also without words.
    """
    kept = near_duplicate_groups(docs, percent).where("kept").groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n"))
    # The documents' own columns stay inside a struct, so none can clash with these.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "doc_id").join(kept, F.col("doc_id").eqNullSafe(F.col("id")))
    once, repeated = rows.where("n = 1").select("row.*"), rows.where("n > 1").select("row.*")
    return once.unionByName(repeated.dropDuplicates())
