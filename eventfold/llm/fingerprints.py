"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases by its content alone. Adjacent names, at first those
of characters, are reduced by deterministic coin tossing: a name becomes the
position and value of the lowest bit in which it differs from its predecessor,
until labels are small; phrases begin at the smallest labels around. A phrase
is named by what it holds, and the sequence of phrase names is parsed in the
same way, level by level. Where a phrase begins depends on a few neighbours
only, so a passage gets the same phrases inside wherever it stands.

A fingerprint is the set of the smallest 64 phrase names of a text, so two
fingerprints tell which share of their phrases two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.tasks import text_rows
from eventfold.llm.textcodes import range_codes
from eventfold.session import scratch_path

NAMES = 64
LEVELS = 5
#: Phrases of the first levels hold a few characters and are common to all texts of a language.
FIRST_LEVEL = 2
#: Characters parsed at a time. Longer texts are parsed in parts; a few phrases around each cut differ.
BUFFER_CHARS = 1 << 18


def _toss(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Position and value of the lowest bit in which each name differs from the one before it.

    Nothing comes before a text's first name, so it is compared with its complement.
    """
    one = names.dtype.type(1)
    differing = np.empty_like(names)
    np.bitwise_xor(names[1:], names[:-1], out=differing[1:])
    differing[starts] = ~names.dtype.type(0)
    position = np.bitwise_count(~differing & (differing - one))
    bit = ((names >> position) & one).astype(np.uint8)
    return (position << np.uint8(1)) | bit


def parse_level(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names over the names of several texts, and where each text begins, before and after.

    Equal neighbours get equal labels, so a run of one name stays within a phrase.
    """
    labels = names if names.dtype == np.uint32 else (names >> np.uint64(32)).astype(np.uint32)
    for _ in range(3):
        labels = _toss(labels, starts)
    begins = np.zeros(len(names), bool)
    begins[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    # What follows a text in the buffer must not matter to it.
    begins[starts[1:] - 1] = False
    begins[starts] = True
    phrases = np.flatnonzero(begins)
    return range_codes(names, phrases, np.append(phrases[1:], len(names))), np.searchsorted(phrases, starts)


def _parts(texts: list[str]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        for at in range(0, len(chars), BUFFER_CHARS):
            owners.append(owner)
            parts.append(chars[at : at + BUFFER_CHARS])
            size += len(parts[-1])
            if size >= BUFFER_CHARS:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest phrase names of each text, as sorted 32-bit codes; none for an empty text."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for owners, parts in _parts(texts):
        names = np.concatenate(parts)
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        for level in range(1, LEVELS + 1):
            names, starts = parse_level(names, starts)
            if level >= FIRST_LEVEL:
                for text, start, end in zip(owners, starts.tolist(), [*starts[1:].tolist(), len(names)]):
                    found[text].append(names[start:end])
    return [_smallest(np.concatenate(f)) if f else np.empty(0, np.uint32) for f in found]


def _smallest(names: np.ndarray) -> np.ndarray:
    return np.unique((names >> np.uint64(32)).astype(np.uint32))[:NAMES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of phrases in common, 0 to 1, estimated on the smallest names of both texts together."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.union1d(a, b)[:NAMES]
    common = np.intersect1d(a, b, assume_unique=True)
    shared = int(np.searchsorted(common, both[-1], "right"))
    return 2 * shared / (len(both) + shared)


def as_text(names: np.ndarray) -> str:
    return names.astype(">u4").tobytes().hex()


_RESULT = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
_COLUMNS = [c.split()[0] for c in _RESULT.split(", ")]


def _compare(texts: list[str], nexts: list[str], prints: list[np.ndarray], next_prints: list[np.ndarray]) -> list[tuple]:
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, nexts)]
    return [
        (len(t), hashlib.sha256(e.encode()).hexdigest(), as_text(p), as_text(ep), likeness(p, ep), likeness(p, np_))
        for t, e, p, ep, np_ in zip(texts, edited, prints, fingerprints(edited), next_prints)
    ]


def _table(ids: list, results: list[tuple], role: str | None = None, texts: list | None = None) -> pa.RecordBatch:
    columns = list(zip(*results)) if results else [[None] * len(ids)] * len(_COLUMNS)
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    arrays = [pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))]
    arrays += [pa.array([role] * len(ids), pa.string()), pa.array(texts or [None] * len(ids), pa.string())]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", *_COLUMNS, "role", "text"])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document of a sorted partition with the next; its first and last are passed on with their texts."""
    held = None
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            ids, texts = part.column("doc_id").to_pylist(), [t or "" for t in part.column("text").to_pylist()]
            prints = fingerprints(texts)
            if held is None:
                yield _table(ids[:1], [], "first", texts[:1])
            else:
                ids, texts, prints = [held[0], *ids], [held[1], *texts], [held[2], *prints]
            if len(ids) > 1:
                yield _table(ids[:-1], _compare(texts[:-1], texts[1:], prints[:-1], prints[1:]))
            held = ids[-1], texts[-1], prints[-1]
    if held is not None:
        yield _table([held[0]], [], "last", [held[1]])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, nexts = (batch.column(c).to_pylist() for c in ("text", "next_text"))
        yield _table(batch.column("doc_id").to_pylist(), _compare(texts, nexts, fingerprints(texts), fingerprints(nexts)))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and of each after half of it was replaced by the next document.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    The next document has the next larger id, after the last comes the first;
    rows that share an id follow each other by text, and rows without an id
    come before all others. The last half of a text (rounded down) is replaced
    by as much of the next text's beginning as there is. Null counts as empty.
    An empty text has an empty fingerprint, like no text but another empty one.
    """
    spark = docs.sparkSession
    rows = text_rows(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = f"doc_id long, {_RESULT}, role string, text string"
    path = scratch_path(spark, "fingerprints")
    # Texts are moved once; only those at the edges of partitions are looked at again.
    compared = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(_in_order, schema)
    compared.write.option("compression", "zstd").parquet(path)
    found = spark.read.schema(schema).parquet(path)

    edges = found.where("role is not null")
    order = Window.orderBy(F.col("doc_id").asc_nulls_first(), F.col("role").asc())
    start = Window.partitionBy()
    slim = edges.select("doc_id", "role").withColumn("next", F.lead(F.struct("doc_id")).over(order))
    begin = F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).over(start)["doc_id"]
    slim = slim.withColumn("begin", begin).where("role = 'last'")
    slim = slim.select("doc_id", F.when(F.col("next").isNull(), F.col("begin")).otherwise(F.col("next.doc_id")).alias("next_id"))
    lasts = edges.where("role = 'last'").select(F.col("doc_id").alias("last_id"), "text")
    firsts = edges.where("role = 'first'").select(F.col("doc_id").alias("first_id"), F.col("text").alias("next_text"))
    pairs = (
        slim.join(lasts, F.col("doc_id").eqNullSafe(F.col("last_id")))
        .join(firsts, F.col("next_id").eqNullSafe(F.col("first_id")))
        .select("doc_id", "text", "next_text")
    )
    closed = pairs.mapInArrow(_pairs, schema)
    return found.where("role is null").unionByName(closed).drop("role", "text")
