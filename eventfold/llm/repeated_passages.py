"""Removing passages that an earlier document already has, by suffix sorting.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. To find these strings, suffixes are sorted with the
difference-cover algorithm and neighbours in that order are compared. Sorting
every suffix of a large corpus would move many times its size, so text that
cannot repeat, or repeats as a whole, is folded away first, without loss:

1. Every 50-byte string is assigned to one of its 20-byte substrings, its
   anchor: the one with the smallest hash. Equal strings have equal anchors. The
   strings of one anchor are neighbours and make up a segment.
2. An anchor that only one segment has cannot repeat. A segment that an earlier
   document has as a whole is removed as a whole.
3. What is left are the first copies of different segments around the same
   anchor, such as the edges of an edit. Their texts are suffix-sorted, each
   anchor in one task. An anchor with more text than a task can sort, such as a
   line that many documents have, has its strings sorted across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.suffix_arrays import suffix_array
from eventfold.llm.tasks import small_batches, text_rows, utf8_bytes
from eventfold.llm.textcodes import BUFFER_BYTES, mix, range_codes
from eventfold.session import scratch_path

STRING_BYTES, ANCHOR_BYTES = 50, 20
#: Texts whose anchors, or whose open segments, one task looks at together, in bytes on average.
ANCHOR_BLOCK, SORT_BLOCK = 24 << 20, 1 << 20
#: Most text of one anchor that a single task sorts, in bytes.
ANCHOR_MOST = 4 << 20
_PLACE = np.uint64((1 << 22) - 1)


def _segments_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of the texts ``data[start:end]``: text, first byte, end, anchor code and segment code."""
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    anchors = range_codes(data, places, places + ANCHOR_BYTES)
    # The smallest hash of each string, and on ties the leftmost; the low bits say where it is.
    least = (anchors & ~_PLACE) | places.astype(np.uint64)
    wide, width = 1, STRING_BYTES - ANCHOR_BYTES + 1
    while 2 * wide <= width:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    if wide < width:
        least = np.minimum(least[: wide - width], least[width - wide :])
    chosen = (least & _PLACE).astype(np.int64)
    owner = np.full(len(chosen), -1)
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        owner[start : max(start, end - STRING_BYTES + 1)] = i
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])]))
    end = np.append(first[1:], len(chosen)) - 1 + STRING_BYTES
    inside = owner[first] >= 0
    first, end = first[inside], end[inside]
    # Anchors can be short: those taken for equal only add to what is sorted. Segments taken for equal are removed.
    return owner[first], first, end, anchors[chosen[first]] >> np.uint64(16), range_codes(data, first, end)


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of several texts at a time, with positions within each text.

    Longer texts are cut into overlapping parts. A cut can split a segment, never a string.
    """
    overlap = STRING_BYTES - 1
    batch: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), BUFFER_BYTES):
            part = text[at : at + BUFFER_BYTES + overlap]
            if len(part) >= STRING_BYTES:
                batch.append((i, at, part))
                size += len(part) + 1
            if size >= BUFFER_BYTES:
                yield _batch_segments(batch)
                batch, size = [], 0
    if batch:
        yield _batch_segments(batch)


def _batch_segments(batch: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(part) for _, _, part in batch])
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    data = np.frombuffer(b"\0".join(part for _, _, part in batch), np.uint8)
    part, first, end, anchor, code = _segments_of(data, starts, starts + lengths)
    shift = np.array([at for _, at, _ in batch]) - starts
    return np.array([i for i, _, _ in batch])[part], first + shift[part], end + shift[part], anchor, code


def _keys(anchor: np.ndarray, code: np.ndarray) -> np.ndarray:
    return mix(anchor ^ mix(code))


_MARKS = "block int, docs binary, high binary, low binary, codes binary"
_ANSWERS = "part int, docs binary, keys binary, gone binary"


def _mark(blocks: int):
    """Anchors of a batch of documents, by block; within the batch, only a segment's first document speaks for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch.column("doc").to_numpy()
            found = list(segments([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]))
            if not found:
                continue
            owner, _, _, anchor, code = (np.concatenate(x) for x in zip(*found))
            doc, key = ids[owner], _keys(anchor, code)
            order = np.lexsort((doc, key))
            doc, key, anchor, code = doc[order], key[order], anchor[order], code[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            first = doc[new][np.cumsum(new) - 1]
            later = doc > first
            # A later copy's answer is known already; it travels with block numbers below zero.
            block = np.where(later, -1 - (doc % blocks), (anchor % np.uint64(blocks)).astype(np.int64))
            send = new | later
            doc, key, anchor, code, block = doc[send], key[send], anchor[send], code[send], block[send]
            # Runs of one document compress well.
            order = np.lexsort((doc, block))
            cuts = np.flatnonzero(np.diff(block[order], prepend=block[order][:1] - 1))
            parts = np.split(order, cuts[1:])
            values = (doc, (anchor >> np.uint64(32)).astype(np.uint16), anchor.astype(np.uint32), code)
            columns = [pa.array([int(block[p[0]]) for p in parts], pa.int32())]
            columns += [pa.array([v[p].tobytes() for p in parts], pa.binary()) for v in values]
            yield pa.RecordBatch.from_arrays(columns, ["block", "docs", "high", "low", "codes"])

    return run


def _answer(table: pa.Table, parts: int) -> pa.Table:
    """Which segments of which documents are gone as a whole, and which are open.

    The answers for all documents of one of the ``parts`` travel as one row: a
    document has anchors in many blocks, and a row for each would outgrow the input.
    """
    kinds = (("docs", np.int64), ("high", np.uint16), ("low", np.uint32), ("codes", np.uint64))
    doc, high, low, code = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in kinds)
    anchor = (high.astype(np.uint64) << np.uint64(32)) | low
    if table["block"][0].as_py() < 0:
        key, gone, open_ = _keys(anchor, code), np.ones(len(doc), bool), np.zeros(len(doc), bool)
    else:
        order = np.lexsort((doc, code, anchor))
        doc, anchor, code = doc[order], anchor[order], code[order]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new = new_anchor | np.concatenate([[True], code[1:] != code[:-1]])
        gone = doc > doc[new][np.cumsum(new) - 1]
        group = np.cumsum(new_anchor) - 1
        open_ = ~gone & (np.bincount(group[new])[group] > 1)
        key = _keys(anchor, code)
    known = gone | open_
    doc, key, gone = doc[known], key[known], gone[known]
    part = doc % parts
    order = np.lexsort((doc, part))
    doc, key, gone, part = doc[order], key[order], gone[order], part[order]
    runs = _runs(part)
    return pa.table(
        {
            "part": pa.array([int(part[r.start]) for r in runs], pa.int32()),
            "docs": pa.array([doc[r].tobytes() for r in runs], pa.binary()),
            "keys": pa.array([key[r].tobytes() for r in runs], pa.binary()),
            "gone": pa.array([gone[r].tobytes() for r in runs], pa.binary()),
        }
    )


def _runs(values: np.ndarray) -> list[slice]:
    """Where each run of equal values starts and ends."""
    cuts = np.flatnonzero(np.diff(values, prepend=values[:1] - 1))
    return [slice(a, z) for a, z in zip(cuts.tolist(), [*cuts[1:].tolist(), len(values)])]


def _by_document(table: pa.Table) -> pa.Table:
    """The answers of all blocks for some documents, one row for each document."""
    kinds = (("docs", np.int64), ("keys", np.uint64), ("gone", bool))
    doc, key, gone = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in kinds)
    order = np.argsort(doc, kind="stable")
    doc, key, gone = doc[order], key[order], gone[order]
    runs = _runs(doc)
    return pa.table(
        {
            "doc": pa.array([int(doc[r.start]) for r in runs], pa.int64()),
            "gone": pa.array([key[r][gone[r]].tobytes() for r in runs], pa.binary()),
            "open": pa.array([key[r][~gone[r]].tobytes() for r in runs], pa.binary()),
        }
    )


_JUDGED = "doc_id long, doc long, row long, text binary, gone binary, open array<struct<anchor:long,start:int,text:binary>>"


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the answers to whole texts; the texts of open segments are passed on."""
    segment = pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("text", pa.binary())])
    for batch in small_batches(batches):
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        answers = [[a or b"" for a in batch.column(c).to_pylist()] for c in ("gone", "open")]
        gone: list[list[np.ndarray]] = [[] for _ in texts]
        open_: list[list[dict]] = [[] for _ in texts]
        asked = [i for i, answer in enumerate(zip(*answers)) if any(answer)]
        for owner, first, end, anchor, code in segments([texts[i] for i in asked]):
            key = _keys(anchor, code)
            cuts = np.searchsorted(owner, np.arange(len(asked) + 1))
            for j in range(int(owner[0]), int(owner[-1]) + 1):
                i, part = asked[j], slice(cuts[j], cuts[j + 1])
                out = np.isin(key[part], np.frombuffer(answers[0][i], np.uint64))
                gone[i].append(np.stack([first[part][out], end[part][out]], 1))
                still = np.isin(key[part], np.frombuffer(answers[1][i], np.uint64))
                for a, s, e in zip(anchor[part][still].view(np.int64).tolist(), first[part][still].tolist(), end[part][still].tolist()):
                    open_[i].append({"anchor": a, "start": s, "text": texts[i][s:e]})
        ranges = [np.concatenate(g).astype(np.int64).tobytes() if g else b"" for g in gone]
        columns = [batch.column(c) for c in ("doc_id", "doc", "row")]
        columns += [pa.array(texts, pa.binary()), pa.array(ranges, pa.binary()), pa.array(open_, pa.list_(segment))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc", "row", "text", "gone", "open"])


def _ranked(text: np.ndarray) -> np.ndarray:
    """The same text over an alphabet without gaps, so that names of three letters are small."""
    return np.cumsum(np.bincount(text) > 0)[text]


def repeated_strings(passages: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of 50 bytes that a passage of a smaller document also has: their passage and start."""
    lengths = np.array([len(p) for p in passages])
    begins = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int64)
    text = np.zeros(int(lengths.sum()) + len(lengths), np.int64)
    data = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8)
    text[:] = data
    text += 2
    text[begins + lengths] = 1
    order = suffix_array(_ranked(text), STRING_BYTES)
    passage = np.searchsorted(begins, order, "right") - 1
    whole = order + STRING_BYTES <= (begins + lengths)[passage]
    order, passage = order[whole], passage[whole]
    same = np.zeros(len(order), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, STRING_BYTES) if len(order) else None
    for at in range(1, len(order), 1 << 16):
        upto = min(len(order), at + (1 << 16))
        same[at:upto] = (windows[order[at:upto]] == windows[order[at - 1 : upto - 1]]).all(1)
    if not len(order):
        return order, order
    groups = np.flatnonzero(~same)
    earliest = np.minimum.reduceat(docs[passage], groups)
    later = docs[passage] > earliest[np.cumsum(~same) - 1]
    return passage[later], order[later] - begins[passage[later]]


def _sort_block(table: pa.Table) -> pa.Table:
    docs, rows, starts = (table[c].to_numpy() for c in ("doc", "row", "start"))
    passage, at = repeated_strings(table["text"].to_pylist(), docs)
    order = np.lexsort((rows[passage], docs[passage]))
    passage, at = passage[order], at[order] + starts[passage[order]]
    doc, row = docs[passage], rows[passage]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (row[1:] != row[:-1])
    cuts = np.flatnonzero(new)
    parts = np.split(at.astype(np.int64), cuts[1:]) if len(cuts) else []
    return pa.table(
        {
            "doc": pa.array(doc[cuts], pa.int64()),
            "row": pa.array(row[cuts], pa.int64()),
            "strings": pa.array([p.tobytes() for p in parts], pa.binary()),
        }
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of one sorted range that a smaller document has: rows without ``string``.

    The range before may end with the string that this one starts with. So the
    first documents of the first string are passed on with it, and the last
    string with its first document and no ``strings``.
    """
    names = ["doc", "row", "strings", "string"]
    first = last = None
    least = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, row, start = (batch.column(c).to_numpy() for c in ("doc", "row", "start"))
        data = np.frombuffer(b"".join(batch.column("string").to_pylist()), np.uint8).reshape(-1, STRING_BYTES)
        new = np.concatenate([[True], (data[1:] != data[:-1]).any(1)])
        top, group, earliest = data[0].tobytes(), np.cumsum(new) - 1, doc[new]
        if top == last:
            earliest[0] = least
        first = top if first is None else first
        later = doc > earliest[group]
        asked = ~later & (group == 0) & (top == first)
        last, least = data[-1].tobytes(), int(earliest[-1])
        send = np.flatnonzero(later | asked)
        starts = [s.tobytes() for s in start[send].astype(np.int64)]
        strings = [top if a else None for a in asked[send].tolist()]
        columns = [pa.array(doc[send]), pa.array(row[send]), pa.array(starts, pa.binary()), pa.array(strings, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)
    if last is not None:
        columns = [pa.array([least]), pa.array([0]), pa.array([None], pa.binary()), pa.array([last], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)


def _sort_across_tasks(opened: DataFrame, ranges: int, path: str) -> DataFrame:
    """What ``_sort_block`` finds, for anchors of any size: all strings are sorted as rows, in ``ranges``."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("text") - STRING_BYTES))
    string = F.substring("text", F.col("at") + 1, F.lit(STRING_BYTES))
    strings = opened.select("doc", "row", "start", "text", at.alias("at"))
    strings = strings.select("doc", "row", (F.col("start") + F.col("at")).alias("start"), string.alias("string"))
    order = ["string", "doc", "row", "start"]
    ordered = strings.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(_compare_neighbours, "doc long, row long, strings binary, string binary").write.parquet(path)
    compared = opened.sparkSession.read.parquet(path)
    ends = compared.where("strings is null").groupBy("string").agg(F.min("doc").alias("least"))
    edges = compared.where("strings is not null").join(ends, "string").where("doc > least")
    return compared.where("string is null").unionByName(edges.drop("least")).select("doc", "row", "strings")


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the found ranges out of each text."""
    for batch in small_batches(batches):
        spans, kept = [], []
        rows = zip(*(batch.column(c).to_pylist() for c in ("text", "gone", "strings")))
        for text, gone, strings in rows:
            whole = np.frombuffer(gone or b"", np.int64).reshape(-1, 2)
            begin = np.frombuffer(b"".join(strings or []), np.int64)
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, np.concatenate([whole[:, 0], begin]), 1)
            np.add.at(edges, np.concatenate([whole[:, 1], begin + STRING_BYTES]), -1)
            covered = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]])
            bounds = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
            spans.append([{"start": a, "end": z} for a, z in bounds.tolist()])
            kept.append(np.frombuffer(text, np.uint8)[covered[1:-1] == 0].tobytes())
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, span), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of 50-byte strings that an earlier document has.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document row: ``doc_id``, ``n_bytes``, ``removed`` (an array
    of ``start`` and ``end`` in bytes) and ``kept`` (the remaining bytes; a cut can
    fall inside a character). Null counts as empty. Rows that share an id do not
    take from each other; rows without an id come after all others.
    """
    spark = docs.sparkSession
    base = scratch_path(spark, "passages")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = text_rows(docs).withColumn("doc", order)
    size = rows.agg(F.sum(utf8_bytes())).first()[0] or 0

    blocks = math.ceil(size / ANCHOR_BLOCK) + 1
    marks = rows.select("doc", "text").mapInArrow(_mark(blocks), _MARKS)
    answers = marks.groupBy("block").applyInArrow(lambda block: _answer(block, blocks), _ANSWERS)
    answers = answers.groupBy("part").applyInArrow(_by_document, "doc long, gone binary, open binary")
    asked = rows.withColumn("row", F.coalesce(F.xxhash64("text"), F.lit(0))).join(answers, "doc", "left")
    asked.select("doc_id", "doc", "row", "text", "gone", "open").mapInArrow(_judge, _JUDGED).write.option(
        "compression", "zstd"
    ).parquet(f"{base}/judged")
    judged = spark.read.parquet(f"{base}/judged")

    opened = judged.select("doc", "row", F.explode("open").alias("segment")).select("doc", "row", "segment.*")
    anchors = opened.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("size"))
    large = F.col("size") > ANCHOR_MOST
    size, large_size, frequent = anchors.agg(
        F.sum("size"), F.sum(F.when(large, F.col("size"))), F.collect_list(F.when(large, F.col("anchor")))
    ).first()
    sort_blocks = math.ceil((size or 0) / SORT_BLOCK) + 1
    # Repeated rows have the same segments.
    sortable = opened.where(~F.col("anchor").isin(frequent)) if frequent else opened
    sortable = sortable.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(sort_blocks)))
    strings = sortable.groupBy("block").applyInArrow(_sort_block, "doc long, row long, strings binary")
    if frequent:
        ranges = math.ceil(large_size / SORT_BLOCK) + 1
        shared = opened.where(F.col("anchor").isin(frequent))
        strings = strings.unionByName(_sort_across_tasks(shared, ranges, f"{base}/compared"))
    strings = strings.groupBy("doc", "row").agg(F.collect_list("strings").alias("strings"))
    # Only documents with open segments wait for the sort; the others' texts stay where they are.
    closed = judged.where(F.size("open") == 0).withColumn("strings", F.lit(None).cast("array<binary>"))
    waiting = judged.where(F.size("open") > 0).join(strings, ["doc", "row"], "left")
    ready = closed.unionByName(waiting)
    ready = ready.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "gone", "strings")
    return ready.mapInArrow(_finish, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def passage_report(cut: DataFrame) -> DataFrame:
    """Sizes of what was removed from each document, and a digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
