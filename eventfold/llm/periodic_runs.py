"""Stretches of text that repeat themselves: menus, boilerplate loops, stuck generators.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, for at least two periods. It shows as a diagonal: word ``i`` equals
word ``i - lag`` for as many words as the run has beyond its first period.
Words are read in order, and each one's earlier occurrences lengthen the
diagonals of their lags; a diagonal that ends long enough is a run.

Only lags that can become runs are followed. A run of a long period repeats at
least that many words, so it repeats one of the blocks that lie at multiples of
a quarter of the period's power of two. Long lags are therefore opened by
earlier occurrences of whole blocks, short ones by single words. A block has at
most two blocks' worth of such occurrences in reach, so a text of ``n`` words
takes about ``n log n`` steps however often its words repeat.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tasks import text_rows, with_text_results
from eventfold.llm.textcodes import mix

#: Words that a run has at least, whatever its period.
MIN_WORDS = 12
#: Lags below this are followed word by word.
WORD_LAGS = 16
_BASE = 0x9E3779B97F4A7C15


class _Ranges:
    """Compares ranges of a sequence of codes by their polynomial codes, whatever their length."""

    def __init__(self, codes: np.ndarray) -> None:
        self.up = np.full(len(codes) + 1, _BASE, np.uint64)
        self.up[0] = 1
        np.multiply.accumulate(self.up, out=self.up)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes + np.uint64(1)) * self.up[:-1], out=self.sums[1:])

    def equal(self, starts: np.ndarray, ends: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Which ranges equal the ones ``lags`` before them; those outside the sequence equal nothing."""
        inside = (starts >= lags) & (ends < len(self.sums))
        starts, ends = np.where(inside, starts, lags), np.where(inside, ends, lags)
        here = self.sums[ends] - self.sums[starts]
        there = self.sums[ends - lags] - self.sums[starts - lags]
        return inside & (here == there * self.up[lags])


def _word_diagonals(codes: np.ndarray) -> list[np.ndarray]:
    found = []
    for lag in range(1, min(WORD_LAGS, len(codes))):
        equal = np.zeros(len(codes) - lag + 2, bool)
        np.equal(codes[lag:], codes[:-lag], out=equal[1:-1])
        edges = np.flatnonzero(equal[1:] != equal[:-1]) + lag
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= max(lag, MIN_WORDS - lag)
        found.append(np.stack([starts[long] - lag, ends[long], np.full(long.sum(), lag)], 1))
    return found


def _block_diagonals(ranges: _Ranges, blocks: np.ndarray, size: int) -> np.ndarray:
    """Runs with periods from ``2 * size`` up to ``4 * size``; ``blocks`` codes the ``size`` words from each place."""
    marks = np.arange(0, len(blocks), size)
    table = np.zeros(1 << 22, bool)
    slots = (blocks & np.uint64(len(table) - 1)).astype(np.intp)
    table[slots[marks]] = True
    places = np.flatnonzero(table[slots])
    _, names = np.unique(blocks[places], return_inverse=True)
    keys = names * len(blocks) + places
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    of_marks = keys[places % size == 0]
    marks = of_marks % len(blocks)
    first = of_marks - np.minimum(4 * size - 1, marks)
    low, high = np.searchsorted(keys, first), np.searchsorted(keys, of_marks - 2 * size, "right")
    counts = np.maximum(high - low, 0)
    ends = np.cumsum(counts)
    earlier = places[np.arange(counts.sum()) + np.repeat(low - ends + counts, counts)]
    marks = np.repeat(marks, counts)
    lags = marks - earlier
    # Neighbouring blocks of one lag are one diagonal.
    order = np.lexsort((marks, lags))
    marks, lags = marks[order], lags[order]
    new = np.ones(len(marks), bool)
    new[1:] = (lags[1:] != lags[:-1]) | (marks[1:] != marks[:-1] + size)
    begins = np.flatnonzero(new)
    lasts = np.append(begins[1:], len(marks)) - 1 if len(marks) else begins
    lags, starts, ends = lags[begins], marks[begins], marks[lasts] + size
    # No further block matches on either side, so what is left is shorter than one.
    reach = size // 2
    while reach:
        starts = starts - reach * ranges.equal(starts - reach, starts, lags)
        ends = ends + reach * ranges.equal(ends, ends + reach, lags)
        reach //= 2
    long = ends - starts >= lags
    return np.stack([starts - lags, ends, lags], 1)[long]


def periodic_runs(codes: np.ndarray, longest: int | None = None) -> np.ndarray:
    """``start, end, period`` of all runs in a sequence of codes, by start, then period.

    No run is longer than ``longest``, where given.
    """
    found = _word_diagonals(codes)
    blocks, size, ranges = mix(codes + np.uint64(1)), 1, _Ranges(codes)
    while 4 * size <= (len(codes) if longest is None else longest):
        if 2 * size >= WORD_LAGS:
            found.append(_block_diagonals(ranges, blocks, size))
        blocks = mix(mix(blocks[:-size]) + blocks[size:])
        size *= 2
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    # A run also shows at multiples of its period, over the same words.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[~same]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[bytes | None]) -> list[list]:
    found, collapsed = [], []
    split = [(t or b"").split() for t in texts]
    flat = list(chain.from_iterable(split))
    names = {word: name for name, word in enumerate(dict.fromkeys(flat))}
    codes = np.fromiter(map(names.__getitem__, flat), np.uint64, len(flat))
    sizes = [len(words) for words in split]
    bounds = np.cumsum([0, *sizes])
    # Words of different texts never match, so that all texts are searched at once.
    owners = np.repeat(np.arange(len(split), dtype=np.uint64), sizes)
    runs = periodic_runs(codes + owners * np.uint64(len(names)), max(sizes, default=0))
    first = np.searchsorted(runs[:, 0], bounds)
    for i, words in enumerate(split):
        own = runs[first[i] : first[i + 1]] - [bounds[i], bounds[i], 0]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        found.append([{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()])
        collapsed.append(b" ".join(words).decode())
    return [found, collapsed]


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text without repeated periods, a row per document row.

    Words are separated by ASCII white space and compared exactly. ``runs`` has
    ``start`` (number of the first word, from 0), ``length`` and the smallest
    ``period`` of every stretch of at least 12 words and two periods, by start,
    then period. ``collapsed`` has each run's first period only, with single
    spaces. A null or blank text has no runs and an empty collapsed text. Other
    columns are ignored.
    """
    fields = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_text_results(text_rows(docs, id_col, text_col), fields, _runs_of_texts)


def run_report(found: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    order = F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period))
    longest = F.array_min(order)
    length, period = -longest["col1"], longest["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
