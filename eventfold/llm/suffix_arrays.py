"""Suffix arrays by the difference-cover algorithm, with whole-array steps only."""

from __future__ import annotations

import numpy as np


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """Numbers in the order of the rows of several columns, compared from the first column on."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        top = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // top:
            key = np.unique(key, return_inverse=True)[1]
        key = key * top + column
    return key


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Ranks of keys from 1; equal keys have equal ranks."""
    top = int(keys.max(initial=0)) + 1
    if top > 4 * len(keys) + 1024:
        return np.unique(keys, return_inverse=True)[1] + 1
    present = np.zeros(top, np.int64)
    present[keys] = 1
    return np.cumsum(present)[keys]


def suffix_array(text: np.ndarray, reach: float = np.inf) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (numbers from 1), in order of the suffixes.

    Suffixes equal in their first ``reach`` numbers may come in any order.

    Suffixes at positions that are no multiple of 3 are sampled. Their first
    three numbers are sorted and named; if names repeat, the sequence of names
    is sorted in the same way. The order of the rest follows from their first
    number and the sampled suffix behind it. Both lists are merged by keys that
    any two suffixes have in common.
    """
    size = len(text)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    # One suffix past the end keeps the last of the first class apart from the second class.
    sampled = np.concatenate([np.arange(1, size + 2, 3), np.arange(2, size + 1, 3)])
    names = _ranks(_keys([padded[np.minimum(sampled + i, size + 3)] for i in range(3)]))
    if names.max() == len(names):
        order = np.empty(len(names), np.int64)
        order[names - 1] = np.arange(len(names))
    elif reach <= 3:
        order = np.argsort(names, kind="stable")
    else:
        order = suffix_array(names, np.ceil(reach / 3))
        names = np.empty(len(names), np.int64)
        names[order] = np.arange(1, len(names) + 1)
    rank = np.zeros(size + 4, np.int64)
    rank[sampled] = names
    sampled = sampled[order]
    sampled = sampled[sampled < size]

    def by_one(at: np.ndarray) -> np.ndarray:
        return padded[at] * (size + 4) + rank[at + 1]

    def by_two(at: np.ndarray) -> np.ndarray:
        return pairs[at] * (size + 4) + rank[at + 2]

    pairs = _ranks(_keys([padded[: size + 1], padded[1 : size + 2]]))
    rest = np.arange(0, size, 3)
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    # The place of one of the rest is the number of suffixes before it in each class.
    before = np.searchsorted(by_one(ones), by_one(rest)) + np.searchsorted(by_two(twos), by_two(rest))
    # Counts can only fall between suffixes that are equal as far as they were compared.
    place = np.arange(len(rest)) + np.maximum.accumulate(before)
    suffixes = np.empty(size, np.int64)
    free = np.ones(size, bool)
    free[place] = False
    suffixes[place] = rest
    suffixes[free] = sampled
    return suffixes
