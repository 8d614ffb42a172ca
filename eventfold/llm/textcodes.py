"""Word and shingle codes of whole texts, computed with numpy inside tasks.

A text is a UTF-8 byte string. Words are maximal runs of bytes that are not
separators; each gets a 64-bit code that depends on its bytes alone, so equal
words have equal codes in every task and every run. Work memory is bounded:
texts are coded in buffers of about ``BUFFER_BYTES``, and longer texts are cut
between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BUFFER_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

#: White space U+0020 and U+0009 to U+000D separates words.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(codes: np.ndarray) -> np.ndarray:
    """Scatter 64-bit codes: each input bit affects every output bit."""
    codes = codes.astype(np.uint64, copy=True)
    codes ^= codes >> np.uint64(30)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse; grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            size = max(length, BUFFER_BYTES + 4096)
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return self.up, self.down


_powers = _Powers()


def range_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of the byte ranges ``data[start:end]``; equal bytes give equal codes."""
    up, down = _powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _buffers(texts: list[bytes], separators: np.ndarray) -> Iterator[tuple[list[int], list[bytes]]]:
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        start = 0
        while len(text) - start > BUFFER_BYTES:
            end = start + BUFFER_BYTES
            while end < len(text) and not separators[text[end]]:
                end += 1
            yield [owner], [text[start:end]]
            start = end
        owners.append(owner)
        parts.append(text[start:] if start else text)
        size += len(parts[-1])
        if size > BUFFER_BYTES:
            yield owners, parts
            owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def word_codes(texts: list[bytes], separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of all texts in order, and where each text's words begin.

    A-Z count as a-z. The second array has one more entry than there are
    texts: the words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """
    gap = bytes([int(np.flatnonzero(separators)[0])])
    codes, counts = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64)
    for owners, parts in _buffers(texts, separators):
        data = np.frombuffer((gap + gap.join(parts) + gap).lower(), np.uint8)
        edges = np.flatnonzero(np.diff(separators[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        codes.append(range_codes(data, starts, ends))
        begins = np.cumsum([1] + [len(p) + 1 for p in parts[:-1]])
        found = np.bincount(np.searchsorted(begins, starts, "right") - 1, minlength=len(parts))
        np.add.at(counts, owners, found)
    return np.concatenate(codes), np.concatenate([[0], np.cumsum(counts)])


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct codes of each text's runs of ``words`` consecutive words.

    A text of fewer words, but not none, has its whole word sequence as its
    one shingle; a text without words has an empty set.
    """
    codes, bounds = word_codes(texts)
    rolled = np.zeros(max(0, len(codes) - words + 1), np.uint64)
    for i in range(words):
        rolled = rolled * np.uint64(_BASE) + codes[i : i + len(rolled)]
    rolled = mix(rolled)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            yield np.unique(rolled[start : end - words + 1])
        elif end > start:
            whole = np.uint64(end - start)
            for code in codes[start:end]:
                whole = mix(np.array([whole ^ code]))[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.empty(0, np.uint64)
