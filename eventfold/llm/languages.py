"""Language of whole texts, and of the spans of mixed-language texts.

Each word gets a score per language from its letters in context. The script of
a word, by ranges of code points, narrows the languages that it may belong to.
A Viterbi search over the words of a text then finds the best sequence of
languages, where each switch costs a penalty: single borrowed words stay in
their surroundings, longer passages become spans of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tasks import text_rows, with_text_results

UNKNOWN = "und"
#: Most labelled documents of one language that the scores are learned from.
TRAINING_DOCS = 2_000
#: Cost of changing the language between two words, as a difference of log probabilities.
SWITCH_PENALTY = 10.0
#: Score of a word in a language that is not written in its script.
OTHER_SCRIPT = -50.0

CONTEXTS = 1 << 16
BUFFER_CHARS = 1 << 19
CELLS = 1 << 24

#: First code points of script ranges; a range ends where the next begins. Code points before the first are Latin.
SCRIPTS = {
    "latin": (0x0000, 0x1E00, 0xFF21),
    "greek": (0x0370, 0x1F00),
    "cyrillic": (0x0400, 0x1C80, 0x2DE0, 0xA640),
    "armenian": (0x0530,),
    "hebrew": (0x0590, 0xFB1D),
    "arabic": (0x0600, 0xFB50),
    "indic": (0x0900,),
    "thai_lao": (0x0E00,),
    "tibetan_burmese": (0x0F00,),
    "georgian": (0x10A0,),
    "hangul": (0x1100, 0x3130, 0xAC00),
    "ethiopic": (0x1200,),
    "other": (0x13A0, 0x2000, 0xA000, 0xA720, 0xD7FC, 0xFE00, 0x10000),
    "kana": (0x3040, 0x31F0, 0xFF66),
    "han": (0x2E80, 0x3100, 0x3200, 0xF900, 0x20000),
}


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter, or 0 for what is no letter; and the script."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        char = chr(c)
        if char.isalpha():
            small = char.lower()
            lower[c] = ord(small) if len(small) == 1 else c
    starts = sorted((first, s) for s, firsts in enumerate(SCRIPTS.values()) for first in firsts)
    script = np.zeros(0x110000, np.uint8)
    for first, s in starts:
        script[first:] = s
    return lower, script


@dataclass
class Words:
    """Words (runs of letters) of a buffer of characters, with the context code of each letter."""

    contexts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    scripts: np.ndarray


def _words(chars: np.ndarray) -> Words:
    lower, script = _letter_tables()
    padded = np.zeros(len(chars) + 2, np.uint64)
    padded[1:-1] = lower[chars]
    letters = padded[1:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters, [False]])))
    starts, ends = edges[::2], edges[1::2]
    code = padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    code = (code + padded[2:] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xFF51AFD7ED558CCD)
    return Words((code >> np.uint64(48))[letters].astype(np.int64), starts, ends - starts, script[chars[starts]])


def _buffers(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Characters of several texts at a time, which texts they are, and where each begins.

    A longer text is cut after a buffer's length, so at most one word in so many characters is split.
    """
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        chars = np.frombuffer((text or b"").decode().encode("utf-32-le"), np.uint32)
        for at in range(0, len(chars), BUFFER_CHARS):
            part = chars[at : at + BUFFER_CHARS]
            owners.append((owner, at))
            parts += [part, np.zeros(1, np.uint32)]
            size += len(part) + 1
            if size > BUFFER_CHARS:
                yield _joined(owners, parts)
                owners, parts, size = [], [], 0
    if parts:
        yield _joined(owners, parts)


def _joined(owners: list, parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = [len(parts[i]) + 1 for i in range(0, len(parts), 2)]
    return np.concatenate(parts), np.array(owners), np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


@dataclass
class LanguageModel:
    """Log probability of each letter in context by language, and the languages of each script."""

    languages: list[str]
    scores: np.ndarray
    candidates: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[tuple[str, int], int]) -> LanguageModel:
        languages = sorted({lang for lang, _ in counts})
        table = np.zeros((len(languages), CONTEXTS + len(SCRIPTS)))
        for (lang, code), n in counts.items():
            table[languages.index(lang), code] = n
        letters, scripts = table[:, :CONTEXTS] + 0.5, table[:, CONTEXTS:]
        share = scripts / np.maximum(1, scripts.sum(1, keepdims=True))
        candidates = share >= 0.01
        candidates[:, ~candidates.any(0)] = True
        return cls(languages, np.log(letters / letters.sum(1, keepdims=True)).astype(np.float32), candidates)

    def word_scores(self, words: Words) -> np.ndarray:
        firsts = np.concatenate([[0], np.cumsum(words.sizes)[:-1]]).astype(np.int64)
        scores = np.empty((len(firsts), len(self.languages)), np.float32)
        for i, table in enumerate(self.scores):
            scores[:, i] = np.add.reduceat(table[words.contexts], firsts)
            scores[:, i] += np.where(self.candidates[i, words.scripts], 0, OTHER_SCRIPT)
        return scores

    def label(self, texts: list[bytes | None]) -> list[list]:
        """Languages, scores and spans of whole texts; see ``label_languages``."""
        if not self.languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]]
        owners, starts, sizes, scores = [], [], [], []
        for chars, parts, begins in _buffers(texts):
            words = _words(chars)
            if len(words.starts):
                part = np.searchsorted(begins, words.starts, "right") - 1
                owners.append(parts[part, 0])
                starts.append(words.starts - begins[part] + parts[part, 1])
                sizes.append(words.sizes)
                scores.append(self.word_scores(words))
        if not owners:
            return LanguageModel([], self.scores, self.candidates).label(texts)
        owner, start, size, score = (np.concatenate(x) for x in (owners, starts, sizes, scores))
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        labels = np.empty(len(owner), np.int64)
        docs, room = 0, max(1, CELLS // len(self.languages))
        while docs < len(texts):
            upto = max(docs + 1, int(np.searchsorted(bounds, bounds[docs] + room, "right")) - 1)
            first, last = bounds[docs], bounds[upto]
            labels[first:last] = best_sequences(score[first:last], bounds[docs : upto + 1] - first)
            docs = upto
        return self._summaries(owner, start, size, labels, bounds)

    def _summaries(self, owner, start, size, labels, bounds) -> list[list]:
        texts, many = len(bounds) - 1, len(self.languages)
        letters = np.bincount(owner * many + labels, weights=size, minlength=texts * many).reshape(texts, many)
        best, total = letters.argmax(1), letters.sum(1)
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        ends = np.concatenate([new[1:], [len(owner)]]) - 1
        spans: list[list[dict]] = [[] for _ in range(texts)]
        for a, z in zip(new.tolist(), ends.tolist()):
            spans[owner[a]].append({"lang": self.languages[labels[a]], "start": int(start[a]), "end": int(start[z] + size[z])})
        langs = [self.languages[b] if t else UNKNOWN for b, t in zip(best, total)]
        return [langs, (letters.max(1) / np.maximum(1, total)).tolist(), spans]


def best_sequences(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The Viterbi path of each text: the language of every word, where every switch costs ``penalty``.

    ``scores`` has a row a word and a column a language; text ``i`` has the rows
    from ``bounds[i]`` to ``bounds[i + 1]``. All texts advance together, word by word.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    came_from = np.empty(scores.shape, np.min_scalar_type(scores.shape[1]))
    own = np.arange(scores.shape[1])
    total = np.zeros((len(order), scores.shape[1]))
    for word in range(longest):
        n = active[word]
        rows, reached = firsts[:n] + word, total[:n]
        leader = reached.argmax(1)[:, None]
        switched = np.take_along_axis(reached, leader, 1) - penalty
        stay = reached >= switched
        came_from[rows] = np.where(stay, own, leader)
        total[:n] = np.where(stay, reached, switched) + scores[rows]
    path, now = np.empty(len(scores), np.int64), total.argmax(1)
    for word in range(longest - 1, -1, -1):
        n = active[word]
        rows = firsts[:n] + word
        path[rows] = now[:n]
        now[:n] = came_from[rows, now[:n]]
    return path


def learn_languages(labelled: DataFrame, most_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn scores from ``text`` and ``lang`` of about ``most_docs`` documents a language.

    The sample is drawn by a hash of ``doc_id``. Rows without text or language teach nothing.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return LanguageModel.from_counts({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most_docs / n))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang in set(langs):
                mine = counts.setdefault(lang, np.zeros(CONTEXTS + len(SCRIPTS), np.int64))
                for chars, _, _ in _buffers([t for t, at in zip(texts, langs) if at == lang]):
                    words = _words(chars)
                    mine[:CONTEXTS] += np.bincount(words.contexts, minlength=CONTEXTS)
                    mine[CONTEXTS:] += np.bincount(words.scripts, words.sizes, len(SCRIPTS)).astype(np.int64)
        for lang, mine in counts.items():
            codes = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(mine[codes])], ["lang", "code", "n"])

    counted = drawn.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    return LanguageModel.from_counts({(r["lang"], r["code"]): r["n"] for r in counted.toLocalIterator()})


def _with_languages(df: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = "lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>"
    return with_text_results(df, fields, lambda texts: shared.value.label(texts), keep_text)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every document row.

    ``lang_pred`` has most letters of the text and ``score`` is their share;
    ``spans`` gives each language's passages in characters. Null, empty and
    letterless texts are ``und`` with score 0 and no spans, and so is everything
    when the model has no languages. Other columns are ignored.
    """
    return _with_languages(text_rows(docs), model)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learned from the ``lang`` column of those not held out."""
    model = learn_languages(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def keep_written_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs``, with all its columns, without texts that are no language.

    A text goes if it has no letters or if no language has ``least_score`` of them.
    """
    model = learn_languages(docs.where(~held_out()))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = _with_languages(docs.select(row.alias("row"), F.col("text")), model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("row.*")
