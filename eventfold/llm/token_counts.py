"""Exact token counts of whole texts for a byte-level BPE vocabulary.

A text's count is the sum over its pre-tokens, and few distinct pre-tokens
make up most text. Each task first looks a pre-token up in a compact table of
frequent ones, which every executor holds; the rest are encoded once and kept
in a cache of the worker. No pre-token ever leaves its task.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tasks import text_rows, utf8_bytes, with_text_results

#: How byte-level BPE of this family cuts text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Entries of the frequent table, and the groups of tasks whose counts are merged before all are.
FREQUENT, MERGE_GROUPS = 20_000, 256
#: Entries of a worker's cache before it starts anew.
CACHE_ENTRIES = 500_000


class TokenCounter:
    """Token counts of texts, as ``tokenizers`` gives them without special tokens added."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None) -> None:
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut = regex.compile(PRE_TOKEN).findall
        self.frequent = frequent or {}
        self.cache: dict[str, int] = {}

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if any(s in text for s in self.specials):
            return self.encode([text])[0]
        total, misses = 0, []
        frequent, cache = self.frequent.get, self.cache.get
        for piece in self.cut(text):
            size = frequent(piece) or cache(piece)
            if size:
                total += size
            else:
                misses.append(piece)
        if misses:
            if len(self.cache) > CACHE_ENTRIES:
                self.cache.clear()
            new = list(dict.fromkeys(misses))
            self.cache.update(zip(new, self.encode(new)))
            total += sum(self.cache[piece] for piece in misses)
        return total


#: The counter, with its cache, of the job that this worker runs.
_counters: dict[str, TokenCounter] = {}


def frequent_pre_tokens(docs: DataFrame) -> list[str]:
    """The most frequent pre-tokens of all texts, near enough: only speed depends on which they are.

    Each task counts in a sketch of fixed size. Only sketches are shuffled,
    and merged in two steps, so that no task receives those of all others.
    """
    tracked = 2 * FREQUENT
    pieces = docs.select(
        (F.spark_partition_id() % MERGE_GROUPS).alias("tasks"),
        F.explode(F.regexp_extract_all("text", F.lit(PRE_TOKEN), F.lit(0))).alias("piece"),
    )
    counted = pieces.groupBy("tasks").agg(F.expr(f"approx_top_k_accumulate(piece, {tracked})").alias("counts"))
    # Grouped by a constant: without a group, a task that has no rows adds an empty count, which cannot be merged.
    merged = counted.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(counts, {tracked})").alias("counts"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(counts, {FREQUENT})")["item"]).alias("piece"))
    return [r["piece"] for r in top.collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document's whole text.

    ``tokenizer_path`` names a ``tokenizers`` JSON file with a byte-level BPE
    model, read where the job starts. Null counts as an empty text, with no
    tokens; repeated rows are counted each; other columns are ignored. Strings
    of special tokens inside a text are single tokens, the library's default.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    rows = text_rows(docs)
    pieces = frequent_pre_tokens(rows)
    table = dict(zip(pieces, TokenCounter(model).encode(pieces))) if pieces else {}
    shared = rows.sparkSession.sparkContext.broadcast((model, table))
    job = uuid.uuid4().hex

    def compute(texts: Iterator[bytes | None]):
        if job not in _counters:
            _counters.clear()
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _counters[job] = TokenCounter(*shared.value)
        counter = _counters[job]
        return [[counter.count(t.decode()) if t else 0 for t in texts]]

    return with_text_results(rows.withColumn("n_bytes", utf8_bytes()), "n_tokens long", compute)
