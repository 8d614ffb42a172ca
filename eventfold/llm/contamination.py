"""Finding benchmark passages in documents with a multi-pattern search over words.

Every run of 13 consecutive words of a benchmark item is a test string; an
item of fewer words, but not none, is one test string. The Wu-Manber search
looks at the pair of words that would end a test string. A shift table says
how far the next possible end is, so most words of clean text are never looked
up; where the shift is zero, the pair selects a bucket of test strings, and
comparing words directly confirms an occurrence.

Words are runs of bytes outside ``SEPARATORS`` after A-Z became a-z: digits,
Latin letters and everything beyond ASCII.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.tasks import text_rows, utf8_bytes, with_text_results

WINDOW_WORDS = 13
#: Most text of test items that one broadcast table may hold; larger benchmarks are searched in blocks.
BLOCK_BYTES = 16 << 20

_WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_WORD_BYTES).split()


class PassageSearch:
    """Search tables for the test strings of some items, one table per string length."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW_WORDS) -> None:
        owners: dict[int, dict[tuple[bytes, ...], set[str | None]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                owners[size][tuple(words[start : start + size])].add(item)
        self.tables = [self._table(size, strings) for size, strings in sorted(owners.items())]

    @staticmethod
    def _table(size: int, strings: dict) -> tuple:
        block = min(2, size)
        shifts: dict = {}
        buckets: dict = defaultdict(dict)
        for string, items in strings.items():
            for end in range(block, size + 1):
                key = string[end - block : end]
                shifts[key] = min(size - end, shifts.get(key, size))
            buckets[string[-block:]][string] = frozenset(items)
        return size, block, shifts, dict(buckets)

    def find(self, words: list[bytes]) -> list[tuple[int, int, frozenset]]:
        """Every occurrence of a test string: first word, word after the last, and its items."""
        found = []
        for size, block, shifts, buckets in self.tables:
            longest, end, last = size - block + 1, size, len(words)
            while end <= last:
                key = tuple(words[end - block : end])
                step = shifts.get(key, longest)
                if step:
                    end += step
                    continue
                items = buckets[key].get(tuple(words[end - size : end]))
                if items:
                    found.append((end - size, end, items))
                end += 1
        return found


def _searches(benchmark: DataFrame, window: int) -> list[PassageSearch]:
    """One search per block of items; a block's texts stay under ``BLOCK_BYTES`` on average."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text")).where("text is not null")
    size = items.agg(F.sum(utf8_bytes())).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    numbered = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    return [
        PassageSearch(((r["item"], r["text"].encode()) for r in numbered.where(F.col("block") == b).toLocalIterator()), window)
        for b in range(blocks)
    ]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of each document that lie inside occurrences of benchmark test strings.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document row:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``items`` (sorted distinct ids, as text, of the items with occurring
    strings) and ``contaminated`` (hits make up at least a twentieth of the
    words). Null and empty texts have no words and are clean. Repeated rows
    are judged each; items without an id count as hits but are not named.
    """
    return text_rows(docs).transform(_with_hits, benchmark, window)


def _with_hits(df: DataFrame, benchmark: DataFrame, window: int, keep_text: bool = False) -> DataFrame:
    spark = df.sparkSession
    shared = [spark.sparkContext.broadcast(s) for s in _searches(benchmark, window)]

    def compute(texts):
        n_words, n_hit, named, contaminated = [], [], [], []
        for text in texts:
            words = words_of(text or b"")
            found = sorted((x for s in shared for x in s.value.find(words)), key=lambda x: x[:2])
            hit = reached = 0
            for start, end, _ in found:
                hit += max(0, end - max(start, reached))
                reached = max(reached, end)
            n_words.append(len(words))
            n_hit.append(hit)
            named.append(sorted({i for x in found for i in x[2] if i is not None}))
            contaminated.append(hit > 0 and 20 * hit >= len(words))
        return [n_words, n_hit, named, contaminated]

    fields = "n_words long, n_hit long, items array<string>, contaminated boolean"
    return with_text_results(df, fields, compute, keep_text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs``, with all its columns, without the rows whose text is contaminated."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    judged = _with_hits(docs.select(row.alias("row"), F.col("text")), benchmark, window)
    return judged.where(~F.col("contaminated")).select("row.*")


def contamination_report(found: DataFrame) -> DataFrame:
    """The result of ``find_contamination`` with the item ids as a count and one digest."""
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
