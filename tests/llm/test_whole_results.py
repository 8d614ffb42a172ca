"""Results over whole tables against plain versions that compare everything with everything."""

import hashlib
import random
import re

import pytest

from eventfold.llm import contamination, near_duplicates, repeated_passages, sharding


@pytest.fixture(scope="module")
def edited_docs(spark, sf0001):
    """Stored documents, and copies of some that this test shortens, joins or gives back unchanged."""
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    last = max(i for i, _ in stored)
    texts = [t for _, t in stored if t][:40]
    made = [t[len(t) // 3 :] for t in texts[:10]] + [a + b for a, b in zip(texts[10:20], texts[20:30])]
    made += [t.replace(" ", "  ", 3) + " end" for t in texts[30:]] + ["", None, "a" * 300, "b" + "a" * 200]
    rows = stored + [(last + 1 + i, t) for i, t in enumerate(made)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).cache()


def test_repeated_passages_equal_a_plain_search(edited_docs, monkeypatch):
    # Small blocks, so that answers for one document come from many of them.
    monkeypatch.setattr(repeated_passages, "ANCHOR_BLOCK", 40_000)
    monkeypatch.setattr(repeated_passages, "SORT_BLOCK", 10_000)
    assert_only_repeats_go(edited_docs)


def test_a_line_that_many_documents_have_is_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(7)
    line = "This line stands in every one of the documents, whatever is around it."
    texts = ["".join(rng.choices("abcd", k=60)) + line + "".join(rng.choices("abcd", k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).cache()
    sort_block = repeated_passages._sort_block

    def sort_little(table):
        assert sum(len(t) for t in table["text"].to_pylist()) < 10_000
        return sort_block(table)

    monkeypatch.setattr(repeated_passages, "SORT_BLOCK", 2_000)
    monkeypatch.setattr(repeated_passages, "ANCHOR_MOST", 4_000, raising=False)
    monkeypatch.setattr(repeated_passages, "_sort_block", sort_little)
    assert_only_repeats_go(docs)


def assert_only_repeats_go(docs):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    seen = set()
    for doc in sorted(docs.collect(), key=lambda r: r.doc_id):
        text = (doc.text or "").encode()
        strings = [text[i : i + 50] for i in range(len(text) - 49)]
        gone = bytearray(len(text))
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        assert [(r.start, r.end) for r in found[doc.doc_id].removed] == spans
        assert found[doc.doc_id].kept == bytes(b for b, g in zip(text, gone) if not g)
    assert any(r.removed for r in found.values())


def test_near_duplicates_equal_all_comparisons(edited_docs):
    sets = {}
    for doc in edited_docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), doc.text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(edited_docs, percent=85).collect()}
    assert {i: (r.component_id, r.n_shingles) for i, r in found.items()} == {i: (group[i], len(sets[i])) for i in ids}


def test_contamination_equals_a_plain_search(spark, sf0001, edited_docs):
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = {}
    for item in items.collect():
        ws = words(item.text)
        for i in range(max(1, len(ws) - 12) if ws else 0):
            windows.setdefault(tuple(ws[i : i + 13]), set()).add(str(item.item_id))
    sizes = {len(w) for w in windows}
    report = contamination.contamination_report(contamination.find_contamination(edited_docs, items))
    found = {r.doc_id: r for r in report.collect()}
    for doc in edited_docs.collect():
        ws, hit, its = words(doc.text), set(), set()
        for size in sizes:
            for i in range(len(ws) - size + 1):
                if names := windows.get(tuple(ws[i : i + size])):
                    hit |= set(range(i, i + size))
                    its |= names
        r = found[doc.doc_id]
        digest = hashlib.sha256(",".join(sorted(its)).encode()).hexdigest()
        expected = (len(ws), len(hit), len(its), digest, bool(hit) and 20 * len(hit) >= len(ws))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected


def test_shards_do_not_depend_on_how_rows_arrive(edited_docs):
    columns = ["doc_id", "shard", "slot", "grown_shard"]
    first = sharding.shard_report(edited_docs).select(columns).collect()
    again = sharding.shard_report(edited_docs.repartition(2)).select(columns).collect()
    assert sorted(first) == sorted(again)
