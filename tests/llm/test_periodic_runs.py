import hashlib
import random

from eventfold.llm.periodic_runs import find_periodic_runs, run_report


def plain_runs(words):
    """All runs of at least 12 words and two periods, found by trying every period at every place."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(12, 2 * period):
                    runs.setdefault((start - period, i), period)
                start = None
    return sorted((s, e - s, p) for (s, e), p in runs.items())


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "once upon a time"]
    for _ in range(150):
        words = rng.choices([f"w{i}" for i in range(rng.choice([1, 2, 3, 30]))], k=rng.randint(0, 250))
        if words and rng.random() < 0.7:
            at = rng.randrange(len(words))
            period = 1 + (len(words) - at) // rng.randint(3, 10)
            words = words[:at] + [words[at + i % period] for i in range(len(words) - at)]
        texts.append(rng.choice([" ", "\t\n"]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    report = {r.doc_id: r for r in run_report(find_periodic_runs(docs)).collect()}
    assert len(found) == len(report) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in found[doc_id].runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[doc_id].collapsed == kept
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        row = report[doc_id]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_odd_rows_have_runs_of_their_own(odd_docs, no_docs):
    found = find_periodic_runs(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.doc_id: len(r.runs) for r in found}[8] == 1
    assert find_periodic_runs(no_docs).collect() == []
