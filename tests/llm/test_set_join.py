import random
import re

import numpy as np
import pyarrow as pa

from eventfold.llm import near_duplicates, set_join, similar_sets
from eventfold.llm.textcodes import mix


def shingles(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes_of(texts, percent):
    """Smallest id that links lead to, by comparing all texts with all others."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words


def made_up_texts(rng):
    """Copies with edits of their own, copies of copies, and texts around one common passage."""
    texts = [None, "", "one", "ONE", "one two", "one two three", "one two three four"]
    for size in (12, 20, 40, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(40):
            copy = edited(rng, base, rng.randint(0, size // 12))
            texts += [" ".join(copy), " ".join(edited(rng, copy, 1))]
    passage = [f"p{i}" for i in range(100)]
    for _ in range(60):
        texts.append(" ".join([*passage, *(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(3, 60)))]))
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_classes_equal_all_comparisons(spark, monkeypatch):
    texts = made_up_texts(random.Random(9))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).cache()
    expected = classes_of(texts, 90)
    for small_group in (256, 2):
        monkeypatch.setattr(similar_sets, "SMALL_GROUP", small_group)
        found = set_join.nearly_equal_documents(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_work_follows_the_number_of_documents_around_a_common_passage(spark, monkeypatch):
    rng = random.Random(10)
    compared = {}
    alike_pairs = similar_sets._alike_pairs

    def counting(pairs, sets, percent):
        compared[n] = compared.get(n, 0) + pairs.count()
        return alike_pairs(pairs, sets, percent)

    monkeypatch.setattr(similar_sets, "_alike_pairs", counting)
    for n in (200, 800):
        passage = " ".join(f"p{i}" for i in range(90))
        texts = [f"{passage} {' '.join(f'w{rng.randrange(10**9)}' for _ in range(12))}" for _ in range(n)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = set_join.nearly_equal_documents(docs).collect()
        assert len({r.component_id for r in found}) == n
    assert compared[800] <= 6 * compared[200]


def test_parity_maps_keep_alike_sets_together_and_rule_out_most_others(spark):
    rng = np.random.default_rng(13)
    base = [mix(rng.integers(1, 2**62, 300).astype(np.uint64)).view(np.int64) for _ in range(20)]
    # Nodes 2i and 2i + 1 are alike, and no others.
    sets = {2 * i + other: codes[20 * other :].tolist() for i, codes in enumerate(base) for other in (0, 1)}
    df = spark.createDataFrame(list(sets.items()), "node long, members array<long>")
    maps = {r.node: r for r in similar_sets._parity_maps(df).collect()}

    def parts(nodes):
        rows = [{"node": n, "component": n, "side": n, "size": maps[n]["size"], "parity": bytes(maps[n].parity)} for n in nodes]
        found = {}
        for row in similar_sets._possible_in_table(90)(pa.Table.from_pylist(rows)).to_pylist():
            found.setdefault(row["part"], set()).add(row["node"])
        return found

    everywhere = parts(range(40))
    assert sorted(map(sorted, everywhere.values())) == [[2 * i, 2 * i + 1] for i in range(20)]
    # Another group with the same two nodes names them alike, so their sets are moved once.
    assert parts([7, 30, 6, 11]).items() <= everywhere.items()


def test_any_allotment_finds_every_pair_within_reach():
    rng = np.random.default_rng(11)
    for _ in range(500):
        differences = int(rng.integers(1, 12))
        near = int(rng.integers(0, (differences + 1) // 2 + 1))
        members = mix(rng.integers(1, 2**62, 60).astype(np.uint64))
        removed, added = (lambda r: (r, differences - r))(int(rng.integers(0, differences + 1)))
        other = np.concatenate([members[removed:], mix(rng.integers(1, 2**62, added).astype(np.uint64))])
        plan = (5, differences + 1 - near, near)
        assert np.intersect1d(set_join.index_entries(members, *plan), set_join.index_entries(other, *plan)).size


def test_large_numbers_of_documents_get_longer_segments():
    assert set_join.allot(1, 12, 100) == (2, 0)
    assert set_join.allot(1, 12, 10**9) == (1, 1)


def test_odd_rows_have_classes(odd_docs, no_docs):
    found = {r.doc_id: r for r in set_join.nearly_equal_documents(odd_docs).collect()}
    assert found[2].component_id == 1 and found[6].component_id == 6
    assert (found[3].n_shingles, found[3].component_id) == (0, 3)
    assert set_join.nearly_equal_documents(odd_docs).count() == odd_docs.count()
    assert set_join.nearly_equal_documents(no_docs).collect() == []


def test_near_duplicates_of_a_large_group_equal_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SMALL_GROUP", 2)
    rng = random.Random(12)
    base = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(edited(rng, base, rng.randint(0, 12))) for i in range(150)}
    sets = {i: shingles(t, 5) for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, percent=85).collect()}
    linked = {i: i for i in texts}
    for a in texts:
        for b in range(a + 1, len(texts)):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * len(sets[a] | sets[b]) and linked[a] != linked[b]:
                low, high = sorted((linked[a], linked[b]))
                linked = {i: low if g == high else g for i, g in linked.items()}
    assert found == linked


def test_kept_documents_have_all_their_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "a", 1), (2, text + " end", "b", 2), (3, "", "c", 3), (3, "", "c", 3), (None, None, "d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, n int")
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=repr) == sorted([rows[0], rows[2], rows[4]], key=repr)
