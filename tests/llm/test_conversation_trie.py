import hashlib
import random

import pytest

from eventfold.llm import conversation_trie, list_ranks
from eventfold.llm.conversation_trie import prefix_trie, trie_report

#: Made-up turns with null and repeated ones; conversation 9 has one long column of null turns.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi there"), (1, 2, "user", "bye"),
    (2, 0, "user", "hello"), (2, 1, "assistant", "hi there"), (2, 2, "user", "more"),
    (3, 5, "user", "hello"), (4, None, None, None), (5, 0, "", ""), (6, 0, "user", "hello"), (6, 0, "user", "hello"),
    (None, 0, "user", "of no conversation"),
    *[(9, None, "user", f"line {i:02}") for i in range(30)],
]


def plain_trie(turns):
    convs = {}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in convs.items()}
    nodes = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append(c)
    rows = []
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[: len(prefix)] == prefix]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ending = ",".join(str(c) for c in sorted(members) if paths[c] == prefix)
        children = sum(len(p) == len(prefix) + 1 for p in below)
        parent = min(nodes[prefix[:-1]]) if prefix else -1
        digest = hashlib.sha256(ending.encode()).hexdigest()
        rows.append((min(members), len(prefix), parent, len(members), children, leaves, saved, digest))
    return sorted(rows)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    for sizes in ((100_000, 10_000, 65_536), (8, 2, 5)):
        monkeypatch.setattr(list_ranks, "SHORT_LIST", sizes[0])
        monkeypatch.setattr(list_ranks, "KEPT", 4)
        monkeypatch.setattr(conversation_trie, "TURN_BLOCK", sizes[1])
        monkeypatch.setattr(list_ranks, "SUM_BLOCK", sizes[2])
        found = trie_report(*prefix_trie(turns)).fillna(-1, ["parent_conv_id"]).collect()
        assert sorted(map(tuple, found)) == plain_trie(TURNS)


def test_no_conversations_have_no_tree(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie(none)
    assert trie_report(nodes, ends).collect() == [] and ends.collect() == []


@pytest.mark.parametrize("length", [1, 2, 500])
def test_long_lists_are_ranked_in_steps(spark, monkeypatch, length):
    monkeypatch.setattr(list_ranks, "SHORT_LIST", 20)
    items = random.Random(13).sample(range(10**9), length)
    rows = [(item, following, 1) for item, following in zip(items, [*items[1:], None])]
    links = spark.createDataFrame(rows, "item long, next long, steps long")
    found = {r.item: r.to_end for r in list_ranks.distances_to_end(links).collect()}
    assert found == {item: length - 1 - i for i, item in enumerate(items)}
