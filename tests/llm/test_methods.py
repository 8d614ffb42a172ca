"""The methods inside tasks, each against a plain version of itself."""

import os
import random

import numpy as np

from eventfold.llm.contamination import PassageSearch, words_of
from eventfold.llm.fingerprints import fingerprints, likeness
from eventfold.llm.languages import best_sequences
from eventfold.llm.near_duplicates import similarity_sketch
from eventfold.llm.repeated_passages import repeated_strings
from eventfold.llm.suffix_arrays import suffix_array
from eventfold.llm.textcodes import BUFFER_BYTES, shingle_sets, word_codes
from eventfold.llm.token_counts import TokenCounter


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(0, 50))
        expected = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == expected
        reach = int(rng.integers(1, 12))
        short = [text[i : i + reach].tolist() for i in suffix_array(text, reach)]
        assert short == [text[i : i + reach].tolist() for i in expected]


def test_repeated_strings_are_those_of_smaller_documents():
    rng = random.Random(1)
    base = [bytes(rng.choices(b"abcd", k=120)) for _ in range(4)]
    passages = [rng.choice(base)[rng.randint(0, 40) : rng.randint(60, 120)] for _ in range(40)] + [b"x" * 70, b"x" * 80, b""]
    docs = np.array([rng.randint(1, 9) for _ in passages])
    first: dict[bytes, int] = {}
    strings = [(i, at, p[at : at + 50]) for i, p in enumerate(passages) for at in range(len(p) - 49)]
    for i, _, string in strings:
        first[string] = min(first.get(string, 99), docs[i])
    passage, at = repeated_strings(passages, docs)
    assert sorted(zip(passage.tolist(), at.tolist())) == [(i, a) for i, a, s in strings if first[s] < docs[i]]


def test_word_codes_do_not_depend_on_where_texts_are_cut():
    long = b" ".join(b"Word%d" % i for i in range(200_000))
    assert len(long) > BUFFER_BYTES
    codes, bounds = word_codes([b"", long, b"word7  WORD7\n"])
    assert np.diff(bounds).tolist() == [0, 200_000, 2]
    assert codes[7] == codes[-1] == codes[-2] and len(set(codes.tolist())) == 200_000
    few, none = shingle_sets([b"one two", b" "], 5)
    assert len(few) == 1 and len(none) == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    members = rng.integers(1, 2**63, 1500, dtype=np.uint64)
    agree = (similarity_sketch(members[:1000]) == similarity_sketch(members[250:1250])).mean()
    assert abs(agree - 0.6) < 0.2
    assert len(np.unique(similarity_sketch(members[:1]))) > 1


def test_fingerprints_share_phrases_at_any_offset():
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefgh ", k=4000))
    whole, moved, other = fingerprints([text, "some words before " + text, "".join(rng.choices("abcdefgh ", k=4000))])
    assert likeness(whole, moved) > 0.9 > 0.2 > likeness(whole, other)
    assert fingerprints([text])[0].tolist() == whole.tolist()
    assert likeness(*fingerprints(["", ""])) == 1.0 and likeness(whole, fingerprints([""])[0]) == 0.0


def test_passage_search_finds_what_a_scan_finds():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(6)]
    items = [(str(i), " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 6]))).encode()) for i in range(12)]
    text = words_of(" ".join(rng.choices(words, k=400)).encode())
    expected = set()
    for item, passage in items:
        passage = words_of(passage)
        size = min(4, len(passage))
        for at in range(len(passage) - size + 1 if size else 0):
            expected |= {(i, i + size, item) for i in range(len(text)) if text[i : i + size] == passage[at : at + size]}
    found = PassageSearch(items, window=4).find(text)
    assert {(a, z, item) for a, z, its in found for item in its} == expected


def test_language_paths_are_the_best_ones():
    rng = np.random.default_rng(5)
    scores, bounds = rng.normal(0, 5, (30, 3)), np.array([0, 5, 5, 11, 30])
    path = best_sequences(scores, bounds, penalty=4.0)

    def value(labels, rows):
        return scores[rows, labels].sum() - 4.0 * (np.diff(labels) != 0).sum()

    best = max(value(np.array(np.unravel_index(i, (3,) * 6)), np.arange(5, 11)) for i in range(3**6))
    assert np.isclose(value(path[5:11], np.arange(5, 11)), best)


def test_token_counts_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    rng = random.Random(6)
    letters = "aAéß 12½²  \t\n\r\x0b\x1c\x85 　​'sltvedrm.,!中ñ🎉"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)] + ["a <|endoftext|> b"]
    assert [counter.count(t) for t in texts] == counter.encode(texts)
