import random
from collections import defaultdict

from eventfold.llm.mixing import mix_sources


def test_longer_documents_are_taken_more_often(spark):
    """Documents of a length are taken in proportion to the binary digits of that length, at most twice."""
    rng = random.Random(5)
    lengths = [rng.choice([1, 3, 12, 50, 200]) for _ in range(6000)]
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate(lengths)], "doc_id long, text string, source string")
    for share in (0.4, 1.3):
        rows = mix_sources(docs, weights=(1,), share=share).select("size", "copies", "target").collect()
        assert abs(sum(r["size"] * r.copies for r in rows) - rows[0].target) <= 1
        level, words = 0.0, sum(lengths)
        # A plain search for the level at which expected copies fill the target.
        low, high = 0.0, 10.0
        for _ in range(60):
            level = (low + high) / 2
            filled = sum(n * min(2, level * n.bit_length()) for n in lengths)
            low, high = (level, high) if filled < share * words else (low, level)
        taken = defaultdict(list)
        for r in rows:
            taken[r["size"]].append(r.copies)
        for n, copies in taken.items():
            expected = min(2, level * n.bit_length())
            assert abs(sum(copies) / len(copies) - expected) < 0.06
            assert set(copies) <= {int(expected + 1e-9), min(2, int(expected + 1e-9) + 1)}
