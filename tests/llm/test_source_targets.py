import random

from eventfold.llm.mixing import source_targets


def plain_targets(sizes, weights, share, most_copies):
    """Shares by weight; what sources cannot take is shared again among the others, until all fit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most_copies * sizes[s]}
        for s in full or open_:
            targets[s] = most_copies * sizes[s] if full else level * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def test_targets_equal_a_level_by_level_calculation(spark):
    rng = random.Random(14)
    cases = [{f"s{i}": 1000 for i in range(6)}, {"a": 5000, "b": 300, "c": 200, "d": 5000, "e": 10}, {None: 7}, {"a": 0, None: 5}]
    cases += [{f"s{i}": rng.choice([0, 10, 10, 500, rng.randint(1, 9999)]) for i in range(rng.randint(1, 12))} for _ in range(12)]
    for sizes in cases:
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table, (5, 2, 1), 1.5, 2).collect()}
        expected = plain_targets(sizes, (5, 2, 1), 1.5, 2)
        assert found.keys() == expected.keys()
        assert all(abs(found[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in sizes), sizes
