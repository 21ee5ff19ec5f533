import random
from collections import defaultdict

from changeflow.llm.mixing import cycling_weights, mix_sources


def water_fill(sizes, weights, total):
    """Targets by sharing again and again whatever exceeds twice a source's size."""
    target, free = {s: 0.0 for s in sizes}, set(sizes)
    while True:
        rest = total - sum(target[s] for s in sizes if s not in free)
        for s in free:
            target[s] = rest * weights[s] / sum(weights[x] for x in free)
        over = {s for s in free if target[s] > 2 * sizes[s]}
        if not over:
            return target
        for s in over:
            target[s] = 2.0 * sizes[s]
        free -= over


def test_targets_and_taken_words(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", "Z", None, "é"]), "w " * rng.choice((0, 1, 7, 30, 400))) for i in range(3000)]
    rows += [(10_000 + i, "b", "x y z") for i in range(3000)] + [(20_000, "b", None), (None, "a", "no id here")] + rows[:2]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_sources(docs, cycling_weights(docs)).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = water_fill(dict(sizes), {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - target[s]) <= 800
    again = mix_sources(docs, cycling_weights(docs)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_chances_are_kept(spark):
    """Over many seeds, each document is taken as often as its source's rate says."""
    rows = [(i, "a" if i < 6 else "b", "w " * (i % 6 + 1)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").cache()
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    copies, runs = defaultdict(int), 12
    for seed in range(runs):
        for r in mix_sources(docs, weights, 1.0, seed).collect():
            copies[r["source"]] += r["copies"]
    assert abs(copies["a"] / runs / 6 - 0.5) < 0.2 and abs(copies["b"] / runs / 6 - 1.5) < 0.2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs, cycling_weights(docs)).count() == 0
