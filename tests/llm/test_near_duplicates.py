"""Near duplicates against a brute-force comparison of all pairs of small made-up texts."""

import random
import re

from changeflow.llm import near_duplicates as nd


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def made_up_rows(seed=3):
    rng = random.Random(seed)
    passage = [f"shared{i}" for i in range(60)]
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "a b c d e", "A B C D E"]
    for group in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice((40, 120, 400)))]
        for _ in range(rng.choice((1, 2, 9, 30))):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(25))]) for _ in range(40)]
    texts += texts[:3] + texts[-3:] + ["long " * 50_000]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 16)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    assert sorted(map(tuple, nd.near_duplicates(docs).collect())) == expected(rows)


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (7, "A b c d e f")]
    got = nd.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((tuple(r) for r in got), key=str) == [(5, 2, 5, True), (5, 2, 5, True), (7, 2, 5, False), (None, 2, None, True)]
