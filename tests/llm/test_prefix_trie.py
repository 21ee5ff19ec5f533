import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from changeflow.llm import prefix_trie as module
from changeflow.llm.prefix_trie import _follow, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def expected(turns, ids):
    """The nodes of the trie, straight from their definition."""
    talks = {i: [] for i in ids}
    for i, turn, role, text in turns:
        talks.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [t[2:] for t in sorted(ts)] for i, ts in talks.items()}
    members = defaultdict(list)
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    return sorted((min(ms), len(node), min(members[node[:-1]]) if node else None, len(ms), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(i) for i in sorted(ms) if len(talks[i]) == len(node)).encode()).hexdigest())
                  for node, ms in members.items())


def got(spark, turns, ids):
    table = spark.createDataFrame([(*t, 0) for t in turns], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect())


@pytest.mark.parametrize("together, block", [(1024, 200_000), (3, 1)])
def test_trie_equals_its_definition(spark, monkeypatch, together, block):
    """Also where conversations span several windows and the tour crosses many blocks of nodes."""
    monkeypatch.setattr(module, "TURNS_TOGETHER", together)
    monkeypatch.setattr(module, "BLOCK_NODES", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7 if block == 1 else 10_000)
    rng = random.Random(together)
    turns = []
    for i in rng.sample(range(-50, 3000), 250):  # made-up turns of few words, so that many beginnings are shared
        turns += [(i, t, rng.choice(["user", "bot"]), rng.choice(["hi", "é", ""])) for t in range(rng.randint(0, 6))]
    turns += [(5000 + i, t, "user", "the same") for i in range(80) for t in range(4)]
    turns += [(6000, t, None, "long " * (t % 3)) for t in range(400)] + [(6001, None, "user", None), (6001, 0, "user", "x"), (6002, 1, "user", "y"), (6002, 1, "user", "y")]
    ids = {t[0] for t in turns} | {7000, 7001}
    try:
        assert got(spark, turns, ids) == expected(turns, ids)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_turns_and_no_conversations(spark):
    assert got(spark, [], [3, 4]) == expected([], [3, 4]) and got(spark, [], []) == []


def test_links_inside_a_block_are_followed_to_its_edge():
    arcs, following = np.array([2, 3, 8, 9, 20]), np.array([9, 100, 2, 3, -1])
    beyond, sums, met = _follow(arcs, following, np.ones((5, 3), np.int64))
    assert beyond.tolist() == [100, 100, 100, 100, -1] and sums[:, 0].tolist() == [3, 1, 4, 2, 1] and met.tolist() == [False, False, True, False, True]
