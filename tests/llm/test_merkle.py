import hashlib
import random

from pyspark.sql import functions as F

from changeflow.llm.merkle import fold, merkle_manifest, path_digest

SCHEMA = "id long, source string, text string, leaf string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests and each one's path of siblings, level by level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, own in enumerate(at):
            run = own // 16 * 16
            paths[i].append(("".join(level[run:own]), "".join(level[own + 1:run + 16])))
        level, at = [h(*level[i:i + 16]) for i in range(0, len(level), 16)], [own // 16 for own in at]
    return level[0], paths


def expected(rows):
    leaves = {}
    for i, source, text in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text)]
        leaves.setdefault(source, []).append((i is not None, i or 0, h(*parts), i))
    groups = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([leaf for _, _, leaf, _ in sorted(leaves[s], key=lambda x: x[:3])]) for s in groups}
    root, upper = tree([subtrees[s][0] for s in groups])
    found = []
    for s, above in zip(groups, upper):
        for (_, _, leaf, i), path in zip(sorted(leaves[s], key=lambda x: x[:3]), subtrees[s][1]):
            found.append((i, leaf, subtrees[s][0], root, path + above))
    return found


def got(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    made = merkle_manifest(table, "source", "id", ["id", "source", "text"], ["id"])
    made = made.withColumns({"folded": fold(F.col("leaf"), F.col("path")), "proof": path_digest(F.col("path"))}).collect()
    for r in made:
        assert r["folded"] == r["root"] and r["proof"] == h(*[a + b for a, b in r["path"]])
    return [(r["id"], r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in made]


def by_leaf(found):
    return sorted(found, key=lambda r: (r[1], str(r)))


def test_manifest_equals_trees_built_by_hand(spark):
    rng = random.Random(5)
    # One group holds most rows, others one, 16, 17 or none.
    rows = [(i, "hot", f"text {i}") for i in rng.sample(range(10_000), 700)]
    rows += [(i, "Ünï", None) for i in range(16)] + [(i, None, "") for i in range(17)] + [(3, "", "lone"), (None, "a", "no id"), (4, "a", "é" * 5000)]
    rows += [(i, f"s{i}", "one") for i in range(20)] + [(8, "twice", "same"), (8, "twice", "same")]
    assert by_leaf(got(spark, rows)) == by_leaf(expected(rows))


def test_one_row_and_none(spark):
    assert got(spark, [(1, "s", "t")]) == expected([(1, "s", "t")]) and expected([(1, "s", "t")])[0][4] == []
    table = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(table, "source", "id", ["id", "text"], ["id"]).count() == 0
