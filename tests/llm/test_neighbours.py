import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from changeflow.llm.neighbours import _nearest, nearest_neighbours, visiting_order


def exact(ids, vectors, query, most):
    distance = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(1))
    return [(i, d) for d, i in sorted((d, i) for i, d in zip(ids, distance) if i != query)][:most]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1000:1400] = vectors[7]
    ids = [3 * i for i in range(3000)]
    odd = [(90_001, None), (90_003, [0.0] * 24), (90_005, [float("nan")] * 24), (90_007, [None] * 24), (90_009, [1.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors)] + odd + [(0, vectors[0].tolist())]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_neighbours(docs, F.col("vec_id") % 60 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == {i for i in ids if i % 60 == 0}
    hits = 0
    for query, found in got.items():
        want = exact(ids, vectors, query, 10)
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 11)) and [s for _, _, s in found] == sorted(s for _, _, s in found)
        for _, i, score in found:
            assert abs(score - np.sqrt(((vectors[ids.index(i)] - vectors[ids.index(query)]) ** 2).sum())) < 1e-12
        hits += len({i for i, _ in want} & {i for _, i, _ in found})
    assert hits >= 0.9 * 10 * len(got)
    copies = [i for _, i, _ in got[3000]]
    assert copies == [21] + list(range(3003, 3030, 3))


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(0, [1.0, 2.0]), (5, [1.5, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(docs, F.col("vec_id") == 0).collect()] == [(0, 1, 5, 0.5)]
    assert nearest_neighbours(docs.limit(0), F.col("vec_id") == 0).count() == 0


def test_small_tables_outliers_and_any_length_get_all_neighbours(spark):
    rng = np.random.default_rng(8)
    unit = rng.normal(size=(8, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    long = rng.normal(size=(600, 16)) * 10
    long[0] = 5000
    for vectors, most in ((unit, 7), (long, 10)):
        ids = list(range(len(vectors)))
        docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_neighbours(docs, F.col("vec_id") % 4 == 0).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert set(got) == set(ids[::4]) and {len(found) for found in got.values()} == {most}
        assert got[0] == [i for i, _ in exact(ids, vectors, 0, most)]


def test_visits_start_at_home_and_never_repeat():
    order = visiting_order(4, 40)
    assert order[:2] == [(), (0,)] and len(set(order)) == 40


def test_ties_go_to_the_smallest_ids():
    ids, vectors = pa.array(range(100), pa.int64()), pa.array([row.tobytes() for row in np.eye(100)], pa.binary())
    rows = pa.table({"id": ids, "vector": vectors}).take(np.random.default_rng(7).permutation(100))
    found = _nearest(11)(rows.filter(pc.equal(rows["id"], 50)), rows)
    assert found["near"].to_pylist() == [50, *range(10)]


def test_far_off_vectors_keep_their_order(spark):
    far = 1e6 + 1e-3 * np.random.default_rng(6).normal(size=(60, 4))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(far)], "vec_id long, embedding array<double>")
    got = [r["vec_id"] for r in nearest_neighbours(docs, F.col("vec_id") == 3).orderBy("rank").collect()]
    assert len({i for i, _ in exact(list(range(60)), far, 3, 10)} & set(got)) >= 9
