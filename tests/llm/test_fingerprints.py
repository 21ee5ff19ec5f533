from collections import Counter

from pyspark.sql import functions as F

from changeflow.llm.fingerprints import fingerprint_documents, likeness


def weights(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def true_likeness(a, b):
    x, y = weights(a), weights(b)
    return sum(min(x[k], y[k]) for k in x | y) / sum(max(x[k], y[k]) for k in x | y)


def test_share_of_equal_samples_is_the_similarity(spark):
    pairs, errors = [], []
    for n in range(60):
        base = [f"w{n}x{i % 90}" for i in range(150)]
        pairs.append((n, " ".join(base), " ".join(base[: 20 + 2 * n] + [f"o{n}y{i}" for i in range(120 - n)])))
    docs = spark.createDataFrame(pairs, "n int, a string, b string")
    a = fingerprint_documents(docs.select("n", F.col("a").alias("text"))).withColumnRenamed("fingerprint", "fa")
    b = fingerprint_documents(docs.select("n", F.col("b").alias("text"))).withColumnRenamed("fingerprint", "fb")
    got = {r["n"]: r["l"] for r in a.join(b, "n").select("n", likeness(F.col("fa"), F.col("fb")).alias("l")).collect()}
    errors = [got[n] - true_likeness(x, y) for n, x, y in pairs]
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.25


def test_equal_texts_and_odd_rows(spark):
    rows = [(1, "Same text of six whole words"), (2, "same TEXT of six whole words"), (3, None), (4, " "), (5, "x " * 100_000), (None, "two words")]
    docs = spark.createDataFrame([(*r, b"") for r in rows], "doc_id long, text string, fingerprint binary")
    got = {r["doc_id"]: bytes(r["fingerprint"]) for r in fingerprint_documents(docs).collect()}
    assert got[1] == got[2] and got[3] == got[4] == b"" and len({got[1], got[5], got[None]}) == 3
    assert fingerprint_documents(docs.limit(0)).count() == 0
