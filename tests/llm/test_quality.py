import random

from changeflow.llm.quality import score_quality, train_quality

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def made_up_text(i: int) -> str:
    """Text invented for the test: even numbers give sentences, odd ones give junk of few repeated words."""
    rng = random.Random(i)
    if i % 2:
        return " ".join(rng.choices(["CLICK", "$$$", "win!!!", "xx11"], k=rng.randrange(20, 80)))
    words = "the river ran past a small house where two old friends talked about rain and bread until evening came".split()
    return " ".join(" ".join(rng.sample(words, 9)).capitalize() + "." for _ in range(rng.randrange(2, 9)))


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame([(i, made_up_text(i), "x") for i in range(300)], DOCS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], LABELS)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)]
    assert len(scores) == 300 and sum(right) >= 98


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "word " * 200_000, "x"), (4, "one", "x"), (4, "one", "x"), (None, "one", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(1, None), (2, 7), (None, 1), (3, 0), (3, 1)], LABELS)
    scored = score_quality(docs, train_quality(docs, labels), keep_text=True)
    assert scored.where("score between 0 and 1").count() == len(rows) and set(scored.columns) == {"doc_id", "text", "score"}
    nothing = docs.limit(0)
    assert score_quality(nothing, train_quality(nothing, labels.limit(0))).count() == 0
