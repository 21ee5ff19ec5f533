import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_clean_documents(spark):
    long_text = " ".join(f"word{i}" for i in range(60))
    # The address is made up for the test.
    texts = [long_text, long_text, "Write to ann.example@mail.test today", "A short clean text", None, ""]
    rows = [(i, t, "en", "web" if i % 2 else None, len(t or "")) for i, t in enumerate(texts)] + [(None, "No id here", None, "web", 10)]
    docs = spark.createDataFrame(rows, SCHEMA)

    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [(False, i) for i in (0, 2, 3, 4, 5)] + [(True, 0)]

    hidden = pipeline.hide_personal_data(spark, kept, "")
    found = {r["doc_id"]: r for r in hidden.collect()}
    assert hidden.columns == docs.columns and "ann.example" not in found[2]["text"] and found[3]["text"] == texts[3]
    assert found[2]["n_chars"] == len(found[2]["text"])

    mixed = pipeline.mix(spark, hidden, "")
    assert mixed.columns == docs.columns and {r["text"] for r in mixed.collect()} <= {r["text"] for r in found.values()}


def test_copies_with_a_similarity_of_four_fifths_are_dropped(spark):
    words = [f"word{i}" for i in range(104)]
    # 100 shingles each, of which 90 are common: a similarity of 90 / 110.
    texts = [" ".join(words), " ".join(words[:94] + [f"other{i}" for i in range(10)])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    assert [r["doc_id"] for r in pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]


def test_different_texts_with_one_id_all_stay(spark):
    texts = ["one text of some words here", "another text that differs in all words", "another text that differs in all words", None]
    docs = spark.createDataFrame([(7, t, "en", "web", len(t or "")) for t in texts] + [(9, texts[1], "en", "web", 1)], SCHEMA)
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(str(r["text"]) for r in kept.collect()) == sorted(map(str, {*texts}))
