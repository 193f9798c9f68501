"""Stages of the corpus pipeline on small tables; all texts are made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int"


def test_mixing_keeps_documents_without_id(spark):
    rows = [(k, f"the river {k}", "en", 11) for k in range(20)] + [(20 + k, f"la rive {k}", lang, 9) for k, lang in enumerate(["fr", "de", "es"] * 5)]
    docs = spark.createDataFrame([*rows, (None, "a lost page", "en", 11), (None, "one more", None, 8)], SCHEMA)
    mixed = corpus_pipeline.mix_languages(spark, docs, "")
    assert {r["text"] for r in mixed.collect()} == {r["text"] for r in docs.collect()}


def test_rows_delivered_twice_are_kept_once(spark):
    rows = [(1, "the river runs under the old bridge", "en", 35), (2, "seven boats carry paper to the town", "en", 35), (3, None, "en", 0), (4, "the river runs under the old bridge", "en", 35)]
    docs = spark.createDataFrame([*rows, *rows, (2, "another text with the same number", "en", 33)], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(1, rows[0][1]), (2, "another text with the same number"), (2, rows[1][1]), (3, "")]


def test_a_repeated_id_does_not_drop_another_text(spark):
    copy, own = "the river runs under the old bridge", "seven boats carry paper to the distant town"
    docs = spark.createDataFrame([(1, copy, "en", 35), (2, copy, "en", 35), (2, own, "en", 43)], SCHEMA)
    assert sorted((r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()) == [(1, copy), (2, own)]


def test_columns_with_clashing_names_come_through(spark):
    passage = "a passage of more than fifty bytes that several documents of this test repeat"
    names = ["_id", "_node", "domain", "copy", "key", "row", "n_bytes"]
    rows = [(k, f"{start} {passage}", "en", 90, *(f"{c}{k}" for c in names)) for k, start in enumerate(["first", "second", "other"])]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {', '.join(f'{c} string' for c in names)}")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_languages):
        found = stage(spark, docs, "").collect()
        assert found[0].__fields__ == docs.columns
        assert {tuple(r)[4:] for r in found} <= {r[4:] for r in rows}
    cut = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert cut == {0: (rows[0][1], 90), 1: ("second", 6), 2: ("other", 5)}
