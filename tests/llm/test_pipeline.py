"""Stages of the corpus pipeline on rows made up for these tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_if_no_language_is_known(spark):
    texts = ["a clean text", "ein Satz", "слово", "12 !", "", None]
    docs = spark.createDataFrame([(k, t, None, "web", 1) for k, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"], r["lang"]) for r in kept) == [(k, texts[k], None) for k in range(3)]
