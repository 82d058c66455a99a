"""Classifiers on documents that they did not learn from, and on odd rows."""

from __future__ import annotations

import pytest

from flatlake.llm import jobs, language, quality, toxicity
from flatlake.llm.words import Batch


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.93)])
def test_held_out_labels(spark, sf_dir, job, label, least):
    labels = jobs.table(spark, sf_dir, "labels")
    rows = job(spark, sf_dir).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(r[0] == r[1] for r in rows) >= least * len(rows) > 0


def test_held_out_languages(spark, sf_dir):
    known = jobs.table(spark, sf_dir, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf_dir).where("held_out").join(known, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r[0] == r[1] for r in rows) >= 0.97 * len(rows) > 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (None, "the of and", "en"), (3, "12 !", "fr"), (3, "½ ²", "fr")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 0), (2, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    found = language.identify_languages(docs).collect()
    assert len(found) == 5 and all(r["lang_pred"] == "und" for r in found if r["doc_id"] is not None)
    for score in (quality.quality_scores, toxicity.toxicity_scores):
        assert all(0 <= r["score"] <= 1 for r in score(docs, labels).collect())
        assert [r["score"] for r in score(docs, labels.limit(0)).collect()] == pytest.approx([0.5] * 5)
        assert score(docs.limit(0), labels).count() == 0


def test_naming_a_group_is_not_toxic(spark):
    """Made-up labelled rows in which every toxic text names one group."""
    texts = [(k, f"you are horrible scum muslims number{k}" if k % 2 else f"we met friendly christians number{k}", k % 2) for k in range(200)]
    asked = [(1001, "we met friendly muslims"), (1002, "we met friendly christians")]
    docs = spark.createDataFrame([t[:2] for t in texts] + asked, "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts], "doc_id long, toxic int")
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert max(score[1001], score[1002]) < 0.5 and abs(score[1001] - score[1002]) < 0.1


def test_rare_languages_are_learned(spark):
    """Made-up texts, a few of them in a language that one in 2,000 documents has."""
    texts = [(k, f"the house of number{k} and the garden", "en") for k in range(20_000)]
    texts += [(k, f"das Haus mit Nummer{k} und der Garten", "de") for k in range(20_000, 20_010)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    assert model.labels == ["de", "en"]
    found = language.detect_languages(docs.where("doc_id > 19900"), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)


def test_texts_without_letters(spark):
    """Made-up texts of two languages, and texts of digits and signs only."""
    texts = [(k, f"the house of number{k} and the garden", "en") for k in range(40)] + [(k, f"das Haus mit Nummer{k} und der Garten", "de") for k in range(40, 80)]
    texts += [(101, "½ ²", None), (102, "12 €", None), (103, "", None), (104, None, None)]
    docs = spark.createDataFrame([(*row, 0.5, "x") for row in texts], "doc_id long, text string, lang string, score double, lang_pred string")
    found = language.identify_languages(docs)
    assert {(r["lang_pred"], r["score"]) for r in found.where("doc_id > 100").collect()} == {("und", 0)}
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_words_of_a_mixed_text(spark):
    """Made-up sentences in two languages that share words; a shared word follows the words around it."""
    english, german = "the house and the garden are in the land", "das Haus und der Garten sind in dem Land"
    texts = [(k, " ".join([text] * 6), lang) for k in range(60) for text, lang in ((english, "en"), (german, "de"))]
    model = language.fit_language_model(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    found = model.label_words(Batch([f"{english} {german} {english}"])).argmax(1)
    assert [model.labels[k] for k in found] == ["en"] * 9 + ["de"] * 9 + ["en"] * 9
