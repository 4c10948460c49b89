from __future__ import annotations

from leadlens.llm.languages import Classifier, identify_languages, language_identification, learn_languages

#: Made up for the tests.
LABELLED = [("the cat sat on the mat and the dog ran to the house", "en")] * 30 + [("der hund und die katze sind in dem haus", "de")] * 20


def test_learns_from_different_texts_and_labels_only(spark, odd_docs):
    labelled = spark.createDataFrame(LABELLED + [(None, "fr"), ("texte", None)], "text string, lang string")
    dictionaries = learn_languages(labelled)
    assert list(dictionaries) == ["en", "de"] and dictionaries["de"].count(b"hund") == 1
    found = {r["doc_id"]: r for r in identify_languages(odd_docs, dictionaries).collect()}
    assert [found[i]["language"] for i in range(3)] == ["und"] * 3
    assert len(found) == odd_docs.count() and {r["language"] for r in found.values()} <= {"und", "en", "de"}
    assert all(0 <= r["margin"] <= 1 for r in found.values())


def test_narrow_margins_are_not_accepted(spark):
    dictionaries = learn_languages(spark.createDataFrame(LABELLED, "text string, lang string"))
    assert Classifier(dictionaries).classify("zzz") == ("en", 0.0)
    docs = spark.createDataFrame([(1, "zzz"), (2, "the dog ran to the house"), (3, "die katze und der hund")], "doc_id long, text string")
    found = {r["doc_id"]: (r["language"], r["accepted"]) for r in identify_languages(docs, dictionaries).collect()}
    assert found == {1: ("en", False), 2: ("en", True), 3: ("de", True)}


def test_no_labels_and_no_documents(spark, no_docs):
    labelled = spark.createDataFrame([], "text string, lang string")
    assert learn_languages(labelled) == {}
    assert identify_languages(no_docs, {}).count() == 0
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert identify_languages(docs, {}).first()["language"] == "und"


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_identification(spark, sf001)
    held = found.join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    right = held.where("lang = lang_pred").count() / held.count()
    assert found.count() == docs.count() and right >= 0.98
