from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from leadlens.llm import scoring


def plain_scores(texts: dict) -> dict:
    words = {k: scoring.words_of(t) for k, t in texts.items()}
    single = Counter(w for ws in words.values() for w in ws)
    pairs = Counter(p for ws in words.values() for p in zip(ws, ws[1:]))
    documents = Counter(p for ws in words.values() for p in set(zip(ws, ws[1:])))
    total = sum(single.values())

    def log_score(a, b):
        return math.log(pairs[a, b] / single[a] if documents[a, b] >= 2 else 0.4 * single[b] / total)

    return {k: math.log(single[ws[0]] / total) + sum(log_score(*p) for p in zip(ws, ws[1:])) if ws else 0 for k, ws in words.items()}


@pytest.mark.parametrize("hot_share", [1.1, 1e-3, 1e-9])
def test_scores_match_a_plain_count(spark, odd_docs, sf0001, monkeypatch, hot_share):
    monkeypatch.setattr(scoring, "HOT_SHARE", hot_share)
    monkeypatch.setattr(scoring, "BUCKET_PAIRS", 10_000)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.where("doc_id IS NOT NULL").selectExpr("doc_id + 1000000", "text"))
    expected = plain_scores({r[0]: r[1] for r in docs.collect()})
    got = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs).collect()}
    assert got == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("word_share", [1.1, 1e-2, 2e-4])
def test_rare_words_keep_their_own_counts(spark, odd_docs, sf0001, monkeypatch, word_share):
    monkeypatch.setattr(scoring, "WORD_SHARE", word_share)
    monkeypatch.setattr(scoring, "BUCKET_PAIRS", 10_000)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.where("doc_id IS NOT NULL").selectExpr("doc_id + 1000000", "text"))
    expected = plain_scores({r[0]: r[1] for r in docs.collect()})
    got = {r["doc_id"]: r["score"] for r in scoring.score_documents(docs).collect()}
    assert got == pytest.approx(expected, rel=1e-9)


def test_rows_without_id_and_empty_tables(odd_docs, no_docs):
    assert scoring.score_documents(odd_docs).count() == odd_docs.count()
    assert scoring.score_documents(no_docs).count() == 0


def test_rows_do_not_grow_with_the_number_of_buckets(spark, sf0001, monkeypatch):
    monkeypatch.setattr(scoring, "HOT_SHARE", 1.1)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    vocab = scoring.vocabulary(docs)
    box = scoring._Box(spark.sparkContext.broadcast(vocab), vocab.key)
    no_hot_pairs = spark.sparkContext.broadcast((np.empty(0, np.int64), np.empty(0)))
    for buckets in (3, 5000):
        dealt = docs.mapInArrow(scoring._to_buckets(box, no_hot_pairs, buckets, 1), scoring._BUCKETS)
        sizes = dealt.selectExpr("sum(size(places)) AS places", "sum(size(pairs)) AS pairs", "min(array_min(sizes)) AS least").first()
        assert sizes["places"] <= sizes["pairs"] and sizes["least"] == 1
