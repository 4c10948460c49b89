from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf0001)
        assert docs.columns == before.columns, name
        sizes.append(docs.count())
        if name == "quality_rules":
            kept = {r[0] for r in docs.join(labels, "doc_id").where("quality = 1").select("doc_id").collect()}
            good = {r[0] for r in labels.where("quality = 1").select("doc_id").collect()}
            assert len(kept) >= 0.9 * len(good)
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    assert docs.where("text RLIKE '@mail[0-9]'").count() == 0


def test_whole_run_packs_every_kept_document(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.where("piece = 0").count() == packed.select("doc_id").distinct().count() > 0
    ends = {}
    for r in packed.collect():  # the rows of a sequence follow each other and leave no gap
        assert r["offset"] == ends.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]


def test_odd_rows_pass_every_stage(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "unused")
        docs.collect()
