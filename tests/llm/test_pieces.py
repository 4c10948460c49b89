from __future__ import annotations

import sentencepiece

from leadlens.llm import pieces
from leadlens.llm.tokens import tokenizer_path


def test_pieces_match_the_library(spark, odd_docs, no_docs, sf0001):
    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    extra = ["aaaaaaaaa aaaa aaa", "  two  spaces\n\n\tand tabs ", "1234567890 10,000.00", "中文字符 \U0001f600\U0001f601 ▁x",
             "for (int i = 0; i < n; i++) { return; }", "mississippi banana bananananana lalalala", "http://www.example.com/index.html?x=1"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(odd_docs.selectExpr("doc_id + 100000", "text"))
    docs = docs.union(spark.createDataFrame([(200_000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in pieces.encode_documents(docs, path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["piece_ids"] == library.encode(text), text[:200]
        assert r["n_pieces"] == len(r["piece_ids"]) and r["restored"] == ("▁" not in text)
    assert pieces.encode_documents(no_docs, path).count() == 0
