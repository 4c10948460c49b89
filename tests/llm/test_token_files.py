from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlens.llm import token_files
from leadlens.llm.tokens import tokenizer_path


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_files_hold_every_document_in_order(spark, odd_docs, sf0001, tmp_path, table):
    path = tokenizer_path("word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet") if table == "documents" else odd_docs.where("doc_id IS NOT NULL")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["doc_id"])
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, doc in zip(got, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc["doc_id"], start, len(ids), ids)
        start += len(ids)


def test_described_files_match_their_ids(spark, sf0001):
    rows = token_files.token_file_output(spark, sf0001).collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert len(rows) == len(docs)
    for r in rows[:50]:
        ids = np.array([*tokenizer.encode(docs[r["doc_id"]], add_special_tokens=False).ids, 2], "<u4")
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes())


def test_empty_table(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, str(tmp_path / "ids"), tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
