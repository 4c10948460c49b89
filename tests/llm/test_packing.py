from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from leadlens.llm import packing
from leadlens.llm.tokens import tokenizer_path


def check_layout(rows, capacity):
    """Every sequence is filled gapless from 0 and holds no more than its capacity."""
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return held


def test_pieces_carry_the_tokens_of_whole_texts(spark, odd_docs, sf0001):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    extra = [(1000, "two  spaces \n\n and\n lines\n\n\nend  "), (1001, " lead'll   x\x1cy <|endoftext|> it's"), (1002, "\n")]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(extra, "doc_id long, text string"))
    for table in (docs, odd_docs.where("doc_id IS NOT NULL")):
        texts = {r["doc_id"]: r["text"] for r in table.collect()}
        packed = packing.pack_documents(table)
        rows = packing.with_checksums(packed).collect()
        tokens = {(r["doc_id"], r["piece"]): bytes(r["ids"]) for r in packed.collect()}
        held = check_layout(rows, 2048)
        pieces = defaultdict(list)
        for r in rows:
            pieces[r["doc_id"]].append(r)
        assert pieces.keys() == texts.keys()
        total = 0
        for doc, text in texts.items():
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
            total, at = total + len(ids), 0
            for k, p in enumerate(sorted(pieces[doc], key=lambda p: p["piece"])):
                assert (p["piece"], p["start"]) == (k, at)
                at += p["length"]
                assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : at].tobytes())
                assert tokens[doc, k] == ids[p["start"] : at].tobytes()
                assert k == 0 or p["length"] == 2048
            assert at == len(ids)
        assert len(held) <= -(-total // 2048) * 1.05 + 1


def test_supersteps_come_close_to_the_fewest_sequences(spark):
    rng = random.Random(2)
    rows = [(i, min(100, 1 + int(rng.expovariate(1 / 30)))) for i in range(5000)]
    rows += [(i, 60) for i in range(5000, 7500)]  # a third of all rows has one length
    pieces = spark.createDataFrame(rows, "doc_id long, length long")
    packed = packing.pack(pieces, 100, shard_rows=900).collect()
    assert sorted((r["doc_id"], r["length"]) for r in packed) == sorted(rows)
    held = check_layout(packed, 100)
    alone = packing.sweep(sorted((n for _, n in rows), reverse=True), 100)[2]
    assert len(held) <= len(alone) * 1.01 + 1


def test_gaps_of_one_shard_are_filled_by_another(spark):
    """Long pieces leave gaps of 40; pieces of 20 and then of 5 fill them to the last token, however they are dealt."""
    lengths = [60] * 500 + [20] * 750 + [5] * 1000
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = packing.pack(pieces, 100, shard_rows=200).collect()
    assert sorted((r["doc_id"], r["length"]) for r in packed) == list(enumerate(lengths))
    shards = 8  # the last superstep has 1000 pieces and at most 500 gaps; each shard may open one sequence too many
    assert len(check_layout(packed, 100)) <= 500 + shards


def test_a_sweep_takes_the_smallest_gap_that_holds_a_piece():
    assert packing.sweep([30, 30, 10, 5], 100, [35, 12, 30]) == ([2, 0, 1, 0], [70, 65, 88, 95], [0, 2, 0])
    assert packing.sweep([50, 50], 100, [49]) == ([1, 1], [0, 50], [49, 0])


def test_pieces_that_never_fit_together(spark):
    packed = packing.pack(spark.createDataFrame([(i, 60) for i in range(50)], "doc_id long, length long"), 100, 10)
    assert len(check_layout(packed.collect(), 100)) == 50


def test_rows_without_id_and_empty_tables(odd_docs, no_docs):
    assert packing.pack_documents(odd_docs).where("doc_id IS NULL").count() == 1
    assert packing.pack_documents(no_docs).columns == packing.pack_documents(odd_docs).columns
    assert packing.pack_documents(no_docs).count() == 0


def test_the_report_sums_up_the_packed_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    report = packing.best_fit_packing(spark, sf0001)
    assert report.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert sorted(report.collect()) == sorted(packing.with_checksums(packing.pack_documents(docs)).collect())
