"""Packing tokenized documents into sequences of fixed length by best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import read_table, staged
from leadlens.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces and gaps that one task sweeps, which bounds its memory.
SHARD_ROWS = 60_000
#: Pieces of up to half a sequence are placed in classes; each begins above this share of a sequence.
CLASSES = (1 / 8, 0)
#: Texts encoded at once.
_TEXTS_AT_ONCE = 2000

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut(length: int, capacity: int) -> list[int]:
    """Where the pieces of ``length`` tokens begin, with the end: all are full but perhaps the first."""
    return [0, *range(length % capacity or capacity, length, capacity), length]


def _encode_pieces(path: str, capacity: int, separator: int):
    end = separator.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part, rows = batch.slice(at, _TEXTS_AT_ONCE), []
                for doc, ids in zip(part.column(0).to_pylist(), encoder(path).encode(part.column(1).to_pylist())):
                    ids += end
                    edges = cut(len(ids) // 4, capacity)
                    rows += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"]
                )

    return run


def tokenized_pieces(
    docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID
) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each document with ``separator`` and cut the longer ones.

    A null text counts as empty, so every document has at least its separator.
    ``ids`` holds the tokens of a piece as little-endian unsigned 32-bit integers.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(_encode_pieces(path, capacity, separator), _PIECES)


def sweep(lengths: list[int], capacity: int, gaps: list[int] = ()) -> tuple[list[int], list[int], list[int]]:
    """Match one shard's pieces with its gaps: sequence number and offset per piece, and what is left of each gap.

    ``lengths`` come longest first.  Each piece goes to its successor among
    the gaps, the smallest one that holds it.  Pieces after the same gap get it
    in the order of their rank, and what is left of it is a new gap.  A piece
    that no gap holds opens a sequence, numbered after those of ``gaps``.
    """
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes = 0  # bit g is set while there is a gap of g tokens
    left = list(gaps)
    for target, gap in enumerate(left):
        by_gap[gap].append(target)
        sizes |= 1 << gap
    sequence, offset = [], []
    for length in lengths:
        reach = sizes >> length
        if reach:
            gap = length + (reach & -reach).bit_length() - 1
            target = by_gap[gap].pop()
            if not by_gap[gap]:
                sizes ^= 1 << gap
        else:
            gap, target = capacity, len(left)
            left.append(capacity)
        sequence.append(target)
        offset.append(capacity - gap)
        left[target] = gap - length
        if left[target]:
            by_gap[left[target]].append(target)
            sizes |= 1 << left[target]
    return sequence, offset, left


def _superstep(pieces: DataFrame, gaps: DataFrame, capacity: int, shard_rows: int, step: int) -> DataFrame:
    """Place ``pieces`` in ``gaps`` (sequence_id, gap) or new sequences; returns them and, without a length, the gaps left.

    Both tables are sorted by size over the cluster and dealt out by rank, so
    every shard gets the same mix of lengths and gaps, whatever shard left them.
    """
    rows = pieces.unionByName(gaps, allowMissingColumns=True)
    shards = max(1, -(-rows.count() // shard_rows))
    is_gap, size = F.col("length").isNull(), F.coalesce("length", "gap")
    order = [is_gap, size.desc(), *(F.col(c) for c in rows.columns if c not in ("length", "gap"))]
    rank = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.spark_partition_id()
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_shard", rank % shards)

    def run(shard: pa.Table) -> pa.Table:
        first_new = (step << 56) + (shard.column("_shard")[0].as_py() << 24)
        shard = shard.drop_columns("_shard")
        gap_rows = pc.is_null(shard.column("length"))
        own, found = shard.filter(pc.invert(gap_rows)).sort_by([("length", "descending")]), shard.filter(gap_rows)
        sequence, offset, left = sweep(own.column("length").to_pylist(), capacity, found.column("gap").to_pylist())
        new = first_new + np.arange(len(left) - len(found))
        ids, left = np.concatenate([found.column("sequence_id").to_numpy(), new]).astype(np.int64), np.array(left, np.int64)
        placed = {"sequence_id": ids[np.array(sequence, np.int64)], "offset": np.array(offset, np.int64)}
        remaining = {"sequence_id": ids[left > 0], "gap": left[left > 0]}
        parts = []
        for known, n, table in ((placed, len(own), own), (remaining, int((left > 0).sum()), None)):
            columns = [
                pa.array(known[f.name]) if f.name in known else table.column(f.name) if table and f.name != "gap" else pa.nulls(n, f.type)
                for f in shard.schema
            ]
            parts.append(pa.table(columns, shard.schema.names))
        return pa.concat_tables(parts)

    return staged(dealt.groupBy("_shard").applyInArrow(run, rows.schema), "packed")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Place ``pieces`` (each with a ``length`` from 1 to ``capacity``) in as few sequences as best fit can.

    Adds ``sequence_id`` and ``offset``; every sequence is filled gapless from
    0.  Pieces of more than half a sequence never share one, so each opens its
    own.  The shorter ones follow class by class, longest first: every
    superstep matches a class with the gaps that all shards have left so far,
    and leaves at most one barely filled sequence per shard.
    """
    alone = F.col("length") * 2 > capacity
    places = {"sequence_id": F.when(alone, F.monotonically_increasing_id()), "offset": F.when(alone, F.lit(0).cast("long"))}
    pieces = staged(pieces.withColumn("length", F.col("length").cast("long")).withColumns(places), "pieces")
    packed = pieces.where(alone)
    gaps = packed.where(F.col("length") < capacity).select("sequence_id", (capacity - F.col("length")).alias("gap"))
    longest = capacity // 2
    for step, share in enumerate(CLASSES, 1):
        shorter = int(capacity * share)
        placed = _superstep(pieces.where(F.col("length").between(shorter + 1, longest)), gaps, capacity, shard_rows, step)
        packed = packed.union(placed.where("length IS NOT NULL").select(*pieces.columns))
        gaps, longest = placed.where("length IS NULL").select("sequence_id", "gap"), shorter
    return packed


def _tokens_and_places(docs: DataFrame, tokenizer_file: str | None, capacity: int) -> tuple[DataFrame, DataFrame]:
    """The written pieces with their ids, and the place of each by ``_row``; only lengths go through the packing."""
    pieces = tokenized_pieces(docs, tokenizer_file or tokenizer_path(TOKENIZER_FILE), capacity)
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "tokens", "zstd")
    places = pack(pieces.select("doc_id", "piece", "length", "_row"), capacity)
    return pieces, places.select("_row", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all ``docs`` with their token ids and places; see ``tokenized_pieces`` and ``pack``."""
    pieces, places = _tokens_and_places(docs, tokenizer_file, capacity)
    return pieces.join(places, "_row").drop("_row")


def in_sequence_order(packed: DataFrame) -> DataFrame:
    """``packed`` with the pieces of each sequence in consecutive rows, so that their ``ids`` in a row are the sequence."""
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of each piece's ids in place of the ids."""
    return pieces.select(*(F.crc32("ids").alias("ids_crc32") if c == "ids" else F.col(c) for c in pieces.columns))


def best_fit_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document of the source into sequences of 2048 tokens and sum up the ids of each piece."""
    docs = read_table(spark, source_dir, "documents", "doc_id", "text")
    pieces, places = _tokens_and_places(docs, None, SEQUENCE_TOKENS)
    return with_checksums(pieces).join(places, "_row").drop("_row")
