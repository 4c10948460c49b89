"""Token ids in Parquet files that can be read document by document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.staging import fresh_dir, read_table
from leadlens.llm.tokens import encoder, tokenizer_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
_TEXTS_AT_ONCE = 2000
_COLUMNS = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"

#: Ids are dictionary-encoded per row group and delta-encoded where a dictionary grows too large; small pages with an
#: index let a reader fetch the ids of single documents.
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                found = [ids + end for ids in encoder(path).encode(batch.column(1).to_pylist())]
                counts = np.array([len(ids) // 4 for ids in found], np.int64)
                edges = np.concatenate([[0], np.cumsum(counts)])
                ids = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                parts = pa.array(np.full(len(counts), part, np.int32))
                columns = [batch.column(0), parts, pa.array(start + edges[:-1]), pa.array(counts), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(edges[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path`` in ascending order of doc_id.

    A null text counts as empty; every document ends with ``end_id``.  ``part``
    numbers the files in order, ``part_start`` counts the ids before a document
    in its file.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(tokenizer_file, end_id), _COLUMNS).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files with ``start``, the number of ids in all documents before.

    Only the columns and pages that a query needs are read: a filter on
    ``doc_id`` reaches the page index.
    """
    rows = spark.read.schema(_COLUMNS).parquet(path)
    # One row per file, so the running sum over all of them is small.
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(starts), "part").withColumn("start", F.col("_before") + F.col("part_start")).drop("_before", "part", "part_start")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        values, edges = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        crc = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of every document of the source and describe what the files hold."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents", "doc_id", "text"), path, tokenizer_path(TOKENIZER_FILE))
    rows = read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return rows.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
