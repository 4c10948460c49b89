"""Idempotent sinks for ``foreachBatch``.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id.  Each sink below writes batch ``N`` as a version below its own folder
``batch=N`` and skips the write when there is a complete one.  Readers take
complete versions only, so what a failed attempt left behind is never read,
and a replayed batch neither repeats nor loses rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.sources.storage import child_dirs, latest_version, write_version


class BatchFolderSink:
    """Appends each micro-batch's rows to ``<root>/batch=<id>``, exactly once per batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = self.batch_path(batch_id)
        if latest_version(df.sparkSession, path) is None:
            write_version(df, path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row written so far, with the ``batch`` it came in."""
        found = [latest_version(spark, f"{self.root}/{d}") for d in child_dirs(spark, self.root)]
        return spark.read.option("basePath", self.root).parquet(*[p for p in found if p]).drop("v")


class KeyedUpsertSink(BatchFolderSink):
    """A keyed table kept current from a stream of changed rows.

    Each batch holds the new full values of the keys it changed (as an
    ``update``-mode aggregation emits them); the current table keeps, per key,
    the row from the latest batch.  ``compact`` folds all batches so far into
    a base version next to the batch folders, so reads only combine that base
    with newer batches (selected by partition pruning) and stay bounded by the
    key count rather than the stream's history.
    """

    def __init__(self, root: str, keys: Sequence[str]):
        super().__init__(root)
        self.keys = list(keys)
        self.base_root = f"{self.root}_compacted"

    def _latest_per_key(self, rows: DataFrame) -> DataFrame:
        latest = Window.partitionBy(*self.keys).orderBy(F.col("batch").desc())
        return rows.withColumn("_latest", F.row_number().over(latest)).where(F.col("_latest") == 1).drop("_latest")

    def _with_batch(self, spark: SparkSession) -> DataFrame:
        base_path = latest_version(spark, self.base_root)
        changes = self.read(spark)
        if base_path is None:
            return self._latest_per_key(changes)
        base = spark.read.parquet(base_path)
        upto = base.agg(F.max("batch")).collect()[0][0]
        newer = changes.where(F.col("batch") > F.lit(upto)) if upto is not None else changes
        return self._latest_per_key(base.unionByName(newer.select(*base.columns)))

    def current(self, spark: SparkSession) -> DataFrame:
        rows = self._with_batch(spark)
        return rows.select(*self.keys, *[c for c in rows.columns if c not in self.keys and c != "batch"])

    def compact(self, spark: SparkSession) -> str:
        """Write the current rows, with the batch each came from, as a new base version."""
        return write_version(self._with_batch(spark), self.base_root)


def run_available(query_builder, checkpoint: str, sink_write, output_mode: str = "append"):
    """Start a stream that processes everything available, wait for it, and return the finished query."""
    query = (
        query_builder.writeStream.outputMode(output_mode)
        .foreachBatch(sink_write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
