"""Reproducible stratified splits and folds.

Rows are ordered within their class by a seeded hash of their key, so the
assignment depends only on the key, the class and the seed: never on row
order or partitioning.  Exact class quotas need a rank within each class; a
window over a whole class would put every row of the majority class into one
task, so ranks are found in two steps instead:

1. count rows per (class, hash bucket), a table of at most
   ``classes * 2**bits`` rows, and accumulate the counts over buckets;
2. join those bounded counts back (a broadcast of known size) and rank only
   within buckets, in parallel.

For a split, only the one bucket per class that straddles the quota needs
ranking at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.hashing import stable_hash, unsigned_order_key

BUCKET_BITS = 16


def _ordered(df: DataFrame, key: str, seed: int, bits: int) -> DataFrame:
    order = unsigned_order_key(stable_hash(F.col(key), seed))
    return df.withColumn("_order", order).withColumn("_bucket", F.shiftright(F.col("_order"), 64 - bits))


def _bucket_offsets(df: DataFrame, label: str) -> DataFrame:
    """Per (class, bucket): rows in it, rows of the class in earlier buckets, rows of the class."""
    counts = df.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    by_class = Window.partitionBy(label)
    before = by_class.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumns(
        {
            "_before": F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).cast("bigint"),
            "_class_rows": F.sum("_in_bucket").over(by_class).cast("bigint"),
        }
    )


def class_quota(class_rows: Column, fraction: float) -> Column:
    """``round(fraction * rows)`` with halves rounded up."""
    return F.floor(class_rows.cast("double") * F.lit(float(fraction)) + F.lit(0.5)).cast("bigint")


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    fraction: float = 0.8,
    seed: int = 123,
    names: tuple[str, str] = ("train", "test"),
    bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add ``split``: exactly ``round(fraction * m)`` rows of each class of ``m`` rows are ``names[0]``."""
    ordered = _ordered(df, key, seed, bits)
    offsets = _bucket_offsets(ordered, label).withColumn("_quota", class_quota(F.col("_class_rows"), fraction))
    # At most classes * 2**bits rows: a bounded broadcast.
    marked = ordered.join(F.broadcast(offsets), [label, "_bucket"], "inner")
    whole_in = F.col("_before") + F.col("_in_bucket") <= F.col("_quota")
    whole_out = F.col("_before") >= F.col("_quota")
    settled = marked.where(whole_in | whole_out).withColumn(
        "split", F.when(whole_in, F.lit(names[0])).otherwise(F.lit(names[1]))
    )
    rank = F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_order", key))
    straddling = marked.where(~(whole_in | whole_out)).withColumn(
        "split", F.when(F.col("_before") + rank <= F.col("_quota"), F.lit(names[0])).otherwise(F.lit(names[1]))
    )
    helper = ["_order", "_bucket", "_in_bucket", "_before", "_class_rows", "_quota"]
    return settled.unionByName(straddling).drop(*helper)


def stratified_folds(
    df: DataFrame, label: str, key: str, folds: int = 10, seed: int = 7, bits: int = BUCKET_BITS, fraction: float = 1.0
) -> DataFrame:
    """Add ``fold`` 1..folds so that each class's fold sizes differ by at most one.

    A row's fold is its hash rank within its class, modulo ``folds``.  With a
    ``fraction``, only the rows that ``stratified_split`` puts first for the
    same seed have a fold; the others' is null.
    """
    ordered = _ordered(df, key, seed, bits)
    quota = class_quota(F.col("_class_rows"), fraction).alias("_quota")
    offsets = _bucket_offsets(ordered, label).select(label, "_bucket", "_before", quota)
    marked = ordered.join(F.broadcast(offsets), [label, "_bucket"], "inner")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_order", key)) - 1
    ranked = marked.withColumn("_rank", rank)
    fold = F.when(F.col("_rank") < F.col("_quota"), (F.pmod("_rank", F.lit(folds)) + 1).cast("int"))
    return ranked.withColumn("fold", fold).drop("_order", "_bucket", "_before", "_quota", "_rank")
