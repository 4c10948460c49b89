"""Sales summaries behind the sales dashboard: daily series, product and region totals, samples.

Totals ignore null amounts, let refunds (negative amounts) subtract and count
repeated rows each time; a group whose amounts are all null totals 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.arith import percent


def _total(amount: str = "sales_amount"):
    return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")


def sales_over_time(sales: DataFrame, date: str = "sales_date", amount: str = "sales_amount") -> DataFrame:
    """Total amount per date, in date order (late rows count toward their own date)."""
    return sales.groupBy(date).agg(_total(amount).alias(amount)).orderBy(date)


def sales_raw_series(sales: DataFrame, date: str = "sales_date", amount: str = "sales_amount") -> DataFrame:
    """The raw (date, amount) points, neither summed nor sorted."""
    return sales.select(date, amount)


def sales_by_product(sales: DataFrame, product: str = "product", amount: str = "sales_amount") -> DataFrame:
    """Total per product, largest first, ties by product; every product appears.

    ``position`` is numbered over the aggregated products, one row per product.
    """
    totals = sales.groupBy(product).agg(_total(amount).alias("total_sales_amount"))
    order = Window.orderBy(F.col("total_sales_amount").desc(), F.col(product).asc_nulls_last())
    return (
        totals.withColumn("position", F.row_number().over(order).cast("int"))
        .select("position", product, "total_sales_amount")
        .orderBy("position")
    )


def sales_by_region(sales: DataFrame, region: str = "region", amount: str = "sales_amount") -> DataFrame:
    """Total per region (null is one group) and its share of all sales in percent."""
    totals = sales.groupBy(region).agg(_total(amount).alias("total_sales_amount"))
    return totals.withColumn(
        "share", percent("total_sales_amount", F.sum("total_sales_amount").over(Window.partitionBy()))
    )


def _drawn(columns: Sequence[str], seed: int, i: Column) -> Column:
    """The ``i``-th exponential draw of a row's content."""
    bits = F.pmod(F.xxhash64(*columns, F.lit(int(seed)).cast("bigint"), i), F.lit(1 << 52)) + F.lit(0.5)
    return -F.log(bits / F.lit(float(1 << 52)))


def _possible_draws(df: DataFrame, n: int, seed: int, buckets: int) -> DataFrame:
    """The rows of ``df`` that can be among the ``n`` drawn, all copies of a row together.

    A row's smallest key is its first draw over its number of copies, which
    can't exceed the row count of its hash bucket.  The ``n`` smallest first
    draws of different buckets bound the last key that is drawn.  Only one
    count and one draw per bucket are shuffled and broadcast.
    """
    marked = df.withColumn("_first", _drawn(df.columns, seed, F.lit(1))).withColumn(
        "_bucket", F.pmod(F.xxhash64(*df.columns, F.lit("bucket")), F.lit(buckets))
    )
    counted = marked.groupBy("_bucket").agg(F.count("*").alias("rows"), F.min("_first").alias("first"))
    gathered = counted.agg(
        F.collect_list(F.struct("_bucket", "rows")).alias("all"), F.array_sort(F.collect_list("first")).alias("firsts")
    )
    last = F.get("firsts", F.lit(n - 1)) * (1 + 1e-9)
    limits = gathered.select(F.explode("all").alias("b"), last.alias("last")).select(
        "b._bucket", (F.col("last") * F.col("b.rows")).alias("_limit")
    )
    near = F.col("_limit").isNull() | (F.col("_first") <= F.col("_limit"))
    return marked.join(F.broadcast(limits), "_bucket").where(near).select(*df.columns)


def sample_rows(df: DataFrame, n: int = 10, seed: int = 0, buckets: int = 1 << 16) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly, the same for the same seed and input.

    Every row has the same chance, copies of a row included.  Equal rows are
    counted, and the smallest of their random keys are made from the count:
    the gaps between sorted exponential draws are themselves exponential.  The
    keys hang on a row's content and ``seed``, never on partitioning or order.
    Rows that can't be drawn are ruled out first, by counts per hash bucket.
    """
    cols = df.columns
    counted = _possible_draws(df, n, seed, buckets).groupBy(*cols).agg(F.count("*").alias("_copies"))

    def gap(i: Column) -> Column:
        return _drawn(cols, seed, i) / (F.col("_copies") - i + 1)

    gaps = F.transform(F.sequence(F.lit(1), F.least(F.col("_copies"), F.lit(n)).cast("int")), gap)
    drawn = counted.withColumn("_gaps", gaps).select(*cols, "_gaps", F.posexplode("_gaps").alias("_i", "_gap"))
    key = F.aggregate(F.slice("_gaps", F.lit(1), F.col("_i") + 1), F.lit(0.0), lambda total, x: total + x)
    return drawn.withColumn("_draw", key).orderBy("_draw", *cols).limit(n).select(*cols)


REPORT_PARTS: dict[str, tuple[str, ...]] = {
    "sample": (),
    "sales_over_time": ("sales_date", "sales_amount"),
    "sales_by_region": ("region", "sales_amount"),
    "sales_by_product": ("product", "sales_amount"),
}


def sales_report(sales: DataFrame, n: int = 10, seed: int = 0) -> dict[str, DataFrame]:
    """The dashboard's tables for one sales table, each only when its columns exist.

    Returns a mapping from part name to DataFrame; a part whose columns are
    missing is left out rather than failing the report.
    """
    present = set(sales.columns)
    builders = {
        "sample": lambda: sample_rows(sales, n, seed),
        "sales_over_time": lambda: sales_over_time(sales),
        "sales_by_region": lambda: sales_by_region(sales),
        "sales_by_product": lambda: sales_by_product(sales),
    }
    return {name: build() for name, build in builders.items() if set(REPORT_PARTS[name]) <= present}


def missing_report_parts(columns: Sequence[str]) -> dict[str, list[str]]:
    """For each report part that cannot be built, the columns it lacks."""
    present = set(columns)
    return {
        name: [c for c in needed if c not in present]
        for name, needed in REPORT_PARTS.items()
        if not set(needed) <= present
    }
