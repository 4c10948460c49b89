"""Sales dashboard jobs over the sales log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import sales
from leadlens.sources import storage
from leadlens.sources.csv_files import read_sales_csv, split_parsed
from leadlens.sources.tables import read_raw


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "sales_log")


def sales_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_over_time(_sales(spark, source_dir))


def sales_raw_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_raw_series(_sales(spark, source_dir))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_product(_sales(spark, source_dir))


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_region(_sales(spark, source_dir))


def sales_sample(spark: SparkSession, source_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return sales.sample_rows(_sales(spark, source_dir), n=n, seed=seed)


def write_sales_report(spark: SparkSession, sales_df: DataFrame, report_root: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Write each dashboard table that the sales table's columns allow; return an index of the parts.

    The index has one row per part: its name, row count and the path it was
    written to.  Parts whose columns are missing are listed with a null path.
    """
    rows = []
    for name, part in sales.sales_report(sales_df, n=n, seed=seed).items():
        path = storage.write_version(part, f"{report_root}/{name}")
        rows.append((name, spark.read.parquet(path).count(), path, None))
    for name, missing in sales.missing_report_parts(sales_df.columns).items():
        rows.append((name, 0, None, "missing column(s): " + ", ".join(missing)))
    return spark.createDataFrame(rows, "part string, row_count bigint, path string, note string")


def sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_sales_report(spark, _sales(spark, source_dir), storage.work_dir(spark, source_dir, "sales_report"))


def ingest_sales_csv(spark: SparkSession, csv_path: str, table_root: str, quarantine_root: str) -> DataFrame:
    """Ingest sales CSV files into a table; lines that do not parse go to a quarantine table.

    The parse is written once, then split, so the files are read a single time.
    """
    staged = spark.read.parquet(storage.write_version(read_sales_csv(spark, csv_path), f"{table_root}/_parsed"))
    rows, rejects = split_parsed(staged)
    storage.write_version(rejects, quarantine_root)
    return spark.read.parquet(storage.write_version(rows, table_root))


SALES_OVER_TIME_SQL = """
SELECT sales_date, CAST(COALESCE(SUM(sales_amount), 0) AS BIGINT) AS sales_amount
FROM sales_log GROUP BY sales_date ORDER BY sales_date
"""

SALES_RAW_SERIES_SQL = "SELECT sales_date, sales_amount FROM sales_log"

SALES_BY_PRODUCT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales_amount DESC, product ASC NULLS LAST) AS INTEGER) AS position,
       product, total_sales_amount
FROM (SELECT product, CAST(COALESCE(SUM(sales_amount), 0) AS BIGINT) AS total_sales_amount
      FROM sales_log GROUP BY product)
ORDER BY position
"""

SALES_BY_REGION_SQL = """
SELECT region, total_sales_amount,
       100.0 * total_sales_amount / NULLIF(SUM(total_sales_amount) OVER (), 0) AS share
FROM (SELECT region, CAST(COALESCE(SUM(sales_amount), 0) AS BIGINT) AS total_sales_amount
      FROM sales_log GROUP BY region)
"""
