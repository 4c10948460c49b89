"""Jobs over the source itself: listing and raw reads, and request validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.requests import validate_requests
from leadlens.sources import storage
from leadlens.sources.tables import list_tables, read_raw, read_table_as_stored


def table_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return list_tables(spark, source_dir)


def raw_table_read(spark: SparkSession, source_dir: str, table: str = "products") -> DataFrame:
    """Every row and column of one named table as stored; names that are not tables of the source fail."""
    return read_table_as_stored(spark, source_dir, table)


def scoring_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed requests, one per id; invalid ones are also written, with their raw text, to a quarantine table."""
    checked = validate_requests(read_raw(spark, source_dir, "scoring_requests"))
    storage.write_version(
        checked.where(F.col("status") == "invalid_rating"), storage.work_dir(spark, source_dir, "request_quarantine")
    )
    return checked.select("request_id", "received_at", "member_rating", "country_code", "status")


RAW_TABLE_READ_SQL = "SELECT * FROM products"

SCORING_REQUEST_VALIDATION_SQL = """
SELECT DISTINCT request_id, received_at,
       CASE WHEN regexp_full_match(trim(member_rating), '[1-5](\\.0)?')
            THEN CAST(substr(trim(member_rating), 1, 1) AS INTEGER) END AS member_rating,
       country_code,
       CASE WHEN member_rating IS NOT NULL AND trim(member_rating) <> ''
             AND NOT regexp_full_match(trim(member_rating), '[1-5](\\.0)?')
            THEN 'invalid_rating' ELSE 'ok' END AS status
FROM scoring_requests
"""
