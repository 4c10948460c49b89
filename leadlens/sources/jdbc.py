"""Parallel reads of a relational table over JDBC, split into ranges of a numeric id.

Spark issues one query per partition, each with a ``WHERE`` on the id column.
The first range is open below (and takes null ids), the last is open above,
so every row is read exactly once whatever the bounds; the bounds only decide
how evenly the ranges split the rows.  Bounds come from one ``MIN``/``MAX``
query pushed to the database.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _checked(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table or column name: {name!r}")
    return name


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple[int, int] | None:
    """Smallest and largest id of a table, or None when it has no ids."""
    query = f"SELECT MIN({_checked(column)}) AS lo, MAX({_checked(column)}) AS hi FROM {_checked(table)}"
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .options(**(properties or {}))
        .load()
        .collect()[0]
    )
    if row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_in_id_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "mailchimp_id",
    partitions: int = 16,
    properties: dict | None = None,
) -> DataFrame:
    """Read every row of ``table`` with the stored column types, in ``partitions`` parallel id ranges."""
    bounds = id_bounds(spark, url, table, column, properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", _checked(table)).options(**(properties or {}))
    if bounds is None:
        return reader.load()
    lo, hi = bounds
    return (
        reader.option("partitionColumn", _checked(column))
        .option("lowerBound", lo)
        .option("upperBound", hi + 1)
        .option("numPartitions", max(1, min(partitions, hi - lo + 1)))
        .load()
    )
