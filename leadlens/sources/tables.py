"""Reading the raw CRM exports.

A *source* is a folder (local, HDFS or object store) holding one Parquet table
per export, named ``<table>.parquet``; a table may be a single file or a folder
of part files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.schemas import CRM_TABLES, RAW_SCHEMAS, REQUIRED_COLUMNS
from leadlens.sources.storage import child_names

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class MissingColumnsError(ValueError):
    """A raw table lacks columns a job needs."""


class UnknownTableError(ValueError):
    """A table name that is not a table of the source."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, required: tuple[str, ...] | list[str], table: str) -> None:
    """Fail, naming them, when ``df`` lacks any of the ``required`` columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {table!r} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check a raw table's required columns and give its known columns their declared types.

    Columns the declaration does not know are passed through unchanged.
    """
    check_columns(df, REQUIRED_COLUMNS[table], table)
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    return df.select(
        [
            F.col(c).cast(declared[c]).alias(c) if c in declared and df.schema[c].dataType != declared[c] else F.col(c)
            for c in df.columns
        ]
    )


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw CRM table with its declared column types; required columns are checked."""
    return conform(spark.read.parquet(table_path(source_dir, table)), table)


def table_names(spark: SparkSession, source_dir: str, known: tuple[str, ...] = CRM_TABLES) -> list[str]:
    """Names of the CRM tables among the files and folders directly in a source folder."""
    found = {name.removesuffix(".parquet") for name in child_names(spark, source_dir) if name.endswith(".parquet")}
    return sorted(found & set(known))


def list_tables(spark: SparkSession, source_dir: str, known: tuple[str, ...] = CRM_TABLES) -> DataFrame:
    """Names of the CRM tables present in a source folder, one row each; no content is read."""
    return spark.createDataFrame([(name,) for name in table_names(spark, source_dir, known)], "table_name string")


def validate_table_name(spark: SparkSession, source_dir: str, table: str) -> str:
    """Return ``table`` if it names an existing table of the source, else raise.

    Only plain identifiers among the source's tables are accepted, so no text
    resembling SQL or a path ever reaches a reader.
    """
    if not isinstance(table, str) or not _IDENTIFIER.match(table):
        raise UnknownTableError(f"not a table name: {table!r}")
    if table not in CRM_TABLES:
        raise UnknownTableError(f"no table {table!r} in the CRM source")
    if table not in table_names(spark, source_dir):
        raise UnknownTableError(f"table {table!r} does not exist in {source_dir}")
    return table


def read_table_as_stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Every row and column of a named table exactly as stored, after validating the name."""
    return spark.read.parquet(table_path(source_dir, validate_table_name(spark, source_dir, table)))

