"""Cutting lineage: intermediate tables are written once to shared storage and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadlens.sources.storage import work_root
from leadlens.sources.tables import table_path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared work folder, used by one run only."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Later jobs read the files, so a lost executor costs only its running
    tasks, and work above the cut is never repeated.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name)).select(*columns)
