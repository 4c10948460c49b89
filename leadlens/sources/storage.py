"""Versioned table folders and file-system checks.

A *versioned table* is a folder whose children ``v=<stamp>`` are complete,
immutable versions.  A writer puts each new version in a fresh child; Spark's
output committer writes ``_SUCCESS`` only after every file is in place, and a
reader takes the newest child with that marker.  Readers therefore see either
the previous version or the new one, never a mix, and a failed write leaves the
previous version current.  Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def new_version_name() -> str:
    """A fresh version name that sorts after every earlier one."""
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return the version's path."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the newest complete version under ``root`` (one holding ``marker``), if any."""
    for name in sorted((d for d in child_dirs(spark, root) if d.startswith("v=")), reverse=True):
        path = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/{marker}"):
            return path
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table at {root}")
    return spark.read.parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's ``spark.checkpoint.dir``, else its warehouse.

    Jobs write tables, models and stream checkpoints below it so that every
    executor and any later job can read them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder under the work root that belongs to one source folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    base = source_dir.rstrip("/").rsplit("/", 1)[-1]
    return "/".join([work_root(spark), "leadlens", f"{base}-{tag}", *parts])
