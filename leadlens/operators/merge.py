"""Keeping the lead table current by merging later batches of raw rows.

The lead table is derived from three keyed parts that are cheap to merge:

* typed subscribers, one row per id (a later batch's row replaces an earlier one);
* tag counts per id, orphan ids included, so tags that arrive before their
  subscriber count once it appears (counts add up);
* distinct buyer emails (a union), so purchases that arrive early count too.

These parts and the lead table itself are cut into hash buckets of their key.
A merge rewrites only the buckets in which the batch changes a key; its
manifest names, for each bucket, the version whose files hold it now.  The
batch is written once before it is merged, so its raw rows are read once.

The manifest is written last.  A version without one doesn't count, and a
batch whose id is already in the manifest is skipped, so a repeated or
interrupted merge never counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.leads import assemble_leads, buyer_emails, tag_counts
from leadlens.operators.typed import type_subscribers
from leadlens.sources import storage

MANIFEST = "manifest"
BUCKET = "_bucket"
KEYS = {"subscribers": "mailchimp_id", "tag_counts": "mailchimp_id", "buyers": "user_email", "leads": "mailchimp_id"}


@dataclass
class LeadState:
    """One committed version: which version's files hold each bucket of each part."""

    root: str
    buckets: int
    schemas: dict[str, str]
    batches: set[str]
    homes: dict[str, dict[int, str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, part: str, only: set[int] | None = None) -> DataFrame:
        """The rows of a part, from all of its buckets or from those in ``only``."""
        paths = [
            bucket_path(self.root, version, part, b)
            for b, version in sorted(self.homes.get(part, {}).items())
            if only is None or b in only
        ]
        if not paths:
            return spark.createDataFrame([], self.schemas[part])
        return spark.read.schema(self.schemas[part]).parquet(*paths)


def bucket_path(root: str, version: str, part: str, bucket: int) -> str:
    return f"{root.rstrip('/')}/{version}/{part}/{BUCKET}={bucket}"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def load_state(spark: SparkSession, root: str) -> LeadState | None:
    """The newest committed version under ``root``, if there is one."""
    path = storage.latest_version(spark, root, marker=f"{MANIFEST}/_SUCCESS")
    if path is None:
        return None
    state = LeadState(root, 0, {}, set())
    for r in spark.read.parquet(f"{path}/{MANIFEST}").collect():
        if r["kind"] == "batch":
            state.batches.add(r["name"])
        elif r["kind"] == "schema":
            state.schemas[r["name"]] = r["value"]
            state.buckets = r["bucket"]
        else:
            state.homes.setdefault(r["name"], {})[r["bucket"]] = r["value"]
    return state


def _commit(spark: SparkSession, state: LeadState, version: str) -> None:
    rows = [("batch", b, None, None) for b in sorted(state.batches)]
    rows += [("schema", part, state.buckets, schema) for part, schema in state.schemas.items()]
    rows += [("home", part, b, home) for part, homes in state.homes.items() for b, home in homes.items()]
    manifest = spark.createDataFrame(rows, "kind string, name string, bucket int, value string")
    manifest.coalesce(1).write.parquet(f"{state.root.rstrip('/')}/{version}/{MANIFEST}")


def _buckets_in(rows: DataFrame, key: str, buckets: int) -> set[int]:
    return {r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect()}


def _write_buckets(state: LeadState, version: str, part: str, rows: DataFrame, touched: set[int]) -> None:
    """Write the touched buckets of a part, one task for each, and note their new home."""
    path = f"{state.root.rstrip('/')}/{version}/{part}"
    placed = rows.withColumn(BUCKET, bucket_of(KEYS[part], state.buckets))
    placed.repartition(max(1, len(touched)), BUCKET).write.partitionBy(BUCKET).parquet(path)
    written = {int(d.split("=")[1]) for d in storage.child_dirs(rows.sparkSession, path) if d.startswith(f"{BUCKET}=")}
    homes = state.homes.setdefault(part, {})
    homes.update(dict.fromkeys(written, version))


def _replace_subscribers(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.join(new, "mailchimp_id", "left_anti").unionByName(new)


def _add_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("mailchimp_id").agg(F.sum("tag_count").alias("tag_count"))


def _add_buyers(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).distinct()


COMBINE: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "subscribers": _replace_subscribers,
    "tag_counts": _add_counts,
    "buyers": _add_buyers,
}


def merge_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    subscribers: DataFrame,
    tags: DataFrame,
    purchases: DataFrame,
    buckets: int = 64,
) -> set[int]:
    """Merge one batch of raw rows into the lead state at ``root``; return the lead buckets it rewrote.

    The first batch builds the state and fixes its number of ``buckets``; choose
    it so that one bucket suits one task.  Re-merging an applied batch id
    changes nothing.  Within a batch, ids of subscribers are expected to be
    unique; of repeated ones every row is kept, as in a full build.
    """
    state = load_state(spark, root)
    if state is not None and batch_id in state.batches:
        return set()
    version = storage.new_version_name()
    batch = {
        "subscribers": type_subscribers(subscribers, flag_rejects=False),
        "tag_counts": tag_counts(tags),
        "buyers": buyer_emails(purchases),
    }
    for part, rows in batch.items():
        path = f"{root.rstrip('/')}/{version}/batch/{part}"
        rows.write.parquet(path)
        batch[part] = spark.read.schema(rows.schema).parquet(path)
    if state is None:
        schemas = {part: _ddl(rows) for part, rows in batch.items()}
        schemas["leads"] = _ddl(assemble_leads(*batch.values()))
        state = LeadState(root, buckets, schemas, set())

    # A new buyer changes the leads with that email, wherever their ids lie.
    known = state.read(spark, "buyers", _buckets_in(batch["buyers"], "user_email", state.buckets))
    first_purchase = batch["buyers"].join(known, "user_email", "left_anti")
    now_buyers = state.read(spark, "subscribers").join(first_purchase, "user_email", "left_semi")
    changed = _buckets_in(now_buyers, "mailchimp_id", state.buckets)

    for part, rows in batch.items():
        touched = _buckets_in(rows, KEYS[part], state.buckets)
        if not touched:
            continue
        if part != "buyers":
            changed |= touched
        _write_buckets(state, version, part, COMBINE[part](state.read(spark, part, touched), rows), touched)
    if changed:
        leads = assemble_leads(
            state.read(spark, "subscribers", changed),
            state.read(spark, "tag_counts", changed),
            state.read(spark, "buyers"),
        )
        _write_buckets(state, version, "leads", leads, changed)
    state.batches.add(batch_id)
    _commit(spark, state, version)
    return changed


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def current_leads(spark: SparkSession, root: str) -> DataFrame:
    state = load_state(spark, root)
    if state is None:
        raise FileNotFoundError(f"no committed lead state at {root}")
    return state.read(spark, "leads")
