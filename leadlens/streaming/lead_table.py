"""The whole lead table kept current while subscribers, tags and purchases arrive as streams.

One streaming query reads all three, so its checkpoint holds their progress
together.  A tag needs nothing but its id.  A purchase is found by address: a
stream-stream join keeps every subscriber's address and every buyer's address in
the state store and emits an id once both have arrived, in either order and at
any distance.  Each micro-batch is reduced to one change per id and written once.

The stored table is a base version and the changes since; reading folds them
together by id, and every ``fold_after`` batches they become the next base.  A
micro-batch therefore costs what it changes, not what the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.operators.typed import type_subscribers
from leadlens.sources.storage import latest_version, write_version
from leadlens.streaming.jobs import arrivals
from leadlens.streaming.sinks import BatchFolderSink, run_available

_SUBSCRIBER = ["user_email", "member_rating", "optin_time", "country_code"]


class LeadTableSink(BatchFolderSink):
    """A lead table stored as a base version and changes: subscriber rows, tags to add and purchase flags to set."""

    def __init__(self, root: str, fold_after: int = 20):
        super().__init__(root)
        self.base_root = f"{self.root}_base"
        self.fold_after = fold_after

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes, once however often it is replayed."""
        # One pass, since every pass over a micro-batch runs its stateful join again.
        changes = df.groupBy("mailchimp_id", "listed", *_SUBSCRIBER).agg(
            F.sum("tag_count").alias("tag_count"), F.max("made_purchase").alias("made_purchase")
        )
        super().write(changes, batch_id)
        if (batch_id + 1) % self.fold_after == 0:
            self.fold(df.sparkSession)

    def _folded(self, spark: SparkSession) -> DataFrame:
        """One row per subscriber row, and one per id that has tags but no subscriber yet."""
        base_path = latest_version(spark, self.base_root)
        changes = self.read(spark)
        if base_path is not None:
            base = spark.read.parquet(base_path)
            newest = base.agg(F.max("batch")).first()[0]
            changes = base.unionByName(changes.where(F.col("batch") > (-1 if newest is None else newest)))
        same_id = Window.partitionBy("mailchimp_id")
        place = F.row_number().over(same_id.orderBy(F.desc("listed")))
        return (
            changes.withColumn("tag_count", F.sum("tag_count").over(same_id))
            .withColumn("made_purchase", F.max("made_purchase").over(same_id))
            .withColumn("batch", F.max("batch").over(same_id))
            .withColumn("_place", place)
            .where("listed OR _place = 1")
            .drop("_place")
        )

    def fold(self, spark: SparkSession) -> str:
        """Write base and changes together as the next base version."""
        # Only one row of an id keeps its tags, so that the next fold counts them once.
        first = F.row_number().over(Window.partitionBy("mailchimp_id").orderBy(F.desc("listed"))) == 1
        rows = self._folded(spark).withColumn("tag_count", F.when(first, F.col("tag_count")).otherwise(0))
        return write_version(rows, self.base_root)

    def current(self, spark: SparkSession) -> DataFrame:
        """The lead table after the last micro-batch."""
        return self._folded(spark).where("listed").select(
            "mailchimp_id", *_SUBSCRIBER, "tag_count", F.col("made_purchase").cast("int").alias("made_purchase")
        )


def lead_changes(subscribers: DataFrame, tags: DataFrame, purchases: DataFrame) -> DataFrame:
    """What arriving raw rows change: a subscriber row, a tag to add or a purchase flag to set, each under its id."""
    leads = type_subscribers(subscribers, flag_rejects=False).select("mailchimp_id", *_SUBSCRIBER)
    buyers = purchases.where("user_email IS NOT NULL").select("user_email").dropDuplicates()
    bought = leads.where("user_email IS NOT NULL").select("mailchimp_id", "user_email").join(buyers, "user_email")

    def change(rows: DataFrame, listed: bool, tag_count: int, made_purchase: int) -> DataFrame:
        return rows.select(
            F.col("mailchimp_id").cast("bigint").alias("mailchimp_id"),
            *([c for c in _SUBSCRIBER] if listed else [F.lit(None).cast(leads.schema[c].dataType).alias(c) for c in _SUBSCRIBER]),
            F.lit(listed).alias("listed"),
            F.lit(tag_count).cast("bigint").alias("tag_count"),
            F.lit(made_purchase).alias("made_purchase"),
        )

    return (
        change(leads, True, 0, 0)
        .unionByName(change(tags.where("tag IS NOT NULL"), False, 1, 0))
        .unionByName(change(bought, False, 0, 1))
    )


def lead_table_stream(
    spark: SparkSession, subscribers: str, tags: str, purchases: str, sink_root: str, checkpoint: str, fold_after: int = 20
) -> LeadTableSink:
    """Take in everything that has arrived in the three folders, then stop; a restart goes on where this run ended.

    Nothing counts as late.  Ids of subscribers are unique; tags and purchases
    without a subscriber are kept until one arrives.
    """
    sink = LeadTableSink(sink_root, fold_after)
    changes = lead_changes(
        arrivals(spark, subscribers, "subscribers"), arrivals(spark, tags, "tags"), arrivals(spark, purchases, "purchases")
    )
    run_available(changes, checkpoint, sink.write)
    return sink
