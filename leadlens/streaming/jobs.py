"""Incremental jobs over files arriving in a folder.

Each job reads new Parquet files of one raw table as a stream, keeps its
result current in an idempotent sink, and records progress in a checkpoint.
Runs use ``availableNow``: everything that has arrived is processed in one or
more micro-batches and the query stops, so a scheduler can start the job
again whenever new files land; a restart resumes from the checkpoint.

State: running counts and totals live in Spark's state store (partitioned by
key across executors; use the RocksDB provider for large key counts).
De-duplication of request ids keeps every id seen unless a ``lateness`` bound
is given, which trades exactness for requests later than the bound against
bounded state.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.parsing import parse_star_rating
from leadlens.operators import propensity
from leadlens.operators.requests import parse_requests
from leadlens.sources.schemas import RAW_SCHEMAS
from leadlens.sources import storage
from leadlens.sources.storage import path_exists
from leadlens.streaming.sinks import BatchFolderSink, KeyedUpsertSink, run_available


def arrivals(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A stream of one raw table's rows from Parquet files arriving under ``path``."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def tag_count_stream(spark: SparkSession, source: str, sink_root: str, checkpoint: str) -> KeyedUpsertSink:
    """Keep per-id tag counts current: rows with a non-null tag, repeats counted, nothing dropped as late."""
    counts = arrivals(spark, source, "tags").groupBy("mailchimp_id").agg(F.count("tag").alias("tag_count"))
    sink = KeyedUpsertSink(sink_root, ["mailchimp_id"])
    run_available(counts, checkpoint, sink.write, output_mode="update")
    return sink


def sales_daily_totals_stream(spark: SparkSession, source: str, sink_root: str, checkpoint: str) -> KeyedUpsertSink:
    """Keep per-day sales totals current; late rows update their own day."""
    totals = arrivals(spark, source, "sales_log").groupBy("sales_date").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales_amount")
    )
    sink = KeyedUpsertSink(sink_root, ["sales_date"])
    run_available(totals, checkpoint, sink.write, output_mode="update")
    return sink


def buyer_flag_stream(
    spark: SparkSession, source: str, subscribers: DataFrame, sink_root: str, checkpoint: str
) -> BatchFolderSink:
    """Record subscribers whose exact, non-null email appears in newly arrived purchases.

    A stream-static join of each micro-batch's emails with the subscriber
    list; the sink collects flagged ids, which only ever turn flags on.
    """
    emails = arrivals(spark, source, "purchases").where(F.col("user_email").isNotNull()).select("user_email")
    listed = subscribers.where(F.col("user_email").isNotNull()).select(
        F.col("mailchimp_id").cast("bigint").alias("mailchimp_id"), "user_email"
    )
    sink = BatchFolderSink(sink_root)

    def flag(batch: DataFrame, batch_id: int) -> None:
        # A frequent buyer's repeats go before the join, where each would meet every record with that address.
        sink.write(listed.join(batch.distinct(), "user_email", "left_semi").select("mailchimp_id"), batch_id)

    run_available(emails, checkpoint, flag)
    return sink


def current_buyer_flags(spark: SparkSession, subscribers: DataFrame, sink: BatchFolderSink) -> DataFrame:
    """Every subscriber with ``made_purchase`` 1 once any flag for it has arrived, else 0."""
    if path_exists(spark, sink.root):
        flagged = sink.read(spark).select("mailchimp_id").distinct().withColumn("_f", F.lit(1))
    else:
        flagged = spark.createDataFrame([], "mailchimp_id bigint, _f int")
    ids = subscribers.select(F.col("mailchimp_id").cast("bigint").alias("mailchimp_id"))
    return ids.join(flagged, "mailchimp_id", "left").select(
        "mailchimp_id", F.coalesce(F.col("_f"), F.lit(0)).cast("int").alias("made_purchase")
    )


def upsert_buyer_flags(spark: SparkSession, leads_root: str, flags: DataFrame) -> str:
    """Write a new lead-table version whose purchase flags include the streamed ones.

    A flag only ever turns on: the new flag is the larger of the table's and
    the stream's.  Returns the new version's path.
    """
    leads = storage.read_latest(spark, leads_root)
    columns = leads.columns
    updated = (
        leads.join(flags.select("mailchimp_id", F.col("made_purchase").alias("_streamed")), "mailchimp_id", "left")
        .withColumn("made_purchase", F.greatest("made_purchase", F.coalesce("_streamed", F.lit(0))).cast("int"))
        .select(*columns)
    )
    return storage.write_version(updated, leads_root)


def _deduplicated_requests(spark: SparkSession, source: str, lateness: str | None) -> DataFrame:
    parsed = parse_requests(arrivals(spark, source, "scoring_requests"))
    if lateness is None:
        return parsed.dropDuplicates(["request_id"])
    return parsed.withWatermark("received_at", lateness).dropDuplicates(["request_id", "received_at"])


def request_payload() -> F.Column:
    """The JSON answer: exactly the keys member_rating, country_code, prediction_label, prediction_score."""
    return F.to_json(
        F.struct("member_rating", "country_code", "prediction_label", "prediction_score"),
        {"ignoreNullFields": "false"},
    )


def request_scoring_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    answers_root: str,
    quarantine_root: str,
    checkpoint: str,
    lateness: str | None = None,
) -> BatchFolderSink:
    """Answer each distinct valid request once with the saved model; quarantine invalid ones.

    The model is loaded once per run.  Redelivered copies are dropped by
    streaming de-duplication; batch folders make replays idempotent.
    """
    model = PipelineModel.load(model_path)
    requests = _deduplicated_requests(spark, source, lateness)
    answers = BatchFolderSink(answers_root)
    quarantine = BatchFolderSink(quarantine_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        quarantine.write(
            batch.where(F.col("status") == "invalid_rating").select(
                "request_id", "received_at", F.col("raw_rating").alias("member_rating"), "country_code"
            ),
            batch_id,
        )
        valid = batch.where(F.col("status") == "ok")
        scored = propensity.score(model, valid, keep=["request_id", "member_rating", "country_code"])
        answer = scored.select(
            "request_id",
            "member_rating",
            "country_code",
            "prediction_label",
            F.greatest("prediction_score_1", "prediction_score_0").alias("prediction_score"),
        ).withColumn("payload", request_payload())
        answers.write(answer, batch_id)
        batch.unpersist()

    run_available(requests, checkpoint, handle)
    return answers


def request_volume_stream(
    spark: SparkSession, source: str, sink_root: str, checkpoint: str, lateness: str | None = None
) -> KeyedUpsertSink:
    """Keep hourly counts of distinct requests and of invalid ones current, late arrivals included."""
    requests = _deduplicated_requests(spark, source, lateness)
    hourly = requests.groupBy(F.window("received_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("status") == "invalid_rating", 1).otherwise(0)).cast("bigint").alias("invalid_ratings"),
    ).select(F.col("window.start").alias("window_start"), "requests", "invalid_ratings")
    sink = KeyedUpsertSink(sink_root, ["window_start"])
    run_available(hourly, checkpoint, sink.write, output_mode="update")
    return sink


def subscriber_scoring_stream(
    spark: SparkSession, source: str, model_path: str, sink_root: str, checkpoint: str
) -> BatchFolderSink:
    """Score each arriving subscriber once with the saved model (loaded once per run)."""
    model = PipelineModel.load(model_path)
    subs = arrivals(spark, source, "subscribers").withColumn("member_rating", parse_star_rating("member_rating"))
    scored = propensity.score(model, subs, keep=["mailchimp_id", "member_rating", "country_code"]).select(
        "mailchimp_id", "member_rating", "country_code", "prediction_score_1", "prediction_label"
    )
    sink = BatchFolderSink(sink_root)
    run_available(scored, checkpoint, sink.write)
    return sink
