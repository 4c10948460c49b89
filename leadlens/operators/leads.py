"""The labelled lead table and its parts.

A lead is a subscriber row with two derived columns:

* ``tag_count``: how many tag events with a non-null tag carry the subscriber's
  id (repeats count; orphan tags are ignored; 0 when none);
* ``made_purchase``: 1 when the subscriber's non-null email equals some
  purchase's email exactly (no trimming or case folding), else 0.

Plan shape: tags are aggregated per id *before* the join, so the largest
table is reduced map-side and a hot id (an account with very many tags) costs
one row per map task; buyer emails are de-duplicated map-side too.  Both joins
are equi-joins that Spark plans as broadcast or sort-merge joins depending on
the measured size of the aggregated side (adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.typed import type_purchases, type_subscribers
from leadlens.sources.tables import check_columns, conform


def tag_counts(tags: DataFrame, key: str = "mailchimp_id", tag: str = "tag") -> DataFrame:
    """One row per id in ``tags`` with the number of its rows whose tag is non-null."""
    conform(tags, "tags")
    return tags.groupBy(F.col(key).cast("bigint").alias(key)).agg(F.count(tag).alias("tag_count"))


def buyer_emails(purchases: DataFrame, email: str = "user_email") -> DataFrame:
    """The distinct non-null purchase emails, compared exactly."""
    return purchases.where(F.col(email).isNotNull()).select(email).distinct()


def flag_buyers(
    people: DataFrame,
    purchases: DataFrame,
    email: str = "user_email",
    flag: str = "made_purchase",
    spread_key: str = "mailchimp_id",
) -> DataFrame:
    """Add ``flag`` = 1 when a row's email occurs among the purchase emails, else 0.

    A mark (existence) join: it neither drops nor repeats ``people`` rows.  Rows
    with a null email can never match; their join key is spread over the
    cluster by ``spread_key`` instead of piling every null into one partition.
    """
    # The buyer side's spread key is 0 for every row, written so the optimizer
    # cannot fold it into a constant and drop it from the join keys.
    check_columns(purchases, [email], "purchases")
    buyers = buyer_emails(purchases, email).select(
        F.col(email).alias("_buyer_email"),
        (F.length(email).cast("bigint") * F.lit(0).cast("bigint")).alias("_buyer_spread"),
        F.lit(1).alias("_bought"),
    )
    spread = F.when(F.col(email).isNull(), F.xxhash64(spread_key)).otherwise(F.lit(0).cast("bigint"))
    marked = people.withColumn("_spread", spread).join(
        buyers,
        (F.col(email) == F.col("_buyer_email")) & (F.col("_spread") == F.col("_buyer_spread")),
        "left",
    )
    return marked.withColumn(flag, F.coalesce(F.col("_bought"), F.lit(0)).cast("int")).drop(
        "_spread", "_buyer_email", "_buyer_spread", "_bought"
    )


def build_leads(subscribers: DataFrame, tags: DataFrame, purchases: DataFrame) -> DataFrame:
    """The lead table: one row per subscriber row, typed, with ``tag_count`` and ``made_purchase``.

    Ids, emails and countries are kept exactly as stored.  The row count equals
    that of ``subscribers``.
    """
    return assemble_leads(type_subscribers(subscribers, flag_rejects=False), tag_counts(tags), purchases)


def assemble_leads(typed_subscribers: DataFrame, counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Leads from typed subscribers, per-id tag counts and any table with purchase emails."""
    with_tags = typed_subscribers.join(counts, "mailchimp_id", "left").withColumn(
        "tag_count", F.coalesce(F.col("tag_count"), F.lit(0).cast("bigint"))
    )
    leads = flag_buyers(with_tags, purchases)
    return leads.select(*typed_subscribers.columns, "tag_count", "made_purchase")


def subscriber_purchases(subscribers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each subscriber paired with each of their purchases by exact, non-null email.

    Repeated purchase rows give repeated pairs; subscribers sharing an email
    each get all its pairs.  A heavy buyer's rows are split across tasks by
    adaptive skew-join handling.
    """
    subs = type_subscribers(subscribers, flag_rejects=False).where(F.col("user_email").isNotNull())
    buys = type_purchases(purchases).where(F.col("user_email").isNotNull())
    return subs.select("mailchimp_id", "user_email", "member_rating", "country_code").join(
        buys.select("user_email", "product_id", "purchased_at"), "user_email", "inner"
    ).select("mailchimp_id", "user_email", "member_rating", "country_code", "product_id", "purchased_at")
