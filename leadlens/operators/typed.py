"""Typing of raw exports: each column cast to its type, failures flagged rather than raised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.parsing import parse_calendar_date, parse_star_rating, whole_number
from leadlens.sources.tables import conform


def type_subscribers(raw: DataFrame, flag_rejects: bool = True) -> DataFrame:
    """Typed subscribers: id bigint, rating tinyint (whole 1-5), opt-in date; other columns unchanged.

    With ``flag_rejects``, ``rejected`` is true when a present rating or opt-in
    time could not be typed; a null input is not a rejection.
    """
    raw = conform(raw, "subscribers")
    rating = parse_star_rating("member_rating")
    optin = parse_calendar_date("optin_time")
    columns = {
        "mailchimp_id": F.col("mailchimp_id").cast("bigint"),
        "member_rating": rating,
        "optin_time": optin,
    }
    if flag_rejects:
        # withColumns evaluates every expression against the raw input.
        columns["rejected"] = (F.col("member_rating").isNotNull() & rating.isNull()) | (
            F.col("optin_time").isNotNull() & optin.isNull()
        )
    return raw.withColumns(columns)


def subscriber_rejects(raw: DataFrame) -> DataFrame:
    """Subscribers whose rating or opt-in time cannot be typed, with their raw values."""
    raw = conform(raw, "subscribers")
    bad = (F.col("member_rating").isNotNull() & parse_star_rating("member_rating").isNull()) | (
        F.col("optin_time").isNotNull() & parse_calendar_date("optin_time").isNull()
    )
    return raw.where(bad)


def type_tags(raw: DataFrame) -> DataFrame:
    """Typed tag events: every row kept, including repeats, nulls and orphan ids."""
    raw = conform(raw, "tags")
    out = raw.withColumn("mailchimp_id", F.col("mailchimp_id").cast("bigint"))
    if "tagged_at" in out.columns and out.schema["tagged_at"].dataType != T.TimestampType():
        out = out.withColumn("tagged_at", F.col("tagged_at").cast("timestamp"))
    return out


def type_purchases(raw: DataFrame) -> DataFrame:
    """Typed purchases: product id bigint, purchase date; ``rejected`` marks a date that did not parse."""
    raw = conform(raw, "purchases")
    date = parse_calendar_date("purchased_at")
    return raw.select(
        "user_email",
        F.col("product_id").cast("bigint").alias("product_id"),
        date.alias("purchased_at"),
        (F.col("purchased_at").isNotNull() & date.isNull()).alias("rejected"),
        *[c for c in raw.columns if c not in ("user_email", "product_id", "purchased_at")],
    )


def purchase_rejects(raw: DataFrame) -> DataFrame:
    """Purchases whose date text is present but does not parse, with their raw values."""
    raw = conform(raw, "purchases")
    return raw.where(F.col("purchased_at").isNotNull() & parse_calendar_date("purchased_at").isNull())


def type_products(raw: DataFrame) -> DataFrame:
    """Product catalogue with ``product_id`` as a 64-bit integer; other columns unchanged."""
    raw = conform(raw, "products")
    return raw.withColumn("product_id", F.col("product_id").cast("bigint"))


def type_web_traffic(raw: DataFrame) -> DataFrame:
    """Daily analytics with a typed date and every floating-point metric truncated to a bigint.

    The float columns are found from the schema, so new metrics are converted too;
    column names and order are kept.
    """
    raw = conform(raw, "web_traffic")
    floats = {f.name for f in raw.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    return raw.select(
        [
            parse_calendar_date_strict(c).alias(c)
            if c == "date"
            else (whole_number(c).alias(c) if c in floats else F.col(c))
            for c in raw.columns
        ]
    )


def parse_calendar_date_strict(column: str):
    """A ``YYYY-MM-DD`` text to a date; anything else, time of day included, gives null."""
    c = F.col(column)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd")).cast("date")
