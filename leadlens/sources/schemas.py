"""Declared schemas of the raw CRM exports and of the typed tables built from them.

Raw tables are read with these schemas instead of inferring types, so that a
changed export fails loudly rather than silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "subscribers": T.StructType(
        [
            T.StructField("mailchimp_id", T.LongType()),
            T.StructField("user_email", T.StringType()),
            T.StructField("member_rating", T.DoubleType()),
            T.StructField("optin_time", T.StringType()),
            T.StructField("country_code", T.StringType()),
        ]
    ),
    "tags": T.StructType(
        [
            T.StructField("mailchimp_id", T.LongType()),
            T.StructField("tag", T.StringType()),
            T.StructField("tagged_at", T.TimestampType()),
        ]
    ),
    "purchases": T.StructType(
        [
            T.StructField("user_email", T.StringType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("purchased_at", T.StringType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("product_type", T.StringType()),
            T.StructField("unit_price", T.DoubleType()),
        ]
    ),
    "web_traffic": T.StructType(
        [
            T.StructField("date", T.StringType()),
            T.StructField("pageviews", T.DoubleType()),
            T.StructField("sessions", T.DoubleType()),
            T.StructField("users", T.DoubleType()),
            T.StructField("organic_searches", T.DoubleType()),
            T.StructField("avg_session_seconds", T.DoubleType()),
            T.StructField("bounce_rate", T.DoubleType()),
        ]
    ),
    "sales_log": T.StructType(
        [
            T.StructField("sales_date", T.DateType()),
            T.StructField("sales_amount", T.LongType()),
            T.StructField("region", T.StringType()),
            T.StructField("product", T.StringType()),
        ]
    ),
    "scoring_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("member_rating", T.StringType()),
            T.StructField("country_code", T.StringType()),
        ]
    ),
    "segment_params": T.StructType(
        [
            T.StructField("segment_id", T.LongType()),
            T.StructField("segment_name", T.StringType()),
            T.StructField("email_list_size", T.DoubleType()),
            T.StructField("email_list_growth_rate", T.DoubleType()),
            T.StructField("sales_emails_per_month", T.IntegerType()),
            T.StructField("unsub_rate_per_sales_email", T.DoubleType()),
            T.StructField("customer_conversion_rate", T.DoubleType()),
            T.StructField("average_customer_value", T.DoubleType()),
            T.StructField("n_periods", T.IntegerType()),
        ]
    ),
}

# Columns each job cannot do without; any other column is optional and passed through.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "subscribers": ("mailchimp_id", "user_email", "member_rating", "optin_time", "country_code"),
    "tags": ("mailchimp_id", "tag"),
    "purchases": ("user_email", "product_id", "purchased_at"),
    "products": ("product_id",),
    "web_traffic": ("date",),
    "sales_log": ("sales_date", "sales_amount", "region", "product"),
    "scoring_requests": ("request_id", "received_at", "member_rating", "country_code"),
    "segment_params": ("segment_id",),
}

CRM_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

LEAD_SCHEMA = T.StructType(
    [
        T.StructField("mailchimp_id", T.LongType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("member_rating", T.ByteType()),
        T.StructField("optin_time", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("tag_count", T.LongType()),
        T.StructField("made_purchase", T.IntegerType()),
    ]
)

LEAD_COLUMNS: tuple[str, ...] = tuple(f.name for f in LEAD_SCHEMA.fields)
