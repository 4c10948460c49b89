"""Jobs over the lead table: build it, and the conversion KPIs computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import kpis, leads, typed
from leadlens.sources import storage
from leadlens.sources.tables import read_raw


def raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_raw(spark, source_dir, table)


def lead_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return raw(spark, source_dir, "subscribers"), raw(spark, source_dir, "tags"), raw(spark, source_dir, "purchases")


def leads_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lead table of a source, as a lazy plan (nothing is written)."""
    return leads.build_leads(*lead_inputs(spark, source_dir))


def lead_table_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lead table, write rejects and the table as new versions, and return the table.

    Subscribers whose rating or opt-in time cannot be typed go to a rejects
    table with their raw values.  The lead table replaces its previous version
    atomically: readers see the old or the new version, never a mix.
    """
    subscribers, tags, purchases = lead_inputs(spark, source_dir)
    storage.write_version(typed.subscriber_rejects(subscribers), storage.work_dir(spark, source_dir, "lead_rejects"))
    path = storage.write_version(
        leads.build_leads(subscribers, tags, purchases), storage.work_dir(spark, source_dir, "lead_table")
    )
    return spark.read.parquet(path)


def lead_table_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers whose rating or opt-in time cannot be typed, with their raw values."""
    return typed.subscriber_rejects(raw(spark, source_dir, "subscribers"))


def country_conversion_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which countries the buyers come from; the report is also written as a table."""
    report = kpis.conversion_pareto(leads_of(spark, source_dir), by="country_code")
    path = storage.write_version(report.coalesce(1), storage.work_dir(spark, source_dir, "country_pareto"))
    return spark.read.parquet(path).orderBy("position")


def purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.purchase_rate(leads_of(spark, source_dir))


def tag_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.tag_frequency(raw(spark, source_dir, "tags"))


def engagement_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.engagement_by_outcome(leads_of(spark, source_dir))


def approx_engagement_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.engagement_by_outcome(leads_of(spark, source_dir), approximate=True)


def conversion_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.conversion_by(leads_of(spark, source_dir), "member_rating")


def conversion_by_optin_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.conversion_by(leads_of(spark, source_dir), F.trunc("optin_time", "month").alias("optin_month"))


def conversion_by_tag_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.conversion_by(leads_of(spark, source_dir), "tag_count")


def conversion_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.conversion_by_tag(leads_of(spark, source_dir), raw(spark, source_dir, "tags"))


def tag_conversion_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which tags go with purchase: buyer rate with the tag against without it."""
    return kpis.tag_conversion_lift(leads_of(spark, source_dir), raw(spark, source_dir, "tags"))


def approx_buyer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyer emails and list emails (exact when small)."""
    buyers = kpis.distinct_counts(raw(spark, source_dir, "purchases"), ["user_email"], approximate=True)
    listed = kpis.distinct_counts(raw(spark, source_dir, "subscribers"), ["user_email"], approximate=True)
    return spark.createDataFrame(
        [(buyers["user_email"], listed["user_email"])], "buyer_emails bigint, list_emails bigint"
    )


def typed_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed subscribers with a rejection flag; rejected rows also go to a quarantine table."""
    subscribers = raw(spark, source_dir, "subscribers")
    storage.write_version(typed.subscriber_rejects(subscribers), storage.work_dir(spark, source_dir, "subscriber_quarantine"))
    return typed.type_subscribers(subscribers)


def typed_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.type_tags(raw(spark, source_dir, "tags"))


def typed_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed purchases with a rejection flag; rows with unparseable dates go to a quarantine table."""
    purchases = raw(spark, source_dir, "purchases")
    out = typed.type_purchases(purchases)
    storage.write_version(typed.purchase_rejects(purchases), storage.work_dir(spark, source_dir, "purchase_quarantine"))
    return out


def typed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.type_products(raw(spark, source_dir, "products"))


def typed_web_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed.type_web_traffic(raw(spark, source_dir, "web_traffic"))


def tag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.tag_counts(raw(spark, source_dir, "tags"))


def buyer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.buyer_emails(raw(spark, source_dir, "purchases"))


def subscriber_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.subscriber_purchases(raw(spark, source_dir, "subscribers"), raw(spark, source_dir, "purchases"))


# Expected-result SQL (DuckDB dialect) over the raw tables registered under their own
# names; each states what the job of the same name returns.

LEADS_SQL = """
WITH subs AS (
  SELECT mailchimp_id, user_email,
         CASE WHEN member_rating IN (1, 2, 3, 4, 5) THEN CAST(member_rating AS TINYINT) END AS member_rating,
         CASE WHEN regexp_full_match(optin_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(optin_time, 1, 10), '%Y-%m-%d') AS DATE) END AS optin_time,
         country_code
  FROM subscribers),
tag_counts AS (SELECT mailchimp_id, COUNT(tag) AS tag_count FROM tags GROUP BY mailchimp_id),
buyers AS (SELECT DISTINCT user_email FROM purchases WHERE user_email IS NOT NULL),
leads AS (
  SELECT s.mailchimp_id, s.user_email, s.member_rating, s.optin_time, s.country_code,
         COALESCE(t.tag_count, 0) AS tag_count,
         CASE WHEN b.user_email IS NULL THEN 0 ELSE 1 END AS made_purchase
  FROM subs s
  LEFT JOIN tag_counts t ON s.mailchimp_id = t.mailchimp_id
  LEFT JOIN buyers b ON s.user_email = b.user_email)
"""

LEAD_TABLE_SQL = LEADS_SQL + "SELECT * FROM leads"

COUNTRY_CONVERSION_PARETO_SQL = LEADS_SQL + """,
per_country AS (
  SELECT country_code, CAST(SUM(made_purchase) AS BIGINT) AS total_purchases,
         COUNT(*) AS total_subscribers,
         100.0 * SUM(made_purchase) / COUNT(*) AS country_purchase_rate
  FROM leads GROUP BY country_code),
ranked AS (
  SELECT *, SUM(total_purchases) OVER () AS all_buyers,
         SUM(total_purchases) OVER (ORDER BY total_purchases DESC, country_code ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_buyers,
         ROW_NUMBER() OVER (ORDER BY total_purchases DESC, country_code ASC NULLS LAST) AS position
  FROM per_country)
SELECT CAST(position AS INTEGER) AS position, country_code, total_purchases, total_subscribers,
       country_purchase_rate,
       100.0 * total_purchases / NULLIF(all_buyers, 0) AS total_purchase_rate,
       100.0 * running_buyers / NULLIF(all_buyers, 0) AS cumulative_purchase_rate
FROM ranked ORDER BY position
"""

PURCHASE_RATE_SQL = LEADS_SQL + """
SELECT CAST(COALESCE(SUM(made_purchase), 0) AS BIGINT) AS total_purchases, COUNT(*) AS total_subscribers,
       100.0 * SUM(made_purchase) / NULLIF(COUNT(*), 0) AS purchase_rate
FROM leads
"""

TAG_FREQUENCY_SQL = "SELECT tag, COUNT(tag) AS n FROM tags GROUP BY tag"

ENGAGEMENT_BY_OUTCOME_SQL = LEADS_SQL + """
SELECT made_purchase, AVG(tag_count) AS mean_tag_count,
       CAST(MEDIAN(tag_count) AS DOUBLE) AS median_tag_count, COUNT(*) AS count
FROM leads GROUP BY made_purchase
"""

CONVERSION_BY_RATING_SQL = LEADS_SQL + """
SELECT member_rating, CAST(SUM(made_purchase) AS BIGINT) AS total_purchases, COUNT(*) AS total_subscribers,
       100.0 * SUM(made_purchase) / COUNT(*) AS purchase_rate
FROM leads GROUP BY member_rating
"""

CONVERSION_BY_OPTIN_MONTH_SQL = LEADS_SQL + """
SELECT CAST(date_trunc('month', optin_time) AS DATE) AS optin_month,
       CAST(SUM(made_purchase) AS BIGINT) AS total_purchases, COUNT(*) AS total_subscribers,
       100.0 * SUM(made_purchase) / COUNT(*) AS purchase_rate
FROM leads GROUP BY 1
"""

CONVERSION_BY_TAG_COUNT_SQL = LEADS_SQL + """
SELECT tag_count, CAST(SUM(made_purchase) AS BIGINT) AS total_purchases, COUNT(*) AS total_subscribers,
       100.0 * SUM(made_purchase) / COUNT(*) AS purchase_rate
FROM leads GROUP BY tag_count
"""

CONVERSION_BY_TAG_SQL = LEADS_SQL + """,
pairs AS (SELECT DISTINCT mailchimp_id, tag FROM tags WHERE tag IS NOT NULL)
SELECT p.tag, COUNT(*) AS tagged_subscribers, CAST(SUM(l.made_purchase) AS BIGINT) AS buyers,
       100.0 * SUM(l.made_purchase) / COUNT(*) AS purchase_rate
FROM pairs p JOIN leads l ON p.mailchimp_id = l.mailchimp_id
GROUP BY p.tag
"""

TYPED_SUBSCRIBERS_SQL = """
SELECT mailchimp_id, user_email, member_rating, optin_time, country_code,
       (raw_rating IS NOT NULL AND member_rating IS NULL) OR (raw_optin IS NOT NULL AND optin_time IS NULL) AS rejected
FROM (
  SELECT mailchimp_id, user_email, member_rating AS raw_rating, optin_time AS raw_optin, country_code,
         CASE WHEN member_rating IN (1, 2, 3, 4, 5) THEN CAST(member_rating AS TINYINT) END AS member_rating,
         CASE WHEN regexp_full_match(optin_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(optin_time, 1, 10), '%Y-%m-%d') AS DATE) END AS optin_time
  FROM subscribers)
"""

TYPED_TAGS_SQL = "SELECT mailchimp_id, tag, tagged_at FROM tags"

TYPED_PURCHASES_SQL = """
SELECT user_email, product_id, purchased_at, raw_date IS NOT NULL AND purchased_at IS NULL AS rejected
FROM (
  SELECT user_email, product_id, purchased_at AS raw_date,
         CASE WHEN regexp_full_match(purchased_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(purchased_at, 1, 10), '%Y-%m-%d') AS DATE) END AS purchased_at
  FROM purchases)
"""

TYPED_PRODUCTS_SQL = "SELECT product_id, product_name, product_type, unit_price FROM products"

TYPED_WEB_TRAFFIC_SQL = """
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       TRY_CAST(TRUNC(pageviews) AS BIGINT) AS pageviews, TRY_CAST(TRUNC(sessions) AS BIGINT) AS sessions,
       TRY_CAST(TRUNC(users) AS BIGINT) AS users, TRY_CAST(TRUNC(organic_searches) AS BIGINT) AS organic_searches,
       TRY_CAST(TRUNC(avg_session_seconds) AS BIGINT) AS avg_session_seconds,
       TRY_CAST(TRUNC(bounce_rate) AS BIGINT) AS bounce_rate
FROM web_traffic
"""

TAG_COUNTS_SQL = "SELECT mailchimp_id, COUNT(tag) AS tag_count FROM tags GROUP BY mailchimp_id"

BUYER_EMAILS_SQL = "SELECT DISTINCT user_email FROM purchases WHERE user_email IS NOT NULL"

SUBSCRIBER_PURCHASES_SQL = """
SELECT s.mailchimp_id, s.user_email,
       CASE WHEN s.member_rating IN (1, 2, 3, 4, 5) THEN CAST(s.member_rating AS TINYINT) END AS member_rating,
       s.country_code, p.product_id,
       CASE WHEN regexp_full_match(p.purchased_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(substr(p.purchased_at, 1, 10), '%Y-%m-%d') AS DATE) END AS purchased_at
FROM subscribers s JOIN purchases p ON s.user_email = p.user_email
"""

LEAD_TABLE_REJECTS_SQL = """
SELECT mailchimp_id, user_email, member_rating, optin_time, country_code
FROM subscribers
WHERE (member_rating IS NOT NULL AND NOT (member_rating IN (1, 2, 3, 4, 5)))
   OR (optin_time IS NOT NULL AND NOT (
         regexp_full_match(optin_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         AND try_strptime(substr(optin_time, 1, 10), '%Y-%m-%d') IS NOT NULL))
"""

TAG_CONVERSION_LIFT_SQL = LEADS_SQL + """,
pairs AS (SELECT DISTINCT mailchimp_id, tag FROM tags WHERE tag IS NOT NULL),
per_tag AS (
  SELECT p.tag, COUNT(*) AS tagged, SUM(l.made_purchase) AS buyers
  FROM pairs p JOIN leads l ON p.mailchimp_id = l.mailchimp_id GROUP BY p.tag),
totals AS (SELECT COUNT(*) AS n, SUM(made_purchase) AS b FROM leads)
SELECT tag, tagged AS tagged_subscribers, CAST(buyers AS BIGINT) AS buyers,
       100.0 * buyers / tagged AS tagged_purchase_rate,
       CAST(n - tagged AS BIGINT) AS untagged_subscribers, CAST(b - buyers AS BIGINT) AS untagged_buyers,
       100.0 * (b - buyers) / NULLIF(n - tagged, 0) AS untagged_purchase_rate,
       (100.0 * buyers / tagged) / NULLIF(100.0 * (b - buyers) / NULLIF(n - tagged, 0), 0) AS lift
FROM per_tag CROSS JOIN totals
"""
