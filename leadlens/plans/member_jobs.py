"""Jobs on members over time: list growth, address repairs, credit for sales, and measured segment costs."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import members
from leadlens.plans.lead_jobs import LEADS_SQL, leads_of, raw
from leadlens.sources.tables import table_path

#: The last day of the year over which segment rates are measured.
MEASURED_UNTIL = datetime.date(2024, 6, 30)


def _unsubscribes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "unsubscribes"))


def list_growth_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly health of the mailing list."""
    return members.list_growth(raw(spark, source_dir, "subscribers"), _unsubscribes(spark, source_dir))


def purchase_email_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers the lead table misses because their shop address is written differently."""
    return members.email_repairs(raw(spark, source_dir, "subscribers"), raw(spark, source_dir, "purchases"))


def purchase_event_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which events lead to sales: each purchase credited to its buyer's last event before it."""
    return members.last_event_credit(*[raw(spark, source_dir, t) for t in ("subscribers", "tags", "purchases", "products")])


def segment_costs_from_leads(
    spark: SparkSession,
    source_dir: str,
    by: Sequence[str] = ("country_code", "member_rating"),
    until: datetime.date = MEASURED_UNTIL,
) -> DataFrame:
    """Unsubscribe costs per group of leads, from the group's own rates over the year up to ``until``."""
    campaigns = spark.read.parquet(table_path(source_dir, "email_campaigns"))
    return members.measured_segment_costs(leads_of(spark, source_dir), campaigns, _unsubscribes(spark, source_dir), by, until)


LIST_GROWTH_SQL = LEADS_SQL + """,
gone AS (SELECT mailchimp_id, MIN(unsubscribed_on) AS left_on FROM unsubscribes GROUP BY mailchimp_id),
stays AS (
  SELECT optin_time AS joined_on, left_on FROM subs LEFT JOIN gone USING (mailchimp_id)
  WHERE optin_time IS NOT NULL AND (left_on IS NULL OR left_on >= optin_time)),
months AS (
  SELECT date_trunc('month', joined_on) AS month FROM stays
  UNION SELECT date_trunc('month', left_on) FROM stays WHERE left_on IS NOT NULL),
counted AS (
  SELECT month,
         (SELECT COUNT(*) FROM stays WHERE date_trunc('month', joined_on) = month) AS joined,
         (SELECT COUNT(*) FROM stays WHERE date_trunc('month', left_on) = month) AS unsubscribed,
         (SELECT COUNT(*) FROM stays WHERE date_trunc('month', joined_on) <= month)
           - (SELECT COUNT(*) FROM stays WHERE date_trunc('month', left_on) <= month) AS list_size
  FROM months)
SELECT CAST(month AS DATE) AS month, joined, unsubscribed, list_size,
       (joined - unsubscribed) / NULLIF(CAST(list_size - joined + unsubscribed AS DOUBLE), 0) AS growth_rate,
       CAST(unsubscribed * 0.05 * 2000 AS DOUBLE) AS lost_revenue
FROM counted ORDER BY month
"""

EMAIL_REPAIRS_SQL = LEADS_SQL + """,
shop AS (
  SELECT lower(trim(user_email, ' ')) AS alike, MIN(user_email) AS shop_email, COUNT(*) AS purchases
  FROM purchases WHERE trim(user_email, ' ') <> '' GROUP BY 1)
SELECT mailchimp_id, user_email, shop_email, purchases
FROM leads JOIN shop ON lower(trim(user_email, ' ')) = alike WHERE made_purchase = 0
"""

EVENT_ATTRIBUTION_SQL = """
WITH bought AS (
  SELECT row_number() OVER () AS id, user_email, product_id,
         CASE WHEN regexp_full_match(purchased_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN CAST(try_strptime(substr(purchased_at, 1, 10), '%Y-%m-%d') AS DATE) END AS purchased_at
  FROM purchases),
events AS (
  SELECT id, tag, CAST(tagged_at AS DATE) AS day,
         row_number() OVER (PARTITION BY id ORDER BY tagged_at DESC, tag) AS place
  FROM bought JOIN subscribers USING (user_email) JOIN tags USING (mailchimp_id)
  WHERE tag IS NOT NULL AND CAST(tagged_at AS DATE) < purchased_at)
SELECT tag, COUNT(*) AS purchases, SUM(COALESCE(unit_price, 0)) AS revenue,
       AVG(date_diff('day', day, purchased_at)) AS mean_days
FROM bought LEFT JOIN (SELECT * FROM events WHERE place = 1) USING (id) LEFT JOIN products USING (product_id)
GROUP BY tag
"""

SEGMENT_COSTS_SQL = LEADS_SQL + """,
gone AS (SELECT mailchimp_id, MIN(unsubscribed_on) AS left_on FROM unsubscribes GROUP BY mailchimp_id),
stays AS (
  SELECT mailchimp_id, country_code, member_rating, made_purchase,
         COALESCE(optin_time, DATE '1900-01-01') AS joined_on, COALESCE(left_on, DATE '2999-01-01') AS left_on
  FROM leads LEFT JOIN gone USING (mailchimp_id)),
sales AS (
  SELECT campaign_id, sent_on FROM email_campaigns
  WHERE email_type = 'sales' AND sent_on BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'),
pairs AS (
  SELECT country_code, member_rating, COUNT(*) AS received,
         COUNT(*) FILTER ((mailchimp_id, campaign_id) IN (
           SELECT (mailchimp_id, campaign_id) FROM unsubscribes WHERE campaign_id IS NOT NULL)) AS lost
  FROM stays JOIN sales ON sent_on BETWEEN joined_on AND left_on GROUP BY ALL),
sized AS (
  SELECT country_code, member_rating, AVG(made_purchase) AS c,
         COUNT(*) FILTER (DATE '2024-06-30' BETWEEN joined_on AND left_on) AS l,
         COUNT(*) FILTER (DATE '2023-06-30' BETWEEN joined_on AND left_on) AS s
  FROM stays GROUP BY ALL),
rates AS (
  SELECT z.*, pow(l / NULLIF(CAST(s AS DOUBLE), 0), 1 / 12.0) - 1 AS g, (SELECT COUNT(*) FROM sales) / 12.0 AS e,
         lost / CAST(received AS DOUBLE) AS u
  FROM sized z LEFT JOIN pairs p
    ON z.country_code IS NOT DISTINCT FROM p.country_code AND z.member_rating IS NOT DISTINCT FROM p.member_rating)
SELECT country_code, member_rating, CAST(p AS INTEGER) AS period, l, g, CAST(e AS DOUBLE), u, c,
       CAST(l * u * e * c * c * 2000 AS DOUBLE), CAST(l * u * e * c * c * 2000 * pow(1 + g, p) AS DOUBLE)
FROM rates CROSS JOIN range(0, 12) r(p)
"""
