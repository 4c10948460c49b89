"""Unsubscribe cost jobs over the segment parameter table and the lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import costs
from leadlens.plans.lead_jobs import LEADS_SQL, leads_of
from leadlens.sources.tables import read_raw


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "segment_params")


def segment_cost_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.project_costs(_segments(spark, source_dir))


def segment_cost_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.total_costs(_segments(spark, source_dir))


def segment_growth_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.growth_uplift(_segments(spark, source_dir))


def segment_revenue_at_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.revenue_at_risk(_segments(spark, source_dir))


def segment_cost_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.sweep_costs(_segments(spark, source_dir))


def segment_cost_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.cost_matrix(_segments(spark, source_dir))


def segment_cost_grid_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.grid_sweep(_segments(spark, source_dir))


def segment_cost_single_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.total_costs(_segments(spark, source_dir), conversion_twice=False)


def unsub_reduction_what_if(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.unsub_reduction_what_if(_segments(spark, source_dir))


def country_segment_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return costs.country_costs(leads_of(spark, source_dir))


def cohort_segment_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unsubscribe cost per opt-in month cohort, from each cohort's size and observed conversion."""
    leads = leads_of(spark, source_dir).withColumn("optin_month", F.trunc("optin_time", "month"))
    return costs.country_costs(leads, by="optin_month")


# Expected-result SQL (DuckDB dialect).  Totals are summed month by month here, an
# independent check of the closed form the jobs use.

SEGMENT_PARAMETERS_SQL = """
WITH p AS (
  SELECT segment_id,
         COALESCE(email_list_size, CAST(100000 AS DOUBLE)) AS L,
         COALESCE(email_list_growth_rate, CAST(0.035 AS DOUBLE)) AS g,
         CAST(COALESCE(sales_emails_per_month, 5) AS DOUBLE) AS e,
         COALESCE(unsub_rate_per_sales_email, CAST(0.005 AS DOUBLE)) AS u,
         COALESCE(customer_conversion_rate, CAST(0.05 AS DOUBLE)) AS c,
         COALESCE(average_customer_value, CAST(2000 AS DOUBLE)) AS V,
         COALESCE(n_periods, 12) AS n
  FROM segment_params),
months AS (
  SELECT segment_id, UNNEST(generate_series(0, GREATEST(n, 0) - 1)) AS period FROM p)
"""

SEGMENT_COST_PROJECTION_SQL = SEGMENT_PARAMETERS_SQL + """
SELECT p.segment_id, CAST(m.period AS INTEGER) AS period,
       L AS email_list_size_no_growth, L * u * e * c AS lost_customers_no_growth,
       L * u * e * c * c * V AS cost_no_growth,
       L * POWER(1 + g, m.period) AS email_list_size_with_growth,
       L * POWER(1 + g, m.period) * u * e * c AS lost_customers_with_growth,
       L * POWER(1 + g, m.period) * u * e * c * c * V AS cost_with_growth
FROM p JOIN months m ON p.segment_id = m.segment_id
"""

SEGMENT_COST_TOTALS_SQL = SEGMENT_PARAMETERS_SQL + """
SELECT p.segment_id,
       COALESCE(SUM(L * u * e * c * c * V * CASE WHEN m.period IS NULL THEN NULL ELSE 1 END), 0) AS cost_no_growth,
       COALESCE(SUM(L * POWER(1 + g, m.period) * u * e * c * c * V), 0) AS cost_with_growth
FROM p LEFT JOIN months m ON p.segment_id = m.segment_id
GROUP BY p.segment_id
"""

SEGMENT_COST_SINGLE_CONVERSION_SQL = SEGMENT_PARAMETERS_SQL + """
SELECT p.segment_id,
       COALESCE(SUM(L * u * e * c * V * CASE WHEN m.period IS NULL THEN NULL ELSE 1 END), 0) AS cost_no_growth,
       COALESCE(SUM(L * POWER(1 + g, m.period) * u * e * c * V), 0) AS cost_with_growth
FROM p LEFT JOIN months m ON p.segment_id = m.segment_id
GROUP BY p.segment_id
"""

SEGMENT_GROWTH_UPLIFT_SQL = SEGMENT_PARAMETERS_SQL + """,
totals AS (
  SELECT p.segment_id,
         COALESCE(SUM(L * u * e * c * c * V * CASE WHEN m.period IS NULL THEN NULL ELSE 1 END), 0) AS cost_no_growth,
         COALESCE(SUM(L * POWER(1 + g, m.period) * u * e * c * c * V), 0) AS cost_with_growth
  FROM p LEFT JOIN months m ON p.segment_id = m.segment_id
  GROUP BY p.segment_id)
SELECT segment_id, cost_no_growth, cost_with_growth,
       (cost_with_growth - cost_no_growth) / NULLIF(cost_no_growth, 0) AS cost_increase_percent
FROM totals
"""

SEGMENT_REVENUE_AT_RISK_SQL = SEGMENT_PARAMETERS_SQL + """
SELECT segment_id, L * u * e * c AS lost_customers, L * u * e * c * V AS monthly_lost_revenue,
       12 * L * u * e * c * V AS annual_lost_revenue
FROM p
"""

SEGMENT_COST_SWEEP_SQL = SEGMENT_PARAMETERS_SQL + """,
scenarios AS (
  SELECT CAST(gr AS DOUBLE) AS gr, CAST(cr AS DOUBLE) AS cr
  FROM (VALUES (0.0), (0.35)) a(gr), (VALUES (0.04), (0.05), (0.06)) b(cr))
SELECT p.segment_id, s.gr AS email_list_monthly_growth_rate, s.cr AS customer_conversion_rate,
       COALESCE(SUM(L * u * e * s.cr * s.cr * V * CASE WHEN m.period IS NULL THEN NULL ELSE 1 END), 0) AS cost_no_growth,
       COALESCE(SUM(L * POWER(1 + s.gr, m.period) * u * e * s.cr * s.cr * V), 0) AS cost_with_growth
FROM p CROSS JOIN scenarios s LEFT JOIN months m ON p.segment_id = m.segment_id
GROUP BY p.segment_id, s.gr, s.cr
"""

SEGMENT_COST_MATRIX_SQL = """
WITH sweep AS (""" + SEGMENT_COST_SWEEP_SQL + """)
SELECT segment_id, email_list_monthly_growth_rate,
       MAX(CASE WHEN customer_conversion_rate = CAST(0.04 AS DOUBLE) THEN cost_with_growth END) AS conv_0_04,
       MAX(CASE WHEN customer_conversion_rate = CAST(0.05 AS DOUBLE) THEN cost_with_growth END) AS conv_0_05,
       MAX(CASE WHEN customer_conversion_rate = CAST(0.06 AS DOUBLE) THEN cost_with_growth END) AS conv_0_06
FROM sweep GROUP BY segment_id, email_list_monthly_growth_rate
"""

SEGMENT_COST_GRID_SWEEP_SQL = SEGMENT_PARAMETERS_SQL + """,
axis AS (SELECT CAST(i AS INTEGER) AS i FROM range(100) t(i)),
cells AS (
  SELECT p.segment_id, a.i AS g_index, b.i AS c_index, 0.10 * a.i / 99.0 AS gr, 0.10 * b.i / 99.0 AS cr,
         L, V, 12.0 AS e, 0.01 AS u
  FROM p CROSS JOIN axis a CROSS JOIN axis b)
SELECT cells.segment_id, g_index, c_index, CAST(gr AS DOUBLE) AS email_list_monthly_growth_rate,
       CAST(cr AS DOUBLE) AS customer_conversion_rate,
       COALESCE(SUM(L * u * e * cr * cr * V * CASE WHEN m.period IS NULL THEN NULL ELSE 1 END), 0) AS cost_no_growth,
       COALESCE(SUM(L * POWER(1 + gr, m.period) * u * e * cr * cr * V), 0) AS cost_with_growth
FROM cells LEFT JOIN months m ON cells.segment_id = m.segment_id
GROUP BY cells.segment_id, g_index, c_index, gr, cr
"""

UNSUB_REDUCTION_WHAT_IF_SQL = SEGMENT_PARAMETERS_SQL + """,
totals AS (
  SELECT p.segment_id,
         COALESCE(SUM(L * POWER(1 + g, m.period) * u * e * c * c * V), 0) AS current_cost,
         COALESCE(SUM(L * POWER(1 + g, m.period) * 0.0017 * e * c * c * V), 0) AS target_cost
  FROM p LEFT JOIN months m ON p.segment_id = m.segment_id
  GROUP BY p.segment_id)
SELECT segment_id, current_cost AS cost_with_growth_current, target_cost AS cost_with_growth_target,
       current_cost - target_cost AS savings
FROM totals
"""

COUNTRY_SEGMENT_COSTS_SQL = LEADS_SQL + """,
per_country AS (
  SELECT country_code, CAST(COUNT(*) AS DOUBLE) AS L, CAST(SUM(made_purchase) AS DOUBLE) / COUNT(*) AS c
  FROM leads GROUP BY country_code)
SELECT country_code, L AS email_list_size, c AS customer_conversion_rate,
       12 * L * 0.005 * 5 * c * c * 2000 AS cost_no_growth,
       L * 0.005 * 5 * c * c * 2000 * (POWER(CAST(1.035 AS DOUBLE), 12) - 1) / 0.035 AS cost_with_growth
FROM per_country
"""

COHORT_SEGMENT_COSTS_SQL = LEADS_SQL + """,
per_cohort AS (
  SELECT CAST(date_trunc('month', optin_time) AS DATE) AS optin_month, CAST(COUNT(*) AS DOUBLE) AS L,
         CAST(SUM(made_purchase) AS DOUBLE) / COUNT(*) AS c
  FROM leads GROUP BY 1)
SELECT optin_month, L AS email_list_size, c AS customer_conversion_rate,
       12 * L * 0.005 * 5 * c * c * 2000 AS cost_no_growth,
       L * 0.005 * 5 * c * c * 2000 * (POWER(CAST(1.035 AS DOUBLE), 12) - 1) / 0.035 AS cost_with_growth
FROM per_cohort
"""
