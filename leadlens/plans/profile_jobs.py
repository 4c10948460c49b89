"""Profiling jobs over the lead table and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import profile
from leadlens.plans.lead_jobs import LEADS_SQL, leads_of
from leadlens.sources import storage
from leadlens.sources.schemas import CRM_TABLES
from leadlens.sources.tables import read_raw

NUMERIC_PROFILE = ["member_rating", "tag_count", "made_purchase"]
HISTOGRAM_COLUMNS = ["member_rating", "tag_count"]


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_columns(leads_of(spark, source_dir))


def profile_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_columns(leads_of(spark, source_dir), approximate=True)


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_numeric(leads_of(spark, source_dir), NUMERIC_PROFILE)


def profile_numeric_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_numeric(leads_of(spark, source_dir), NUMERIC_PROFILE, approximate=True)


def profile_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    leads = leads_of(spark, source_dir)
    return profile.top_values(leads, [c for c in leads.columns if c != "mailchimp_id"], k=10)


def profile_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.histograms(leads_of(spark, source_dir), HISTOGRAM_COLUMNS, bins=10)


def profile_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.target_rates(
        leads_of(spark, source_dir), "made_purchase", categorical=["country_code", "member_rating"], binned=["tag_count"]
    )


def profile_associations(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.associations(leads_of(spark, source_dir), numeric=NUMERIC_PROFILE, categorical=["country_code"])


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_preview(leads_of(spark, source_dir))


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.duplicate_rows({t: read_raw(spark, source_dir, t) for t in CRM_TABLES})


def write_lead_profile_report(spark: SparkSession, leads: DataFrame, report_root: str) -> DataFrame:
    """Profile the lead table with ``made_purchase`` as target and write every part as a table.

    The lead table is written once first, so that every part reads the same
    rows and the raw joins run once.  Returns an index: part, row count, path.
    """
    base = spark.read.parquet(storage.write_version(leads, f"{report_root}/leads"))
    parts = {
        "columns": profile.profile_columns(base, approximate=True),
        "numeric": profile.profile_numeric(base, NUMERIC_PROFILE, approximate=True),
        "top_values": profile.top_values(base, [c for c in base.columns if c != "mailchimp_id"], k=10),
        "histograms": profile.histograms(base, HISTOGRAM_COLUMNS, bins=10),
        "target": profile.target_rates(
            base, "made_purchase", categorical=["country_code", "member_rating"], binned=["tag_count"]
        ),
        "associations": profile.associations(base, numeric=NUMERIC_PROFILE, categorical=["country_code"]),
    }
    index = []
    for name, part in parts.items():
        path = storage.write_version(part, f"{report_root}/{name}")
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "part string, row_count bigint, path string")


def lead_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_lead_profile_report(spark, leads_of(spark, source_dir), storage.work_dir(spark, source_dir, "lead_profile"))


_LEAD_COLUMN_NAMES = ["mailchimp_id", "user_email", "member_rating", "optin_time", "country_code", "tag_count", "made_purchase"]
_LEAD_TYPES = {
    "mailchimp_id": "bigint", "user_email": "string", "member_rating": "tinyint", "optin_time": "date",
    "country_code": "string", "tag_count": "bigint", "made_purchase": "int",
}

PROFILE_COLUMNS_SQL = LEADS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_LEAD_TYPES[c]}' AS data_type, COUNT(*) AS row_count, "
    f"COUNT(*) - COUNT({c}) AS null_count, COUNT(DISTINCT {c}) AS distinct_count FROM leads"
    for c in _LEAD_COLUMN_NAMES
)

PROFILE_NUMERIC_SQL = LEADS_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, CAST(MIN({c}) AS DOUBLE) AS min,
       CAST(MAX({c}) AS DOUBLE) AS max, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev,
       QUANTILE_CONT({c}, 0.25) AS p25, QUANTILE_CONT({c}, 0.5) AS p50, QUANTILE_CONT({c}, 0.75) AS p75,
       CASE WHEN VAR_POP({c}) > 0 THEN SKEWNESS({c}) * (COUNT({c}) - 2) / SQRT(COUNT({c}) * (COUNT({c}) - 1)) END AS skewness,
       CASE WHEN VAR_POP({c}) > 0 THEN KURTOSIS_POP({c}) END AS kurtosis,
       CAST(COUNT(*) FILTER (WHERE {c} = 0) AS BIGINT) AS zeros
FROM leads"""
    for c in NUMERIC_PROFILE
)

PROFILE_TOP_VALUES_SQL = LEADS_SQL + """,
long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM leads" for c in _LEAD_COLUMN_NAMES[1:]
) + """),
counted AS (SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY column_name, value),
ranked AS (
  SELECT column_name, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
         value, n
  FROM counted)
SELECT column_name, rank, value, n FROM ranked WHERE rank <= 10
"""

PROFILE_HISTOGRAMS_SQL = LEADS_SQL + """,
long AS (
  SELECT 'member_rating' AS column_name, CAST(member_rating AS DOUBLE) AS x FROM leads
  UNION ALL SELECT 'tag_count', CAST(tag_count AS DOUBLE) FROM leads),
bounds AS (SELECT column_name, MIN(x) AS lo, MAX(x) AS hi FROM long GROUP BY column_name),
binned AS (
  SELECT l.column_name,
         CASE WHEN b.lo = b.hi THEN 1 ELSE LEAST(CAST(FLOOR((l.x - b.lo) / ((b.hi - b.lo) / 10)) AS INTEGER) + 1, 10) END AS bin
  FROM long l JOIN bounds b USING (column_name) WHERE l.x IS NOT NULL),
frame AS (
  SELECT column_name, CAST(i AS INTEGER) AS bin,
         CASE WHEN lo = hi THEN lo ELSE lo + (i - 1) * ((hi - lo) / 10) END AS lower,
         CASE WHEN lo = hi THEN hi ELSE lo + i * ((hi - lo) / 10) END AS upper
  FROM bounds, range(1, 11) t(i)
  WHERE lo IS NOT NULL AND (lo < hi OR i = 1))
SELECT f.column_name, f.bin, f.lower, f.upper, COUNT(b.bin) AS n
FROM frame f LEFT JOIN binned b ON f.column_name = b.column_name AND f.bin = b.bin
GROUP BY f.column_name, f.bin, f.lower, f.upper
"""

PROFILE_TARGET_SQL = LEADS_SQL + """,
tc AS (SELECT MIN(tag_count) AS lo, MAX(tag_count) AS hi FROM leads),
long AS (
  SELECT 'country_code' AS column_name, country_code AS grp, made_purchase FROM leads
  UNION ALL SELECT 'member_rating', CAST(member_rating AS VARCHAR), made_purchase FROM leads
  UNION ALL
  SELECT 'tag_count',
         CAST(CASE WHEN tag_count IS NULL THEN NULL WHEN lo = hi THEN 1
              ELSE LEAST(CAST(FLOOR((tag_count - lo) / ((hi - lo) / 10.0)) AS INTEGER) + 1, 10) END AS VARCHAR),
         made_purchase
  FROM leads, tc)
SELECT column_name, grp, COUNT(*) AS n, AVG(made_purchase) AS target_rate FROM long GROUP BY column_name, grp
"""

PROFILE_ASSOCIATIONS_SQL = LEADS_SQL + """,
pairs AS (
  SELECT 'made_purchase' AS col_a, 'member_rating' AS col_b, 'pearson' AS kind,
         CASE WHEN VAR_POP(made_purchase) FILTER (WHERE member_rating IS NOT NULL) > 0
               AND VAR_POP(member_rating) > 0 THEN CORR(made_purchase, member_rating) END AS value FROM leads
  UNION ALL
  SELECT 'made_purchase', 'tag_count', 'pearson',
         CASE WHEN VAR_POP(made_purchase) > 0 AND VAR_POP(tag_count) > 0 THEN CORR(made_purchase, tag_count) END FROM leads
  UNION ALL
  SELECT 'member_rating', 'tag_count', 'pearson',
         CASE WHEN VAR_POP(member_rating) > 0 AND VAR_POP(tag_count) FILTER (WHERE member_rating IS NOT NULL) > 0
              THEN CORR(member_rating, tag_count) END FROM leads),
long AS (
  SELECT 'made_purchase' AS num, country_code AS cat, CAST(made_purchase AS DOUBLE) AS x FROM leads
  UNION ALL SELECT 'member_rating', country_code, CAST(member_rating AS DOUBLE) FROM leads
  UNION ALL SELECT 'tag_count', country_code, CAST(tag_count AS DOUBLE) FROM leads),
overall AS (SELECT num, AVG(x) AS mean, VAR_POP(x) * COUNT(x) AS ss_total FROM long GROUP BY num),
groups AS (SELECT num, cat, COUNT(x) AS n, AVG(x) AS mean FROM long GROUP BY num, cat),
between_groups AS (
  SELECT g.num, SUM(g.n * (g.mean - o.mean) * (g.mean - o.mean)) AS ss_between
  FROM groups g JOIN overall o USING (num) WHERE g.n > 0 GROUP BY g.num),
ratios AS (
  SELECT 'country_code' AS col_a, o.num AS col_b, 'correlation_ratio' AS kind,
         CASE WHEN o.ss_total > 0 THEN SQRT(b.ss_between / o.ss_total) END AS value
  FROM overall o JOIN between_groups b USING (num))
SELECT * FROM pairs UNION ALL SELECT * FROM ratios
"""

DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in CRM_TABLES
)
