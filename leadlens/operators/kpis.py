"""Conversion KPIs over the lead table.

Every KPI is a grouped aggregation with partial (map-side) aggregation, so the
shuffle carries one row per group per task.  The window steps of the Pareto
report run over the aggregated groups only, never over lead rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.arith import percent

#: Base-2 logarithm of a sketch's size: up to about 16,000 distinct values are counted exactly, more with 1% error.
SKETCH_SIZE = 14


def estimated_distinct(column: str | Column) -> Column:
    """Estimated number of distinct non-null values, from one small sketch per task."""
    value = F.col(column) if isinstance(column, str) else column
    # The prefix makes the empty text a value like any other.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), value.cast("string")), F.lit(SKETCH_SIZE))
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))


def conversion_by(leads: DataFrame, *keys: str | Column, flag: str = "made_purchase") -> DataFrame:
    """Per group: ``total_purchases`` (buyers), ``total_subscribers`` and ``purchase_rate`` in percent."""
    grouped = leads.groupBy(*keys) if keys else leads.groupBy()
    return grouped.agg(
        F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias("total_purchases"),
        F.count(F.lit(1)).alias("total_subscribers"),
    ).withColumn("purchase_rate", percent("total_purchases", "total_subscribers"))


def purchase_rate(leads: DataFrame, flag: str = "made_purchase") -> DataFrame:
    """One row: buyers, leads and the overall conversion rate in percent (null without leads)."""
    return conversion_by(leads, flag=flag)


def conversion_pareto(leads: DataFrame, by: str = "country_code", flag: str = "made_purchase") -> DataFrame:
    """Which groups the buyers come from, largest share first.

    Columns: ``position``, the key, ``total_purchases``, ``total_subscribers``,
    the group's own rate (``country_purchase_rate`` for countries,
    ``<key>_purchase_rate`` otherwise), ``total_purchase_rate`` (share of all
    buyers, percent) and ``cumulative_purchase_rate`` (running share).  Ties
    are broken by key, nulls last.  The running share accumulates buyer counts
    and divides last, so the last row is exactly 100.
    """
    rate_name = "country_purchase_rate" if by == "country_code" else f"{by}_purchase_rate"
    per_group = conversion_by(leads, by, flag=flag).withColumnRenamed("purchase_rate", rate_name)
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("total_purchases").desc(), F.col(by).asc_nulls_last())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_buyers = F.sum("total_purchases").over(everything)
    return (
        per_group.withColumn("total_purchase_rate", percent("total_purchases", all_buyers))
        .withColumn("cumulative_purchase_rate", percent(F.sum("total_purchases").over(running), all_buyers))
        .withColumn("position", F.row_number().over(ordered).cast("int"))
        .select(
            "position",
            by,
            "total_purchases",
            "total_subscribers",
            rate_name,
            "total_purchase_rate",
            "cumulative_purchase_rate",
        )
        .orderBy("position")
    )


def tag_frequency(tags: DataFrame, tag: str = "tag") -> DataFrame:
    """Per distinct tag as stored: how many rows carry it; the null tag counts 0."""
    return tags.groupBy(tag).agg(F.count(tag).alias("n"))


def engagement_by_outcome(
    leads: DataFrame, approximate: bool = False, accuracy: int = 10000, flag: str = "made_purchase"
) -> DataFrame:
    """Mean, median and count of ``tag_count`` for buyers and non-buyers.

    The exact median keeps one counter per distinct tag count, which stays
    small; ``approximate`` uses a quantile sketch with rank error ``1/accuracy``.
    """
    median = (
        F.percentile_approx(F.col("tag_count").cast("double"), 0.5, accuracy)
        if approximate
        else F.median(F.col("tag_count").cast("double"))
    )
    return leads.groupBy(flag).agg(
        F.avg(F.col("tag_count").cast("double")).alias("mean_tag_count"),
        median.cast("double").alias("median_tag_count"),
        F.count(F.lit(1)).alias("count"),
    )


def conversion_by_tag(leads: DataFrame, tags: DataFrame, flag: str = "made_purchase") -> DataFrame:
    """Per tag: subscribers carrying it (repeats once), how many of them bought, and their rate.

    (id, tag) pairs are de-duplicated before the join, so an id with very many
    tag events contributes one row per distinct tag.
    """
    pairs = tags.where(F.col("tag").isNotNull()).select(F.col("mailchimp_id").cast("bigint"), "tag").distinct()
    tagged = pairs.join(leads.select("mailchimp_id", flag), "mailchimp_id", "inner")
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("tagged_subscribers"),
        F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias("buyers"),
    ).withColumn("purchase_rate", percent("buyers", "tagged_subscribers"))


def distinct_counts(df: DataFrame, columns: list[str], approximate: bool = False) -> dict[str, int]:
    """Distinct non-null values per column, exact or estimated.

    Estimates come from one pass that keeps a sketch of bounded size per column.
    """
    count = estimated_distinct if approximate else F.count_distinct
    row = df.agg(*[count(c).alias(c) for c in columns]).collect()[0]
    return {c: int(row[c]) for c in columns}


def tag_conversion_lift(leads: DataFrame, tags: DataFrame, flag: str = "made_purchase") -> DataFrame:
    """Per tag: buyer rate of the leads carrying it against the leads without it, and their ratio.

    ``lift`` = tagged rate / untagged rate (null when the untagged rate is 0).
    The list totals are two numbers from one aggregation; the per-tag counts
    come from ``conversion_by_tag``, so no lead is ever paired with a tag it
    does not carry.
    """
    totals = leads.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(flag), F.lit(0)).alias("b")).collect()[0]
    n, b = int(totals["n"]), int(totals["b"])
    per_tag = conversion_by_tag(leads, tags, flag)
    untagged = F.lit(n) - F.col("tagged_subscribers")
    untagged_buyers = F.lit(b) - F.col("buyers")
    tagged_rate = F.col("purchase_rate")
    untagged_rate = percent(untagged_buyers, untagged)
    return per_tag.select(
        "tag",
        "tagged_subscribers",
        "buyers",
        tagged_rate.alias("tagged_purchase_rate"),
        untagged.cast("bigint").alias("untagged_subscribers"),
        untagged_buyers.cast("bigint").alias("untagged_buyers"),
        untagged_rate.alias("untagged_purchase_rate"),
        F.try_divide(tagged_rate, untagged_rate).alias("lift"),
    )
