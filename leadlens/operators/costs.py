"""Unsubscribe cost projections for a table of segments.

A *segment* is a row with key columns (``segment_id`` by default) and any of
the seven cost parameters of ``leadlens.functions.costs.COST_DEFAULTS``; a
missing or null parameter takes its default.  Every function keeps the key
columns, so one call prices any number of lists, campaigns or customer groups.

Totals use the closed form of the geometric sum instead of expanding months,
so they need neither a row expansion nor a shuffle; the month-by-month
projection is still available, and summing it gives the same totals.
Scenario sweeps expand each segment with a generator (``explode``), which
runs in the segment's own task and pipelines into the arithmetic; no join is
involved.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.costs import COST_DEFAULTS, cost_factor, geometric_total, resolved_parameter

# Short names of the resolved parameters, in the order of COST_DEFAULTS.
_SYMBOLS = {
    "email_list_size": "_L",
    "email_list_growth_rate": "_g",
    "sales_emails_per_month": "_e",
    "unsub_rate_per_sales_email": "_u",
    "customer_conversion_rate": "_c",
    "average_customer_value": "_V",
    "n_periods": "_n",
}

# The scenario grid of the exported sweep: growth rates by conversion rates.
DEFAULT_SWEEP_GROWTH = (0.0, 0.35)
DEFAULT_SWEEP_CONVERSION = (0.04, 0.05, 0.06)

# Fixed inputs of the fine sensitivity grid, as the business analysis runs it.
GRID_OVERRIDES = {"sales_emails_per_month": 12, "unsub_rate_per_sales_email": 0.01}

# Rows one task should produce when a sweep multiplies the segment rows.
_ROWS_PER_TASK = 2_000_000


def resolve(segments: DataFrame, overrides: dict[str, float | int] | None = None) -> DataFrame:
    """Add one resolved column per parameter: the segment's value, else the default.

    ``overrides`` replace a parameter for every segment.
    """
    overrides = overrides or {}
    cols = {}
    for name, symbol in _SYMBOLS.items():
        if name in overrides:
            kind = "int" if name == "n_periods" else "double"
            cols[symbol] = F.lit(overrides[name]).cast(kind)
        else:
            cols[symbol] = resolved_parameter(segments.columns, name)
    return segments.withColumns(cols)


def _monthly(conversion_twice: bool, conversion: Column | None = None, unsub: Column | None = None) -> Column:
    return cost_factor(
        F.col("_L"),
        F.col("_e"),
        F.col("_u") if unsub is None else unsub,
        F.col("_c") if conversion is None else conversion,
        F.col("_V"),
        conversion_twice,
    )


def project_costs(segments: DataFrame, keys: Sequence[str] = ("segment_id",), conversion_twice: bool = True) -> DataFrame:
    """Month-by-month list size, lost customers and cost, with and without list growth.

    One row per segment and period ``0 .. n-1``; ``n <= 0`` gives no rows.
    Unsubscribes are not subtracted from the list, and nothing is rounded.
    """
    r = resolve(segments)
    periods = F.when(F.col("_n") > 0, F.sequence(F.lit(0), F.col("_n") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    expanded = r.select(*keys, "_L", "_g", "_e", "_u", "_c", "_V", F.explode(periods).alias("period"))
    conversion = F.col("_c") * F.col("_c") if conversion_twice else F.col("_c")
    lost_per_size = F.col("_u") * F.col("_e").cast("double") * F.col("_c")
    size_growth = F.col("_L") * F.pow(F.lit(1.0) + F.col("_g"), F.col("period").cast("double"))
    return expanded.select(
        *keys,
        F.col("period").cast("int").alias("period"),
        F.col("_L").alias("email_list_size_no_growth"),
        (F.col("_L") * lost_per_size).alias("lost_customers_no_growth"),
        (F.col("_L") * F.col("_u") * F.col("_e").cast("double") * conversion * F.col("_V")).alias("cost_no_growth"),
        size_growth.alias("email_list_size_with_growth"),
        (size_growth * lost_per_size).alias("lost_customers_with_growth"),
        (size_growth * F.col("_u") * F.col("_e").cast("double") * conversion * F.col("_V")).alias("cost_with_growth"),
    )


def total_costs(
    segments: DataFrame,
    keys: Sequence[str] = ("segment_id",),
    conversion_twice: bool = True,
    overrides: dict[str, float | int] | None = None,
) -> DataFrame:
    """Total cost over each segment's horizon, without and with growth (closed form, no shuffle)."""
    r = resolve(segments, overrides)
    no_growth, with_growth = geometric_total(_monthly(conversion_twice), F.col("_g"), F.col("_n"))
    return r.select(*keys, no_growth.alias("cost_no_growth"), with_growth.alias("cost_with_growth"))


def sum_projection(projection: DataFrame, keys: Sequence[str] = ("segment_id",)) -> DataFrame:
    """Totals of a month-by-month projection: the sums of its two cost columns per segment."""
    return projection.groupBy(*keys).agg(
        F.coalesce(F.sum("cost_no_growth"), F.lit(0.0)).alias("cost_no_growth"),
        F.coalesce(F.sum("cost_with_growth"), F.lit(0.0)).alias("cost_with_growth"),
    )


def growth_uplift(segments: DataFrame, keys: Sequence[str] = ("segment_id",)) -> DataFrame:
    """Totals plus ``cost_increase_percent``: the growth uplift as a fraction, null when no cost."""
    totals = total_costs(segments, keys)
    return totals.withColumn(
        "cost_increase_percent",
        F.try_divide(F.col("cost_with_growth") - F.col("cost_no_growth"), F.col("cost_no_growth")),
    )


def revenue_at_risk(segments: DataFrame, keys: Sequence[str] = ("segment_id",)) -> DataFrame:
    """Customers and revenue lost to unsubscribes per month and year, conversion applied once."""
    r = resolve(segments)
    lost = F.col("_L") * F.col("_u") * F.col("_e").cast("double") * F.col("_c")
    monthly = lost * F.col("_V")
    return r.select(
        *keys,
        lost.alias("lost_customers"),
        monthly.alias("monthly_lost_revenue"),
        (F.lit(12.0) * monthly).alias("annual_lost_revenue"),
    )


def unsub_reduction_what_if(
    segments: DataFrame, target_unsub_rate: float = 0.0017, keys: Sequence[str] = ("segment_id",)
) -> DataFrame:
    """Total cost with growth at the segment's own unsubscribe rate and at a target rate, and the saving."""
    r = resolve(segments)
    _, current = geometric_total(_monthly(True), F.col("_g"), F.col("_n"))
    _, target = geometric_total(_monthly(True, unsub=F.lit(float(target_unsub_rate))), F.col("_g"), F.col("_n"))
    return r.select(
        *keys,
        current.alias("cost_with_growth_current"),
        target.alias("cost_with_growth_target"),
        (current - target).alias("savings"),
    )


def _spread(segments: DataFrame, rows_per_segment: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition segments on their keys so a sweep's output is spread over enough tasks."""
    spark = segments.sparkSession
    n = segments.count()
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n * rows_per_segment / _ROWS_PER_TASK))
    return segments.repartition(parts, *keys)


def sweep_costs(
    segments: DataFrame,
    growth_rates: Sequence[float] = DEFAULT_SWEEP_GROWTH,
    conversion_rates: Sequence[float] = DEFAULT_SWEEP_CONVERSION,
    keys: Sequence[str] = ("segment_id",),
    overrides: dict[str, float | int] | None = None,
    with_index: bool = False,
) -> DataFrame:
    """Totals for every segment and every (growth, conversion) scenario of a small grid.

    Each scenario replaces the segment's own growth and conversion rates.  The
    grid is a literal array exploded per segment, so no join is needed.
    """
    grid = F.array(
        *[
            F.struct(
                F.lit(i).alias("g_index"),
                F.lit(j).alias("c_index"),
                F.lit(float(g)).alias("g"),
                F.lit(float(c)).alias("c"),
            )
            for i, g in enumerate(growth_rates)
            for j, c in enumerate(conversion_rates)
        ]
    )
    r = resolve(_spread(segments, len(growth_rates) * len(conversion_rates), keys), overrides)
    scenarios = r.select(*keys, "_L", "_e", "_u", "_V", "_n", F.explode(grid).alias("_s"))
    g, c = F.col("_s.g"), F.col("_s.c")
    no_growth, with_growth = geometric_total(_monthly(True, conversion=c), g, F.col("_n"))
    index = [F.col("_s.g_index").alias("g_index"), F.col("_s.c_index").alias("c_index")] if with_index else []
    return scenarios.select(
        *keys,
        *index,
        g.alias("email_list_monthly_growth_rate"),
        c.alias("customer_conversion_rate"),
        no_growth.alias("cost_no_growth"),
        with_growth.alias("cost_with_growth"),
    )


def grid_sweep(
    segments: DataFrame,
    steps: int = 100,
    max_growth: float = 0.10,
    max_conversion: float = 0.10,
    keys: Sequence[str] = ("segment_id",),
    overrides: dict[str, float | int] | None = None,
) -> DataFrame:
    """A fine ``steps`` x ``steps`` sensitivity grid per segment, axes evenly from 0 to their maxima.

    Rows are generated per segment from one integer sequence, so the grid
    never exists apart from the segments and every task works on its own
    segments only.
    """
    overrides = dict(GRID_OVERRIDES if overrides is None else overrides)
    r = resolve(_spread(segments, steps * steps, keys), overrides)
    cells = r.select(*keys, "_L", "_e", "_u", "_V", "_n", F.explode(F.sequence(F.lit(0), F.lit(steps * steps - 1))).alias("_cell"))
    i = F.floor(F.col("_cell") / steps).cast("int")
    j = (F.col("_cell") % steps).cast("int")
    last = float(max(steps - 1, 1))
    g = F.lit(float(max_growth)) * i.cast("double") / F.lit(last)
    c = F.lit(float(max_conversion)) * j.cast("double") / F.lit(last)
    with_axes = cells.select(*keys, "_L", "_e", "_u", "_V", "_n", i.alias("g_index"), j.alias("c_index"), g.alias("_g2"), c.alias("_c2"))
    no_growth, with_growth = geometric_total(_monthly(True, conversion=F.col("_c2")), F.col("_g2"), F.col("_n"))
    return with_axes.select(
        *keys,
        "g_index",
        "c_index",
        F.col("_g2").alias("email_list_monthly_growth_rate"),
        F.col("_c2").alias("customer_conversion_rate"),
        no_growth.alias("cost_no_growth"),
        with_growth.alias("cost_with_growth"),
    )


def conversion_label(rate: float) -> str:
    """Column name of a conversion rate in the matrix: 0.04 gives ``conv_0_04``."""
    text = f"{rate:.10f}".rstrip("0")
    text = text + "0" if text.endswith(".") else text
    return "conv_" + text.replace("-", "m").replace(".", "_")


def cost_matrix(
    segments: DataFrame,
    growth_rates: Sequence[float] = DEFAULT_SWEEP_GROWTH,
    conversion_rates: Sequence[float] = DEFAULT_SWEEP_CONVERSION,
    keys: Sequence[str] = ("segment_id",),
) -> DataFrame:
    """Sensitivity matrix: one row per segment and growth rate, one column per conversion rate.

    Cells hold ``cost_with_growth``.  The pivot runs on the integer scenario
    index with explicit values, so float equality never matters and no extra
    job is needed to find the pivot values.
    """
    sweep = sweep_costs(segments, growth_rates, conversion_rates, keys, with_index=True)
    wide = (
        sweep.groupBy(*keys, "email_list_monthly_growth_rate")
        .pivot("c_index", list(range(len(conversion_rates))))
        .agg(F.first("cost_with_growth"))
    )
    return wide.select(
        *keys,
        "email_list_monthly_growth_rate",
        *[F.col(str(j)).alias(conversion_label(c)) for j, c in enumerate(conversion_rates)],
    )


def country_costs(leads: DataFrame, by: str = "country_code", flag: str = "made_purchase") -> DataFrame:
    """Cost per group of leads (country by default): the group's size and observed conversion.

    Other parameters take their defaults.  Null keys form one group.
    """
    per_country = leads.groupBy(by).agg(
        F.count(F.lit(1)).cast("double").alias("email_list_size"),
        F.coalesce(F.sum(flag), F.lit(0)).cast("double").alias("_buyers"),
    ).withColumn("customer_conversion_rate", F.try_divide(F.col("_buyers"), F.col("email_list_size")))
    totals = total_costs(per_country.drop("_buyers"), keys=(by, "email_list_size", "customer_conversion_rate"))
    return totals.select(by, "email_list_size", "customer_conversion_rate", "cost_no_growth", "cost_with_growth")


__all__ = [
    "COST_DEFAULTS",
    "country_costs",
    "cost_matrix",
    "grid_sweep",
    "growth_uplift",
    "project_costs",
    "resolve",
    "revenue_at_risk",
    "sum_projection",
    "sweep_costs",
    "total_costs",
    "unsub_reduction_what_if",
]
