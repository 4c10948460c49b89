"""Unsubscribe cost formulas as column expressions.

Symbols: L list size, g monthly list growth, e sales emails per month,
u unsubscribe rate per sales email, c customer conversion rate,
V average customer value, n number of monthly periods.

Each month the list loses ``L*u*e`` subscribers, of whom a fraction ``c`` would
have become customers worth ``V``.  The exported calculator multiplies by the
conversion rate a second time when it prices the lost customers; the business
script applies it once.  Both forms are offered through ``conversion_twice``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default value of each cost parameter, used where a segment leaves it null.
COST_DEFAULTS: dict[str, float | int] = {
    "email_list_size": 100000.0,
    "email_list_growth_rate": 0.035,
    "sales_emails_per_month": 5,
    "unsub_rate_per_sales_email": 0.005,
    "customer_conversion_rate": 0.05,
    "average_customer_value": 2000.0,
    "n_periods": 12,
}


def resolved_parameter(df_columns: list[str], name: str, default: float | int | None = None) -> Column:
    """The segment's own value of a parameter, or its default where null or absent."""
    value = COST_DEFAULTS[name] if default is None else default
    kind = "int" if name in ("n_periods",) else "double"
    if name in df_columns:
        return F.coalesce(F.col(name).cast(kind), F.lit(value).cast(kind))
    return F.lit(value).cast(kind)


def cost_factor(
    size: Column, emails: Column, unsub_rate: Column, conversion: Column, value: Column, conversion_twice: bool = True
) -> Column:
    """Monthly cost of unsubscribes for a list of the given size: ``L*u*e*c*V``, times ``c`` again if asked."""
    k = size * unsub_rate * emails.cast("double") * conversion * value
    return k * conversion if conversion_twice else k


def growth_sum(growth: Column, periods: Column) -> Column:
    """``sum_{p=0}^{n-1} (1+g)^p``: n when g is 0, 0 when n <= 0.

    The closed form ``((1+g)^n - 1) / g`` is evaluated as ``expm1(n*log1p(g)) / g``
    so that small growth rates keep their precision.
    """
    n = periods.cast("double")
    powered = F.when(growth > -1.0, F.expm1(n * F.log1p(growth))).otherwise(F.pow(growth + 1.0, n) - 1.0)
    return (
        F.when(periods <= 0, F.lit(0.0))
        .when(growth == 0.0, n)
        .otherwise(powered / growth)
    )


def geometric_total(monthly_cost: Column, growth: Column, periods: Column) -> tuple[Column, Column]:
    """Totals over ``n`` months of a monthly cost, without and with compound list growth."""
    no_growth = F.when(periods > 0, monthly_cost * periods.cast("double")).otherwise(F.lit(0.0))
    with_growth = monthly_cost * growth_sum(growth, periods)
    return no_growth, with_growth
