"""Leads as they were known on a past day, labelled with what they bought in the year after it."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.operators.propensity import PROFILE_NUMBERS
from leadlens.operators.typed import type_purchases, type_subscribers

#: Counts and days are read in steps that widen as they grow, so that leads fall into few cells.
_STEPS = [*range(9), 10, 12, 15, 19, 24, 30, 38, 48, 60, 90, 120, 180, 270, 365, 550, 730, 1100, 1500, 2200]


def _in_steps(column: str) -> str:
    steps = ", ".join(f"{s}L" for s in _STEPS)
    return f"CAST(array_max(filter(array({steps}), step -> step <= greatest({column}, 0L))) AS DOUBLE)"


#: The rating and what events tell: how many there were, how many in the last half year, and the days since the last.
EVENT_NUMBERS: dict[str, str] = PROFILE_NUMBERS | {c: _in_steps(c) for c in ("events", "recent_events", "days_since_event")}


def _micros(day: date) -> int:
    """Start of a UTC day in microseconds since 1970."""
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp()) * 1_000_000


def events_before(tags: DataFrame, days: dict[str, date]) -> DataFrame:
    """Per id, a struct for each day in ``days`` of its tag events before that day (UTC); undated ones don't count."""
    at, day_length = F.unix_micros("tagged_at"), 86_400_000_000

    def known(name: str, day: date) -> Column:
        before = at < _micros(day)
        recent = before & (at >= _micros(day - timedelta(days=182)))
        last = F.floor((F.lit(_micros(day)) - F.max(F.when(before, at))) / day_length)
        return F.struct(
            F.count(F.when(before, 1)).alias("events"), F.count(F.when(recent, 1)).alias("recent_events"), last.alias("days_since_event")
        ).alias(name)

    return tags.groupBy(F.col("mailchimp_id").cast("bigint").alias("_id")).agg(*[known(n, d) for n, d in days.items()])


def purchase_snapshots(subscribers: DataFrame, tags: DataFrame, purchases: DataFrame, days: dict[str, date]) -> DataFrame:
    """One row per lead and ``snapshot`` (a name in ``days``): rating, country, events before the day and ``made_purchase``.

    A snapshot holds the leads who had joined and not bought before its day;
    ``made_purchase`` is 1 for those who bought from that day to under a year
    later.  No feature sees a row dated on the day or later.  Purchases belong to
    a lead by exact, non-null address; undated ones don't count.
    """
    leads = type_subscribers(subscribers, flag_rejects=False).where("optin_time IS NOT NULL")
    bought = type_purchases(purchases).where("purchased_at IS NOT NULL AND user_email IS NOT NULL")
    on = F.col("purchased_at")
    outcomes = bought.groupBy(F.col("user_email").alias("_buyer")).agg(
        *[
            F.struct(
                F.max((on < F.lit(d)).cast("int")).alias("before"),
                F.max(((on >= F.lit(d)) & (on < F.add_months(F.lit(d), 12))).cast("int")).alias("after"),
            ).alias(f"_{n}")
            for n, d in days.items()
        ]
    )
    # Leads without an address can't match; a hash of the id spreads them over the cluster.
    address = F.coalesce("user_email", F.concat(F.lit("\0"), F.xxhash64("mailchimp_id").cast("string")))
    known = leads.join(events_before(tags, days), F.col("mailchimp_id") == F.col("_id"), "left").join(outcomes, address == F.col("_buyer"), "left")
    each = [
        F.struct(
            F.lit(n).alias("snapshot"),
            (F.col("optin_time") < F.lit(d)).alias("joined"),
            F.coalesce(F.col(f"_{n}.before"), F.lit(0)).alias("before"),
            F.coalesce(F.col(f"_{n}.after"), F.lit(0)).alias("made_purchase"),
            F.coalesce(F.col(f"{n}.events"), F.lit(0)).alias("events"),
            F.coalesce(F.col(f"{n}.recent_events"), F.lit(0)).alias("recent_events"),
            F.col(f"{n}.days_since_event").alias("days_since_event"),
        )
        for n, d in days.items()
    ]
    rows = known.select("mailchimp_id", "member_rating", "country_code", F.inline(F.array(*each)))
    return rows.where("joined AND before = 0").drop("joined", "before")
