"""How members come, go and buy: list growth, address repairs, credit for sales, and measured segment costs."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.arith import ratio
from leadlens.functions.parsing import utc_day
from leadlens.operators.leads import flag_buyers
from leadlens.operators.typed import type_purchases, type_subscribers

CUSTOMER_VALUE = 2000.0
CONVERSION = 0.05
PERIODS = 12


def leaving_dates(unsubscribes: DataFrame) -> DataFrame:
    """The day each member first left, by ``mailchimp_id``."""
    return unsubscribes.groupBy("mailchimp_id").agg(F.min("unsubscribed_on").alias("left_on"))


def list_growth(subscribers: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """Members joining and leaving per calendar month, list size, net growth and revenue lost.

    Members without a joining day, or who left before it, are left out.  Later
    returns and repeated rows change nothing.
    """
    members = (
        type_subscribers(subscribers, flag_rejects=False)
        .select("mailchimp_id", F.col("optin_time").cast("date").alias("joined_on"))
        .join(leaving_dates(unsubscribes), "mailchimp_id", "left")
        .where(F.col("joined_on").isNotNull() & (F.col("left_on").isNull() | (F.col("left_on") >= F.col("joined_on"))))
    )
    moves = members.select(
        F.inline(
            F.array(
                F.struct(F.trunc("joined_on", "month").alias("month"), F.lit(1).alias("came"), F.lit(0).alias("went")),
                F.struct(F.trunc("left_on", "month").alias("month"), F.lit(0).alias("came"), F.lit(1).alias("went")),
            )
        )
    ).where(F.col("month").isNotNull())
    monthly = moves.groupBy("month").agg(F.sum("came").alias("joined"), F.sum("went").alias("unsubscribed"))
    net = F.col("joined") - F.col("unsubscribed")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = monthly.withColumn("list_size", F.sum(net).over(so_far))  # one row per calendar month
    return sized.select(
        "month",
        "joined",
        "unsubscribed",
        "list_size",
        ratio(net.cast("double"), (F.col("list_size") - net).cast("double")).alias("growth_rate"),
        (F.col("unsubscribed") * F.lit(CONVERSION) * F.lit(CUSTOMER_VALUE)).alias("lost_revenue"),
    ).orderBy("month")


def _alike(email: str) -> Column:
    """Addresses are alike when this text is equal; null for none and for blank ones."""
    return F.nullif(F.lower(F.trim(F.col(email))), F.lit(""))


def email_repairs(subscribers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Subscribers with no purchase under their exact address but some under one that is alike.

    Addresses are alike when they differ only in case or outer spaces.
    ``shop_email`` is the first such purchase address; ``purchases`` counts rows.
    """
    shop = (
        purchases.select(_alike("user_email").alias("_alike"), "user_email")
        .where(F.col("_alike").isNotNull())
        .groupBy("_alike")
        .agg(F.min("user_email").alias("shop_email"), F.count(F.lit(1)).alias("purchases"))
    )
    people = subscribers.select("mailchimp_id", "user_email").where(_alike("user_email").isNotNull())
    missed = flag_buyers(people, purchases).where(F.col("made_purchase") == 0)
    return (
        missed.withColumn("_alike", _alike("user_email"))
        .join(shop, "_alike")
        .select(F.col("mailchimp_id").cast("bigint").alias("mailchimp_id"), "user_email", "shop_email", "purchases")
    )


def last_event_credit(subscribers: DataFrame, tags: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases and revenue per tag that was its buyer's last event before the day of purchase.

    Events of all subscribers with exactly the purchase's address count; ties
    go to the tag that sorts first.  Purchases without an event share a null tag.

    A member's events shrink to the last one of each day before anything is
    joined.  A purchase then finds its event by one running window over the
    member's days, never by pairing purchases with events.
    """
    priced = (
        type_purchases(purchases)
        .select("user_email", "purchased_at", "product_id")
        .join(products.select("product_id", "unit_price"), "product_id", "left")
        .groupBy("user_email", "purchased_at")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("unit_price", F.lit(0.0))).alias("revenue"))
    )
    # The smallest of these is the latest event, and among equally late ones the first tag.
    event = F.struct((-F.unix_micros("tagged_at")).alias("before"), F.col("tag").alias("tag"), utc_day("tagged_at").alias("day"))
    daily = (
        tags.where(F.col("tag").isNotNull() & F.col("tagged_at").isNotNull())
        .groupBy("mailchimp_id", utc_day("tagged_at").alias("day"))
        .agg(F.min(event).alias("event"))
    )
    wanted = (
        priced.where(F.col("user_email").isNotNull() & F.col("purchased_at").isNotNull())
        .select("user_email", "purchased_at")
        .join(subscribers.select("mailchimp_id", "user_email").where(F.col("user_email").isNotNull()), "user_email")
    )
    timeline = daily.unionByName(
        wanted.select("mailchimp_id", "user_email", F.col("purchased_at").alias("day")), allowMissingColumns=True
    )
    # On a shared day purchases come first: an event counts from the next day on.
    earlier = Window.partitionBy("mailchimp_id").orderBy("day", F.col("event").isNotNull())
    credited = (
        timeline.withColumn("event", F.last("event", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("user_email").isNotNull())
        .groupBy("user_email", F.col("day").alias("purchased_at"))
        .agg(F.min("event").alias("event"))
    )
    return (
        priced.join(credited, ["user_email", "purchased_at"], "left")
        .withColumn("days", F.datediff("purchased_at", "event.day"))
        .groupBy("event.tag")
        .agg(
            F.sum("n").alias("purchases"),
            F.sum("revenue").alias("revenue"),
            (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        )
    )


def measured_segment_costs(
    leads: DataFrame, campaigns: DataFrame, unsubscribes: DataFrame, by: Sequence[str], until: datetime.date
) -> DataFrame:
    """Monthly unsubscribe costs per group of leads, from rates measured over the year up to ``until``.

    ``by`` names any lead columns; nulls form groups.  List size, growth,
    conversion and unsubscribes per sales email are the group's own.  A rate
    over nothing is null, and so are costs that need it.

    The sales emails a lead received are the difference of two running counts
    at the ends of its stay, so leads are never paired with emails.
    """
    last = F.lit(until)
    year_ago = F.add_months(last, -12)
    sales = campaigns.where(
        (F.col("email_type") == "sales") & (F.col("sent_on") > year_ago) & (F.col("sent_on") <= last)
    ).select("campaign_id", "sent_on")
    days = sales.sparkSession.range(1).select(F.explode(F.sequence(year_ago, last)).alias("day"))
    per_day = sales.groupBy(F.col("sent_on").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.orderBy("day")  # one row per day of a year
    sent = days.join(per_day, "day", "left").select("day", F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("sent"))
    joined, left = F.col("optin_time").cast("date"), F.col("left_on")
    stays = (
        leads.select("mailchimp_id", *by, "optin_time", "made_purchase")
        .join(leaving_dates(unsubscribes), "mailchimp_id", "left")
        .withColumn("_from", F.least(F.greatest(F.date_sub(joined, 1), year_ago), last))
        .withColumn("_to", F.greatest(F.least(left, last), year_ago))
    )

    def listed(day: Column) -> Column:
        return (F.col("optin_time").isNull() | (joined <= day)) & (left.isNull() | (left >= day))

    used = unsubscribes.select("mailchimp_id", "campaign_id").distinct().join(sales, "campaign_id")
    lost = stays.join(used, "mailchimp_id").where(listed(F.col("sent_on"))).groupBy("mailchimp_id").agg(
        F.count(F.lit(1)).alias("lost")
    )
    received = F.greatest(F.col("_sent_to") - F.col("_sent_from"), F.lit(0))
    groups = (
        stays.join(sent.select(F.col("day").alias("_from"), F.col("sent").alias("_sent_from")), "_from", "left")
        .join(sent.select(F.col("day").alias("_to"), F.col("sent").alias("_sent_to")), "_to", "left")
        .join(lost, "mailchimp_id", "left")
        .groupBy(*by)
        .agg(
            F.count(F.when(listed(last), 1)).alias("email_list_size"),
            F.count(F.when(listed(year_ago), 1)).alias("_year_ago"),
            F.avg(F.col("made_purchase").cast("double")).alias("customer_conversion_rate"),
            F.sum(received).alias("_received"),
            F.sum(F.coalesce("lost", F.lit(0))).alias("_lost"),
        )
    )
    size, growth = F.col("email_list_size"), F.col("email_list_growth_rate")
    conversion = F.col("customer_conversion_rate")
    return (
        groups.withColumn("sales_emails_per_month", F.lit(sales.count() / 12))
        .withColumn("email_list_growth_rate", F.pow(ratio(size.cast("double"), F.col("_year_ago").cast("double")), F.lit(1 / 12)) - 1)
        .withColumn("unsub_rate_per_sales_email", ratio(F.col("_lost").cast("double"), F.col("_received").cast("double")))
        .withColumn("period", F.explode(F.sequence(F.lit(0), F.lit(PERIODS - 1))))
        .withColumn(
            "cost_no_growth",
            size * F.col("unsub_rate_per_sales_email") * F.col("sales_emails_per_month") * conversion * conversion * CUSTOMER_VALUE,
        )
        .select(
            *by,
            "period",
            "email_list_size",
            "email_list_growth_rate",
            "sales_emails_per_month",
            "unsub_rate_per_sales_email",
            "customer_conversion_rate",
            "cost_no_growth",
            (F.col("cost_no_growth") * F.pow(1 + growth, "period")).alias("cost_with_growth"),
        )
    )
