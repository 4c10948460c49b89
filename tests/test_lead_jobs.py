"""Lead table and conversion KPIs against their expected-result SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck
from leadlens.plans import lead_jobs as J

CASES = [
    ("lead_table_build", J.lead_table_build, J.LEAD_TABLE_SQL),
    ("lead_table_rejects", J.lead_table_rejects, J.LEAD_TABLE_REJECTS_SQL),
    ("country_conversion_pareto", J.country_conversion_pareto, J.COUNTRY_CONVERSION_PARETO_SQL),
    ("purchase_rate", J.purchase_rate, J.PURCHASE_RATE_SQL),
    ("tag_frequency", J.tag_frequency, J.TAG_FREQUENCY_SQL),
    ("engagement_by_outcome", J.engagement_by_outcome, J.ENGAGEMENT_BY_OUTCOME_SQL),
    ("conversion_by_rating", J.conversion_by_rating, J.CONVERSION_BY_RATING_SQL),
    ("conversion_by_optin_month", J.conversion_by_optin_month, J.CONVERSION_BY_OPTIN_MONTH_SQL),
    ("conversion_by_tag_count", J.conversion_by_tag_count, J.CONVERSION_BY_TAG_COUNT_SQL),
    ("conversion_by_tag", J.conversion_by_tag, J.CONVERSION_BY_TAG_SQL),
    ("tag_conversion_lift", J.tag_conversion_lift, J.TAG_CONVERSION_LIFT_SQL),
    ("typed_subscribers", J.typed_subscribers, J.TYPED_SUBSCRIBERS_SQL),
    ("typed_tags", J.typed_tags, J.TYPED_TAGS_SQL),
    ("typed_purchases", J.typed_purchases, J.TYPED_PURCHASES_SQL),
    ("typed_products", J.typed_products, J.TYPED_PRODUCTS_SQL),
    ("typed_web_traffic", J.typed_web_traffic, J.TYPED_WEB_TRAFFIC_SQL),
    ("tag_counts", J.tag_counts, J.TAG_COUNTS_SQL),
    ("buyer_emails", J.buyer_emails, J.BUYER_EMAILS_SQL),
    ("subscriber_purchases", J.subscriber_purchases, J.SUBSCRIBER_PURCHASES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, job, sql, folder):
    import os

    from support import data_root

    source = os.path.join(data_root(), folder)
    ordered = name == "country_conversion_pareto"
    assert_same_rows(job(spark, source), duck(source, sql), ordered=ordered)


def test_approximate_counts_stay_within_bounds(spark, sf001):
    from leadlens.plans.lead_jobs import LEADS_SQL

    row = J.approx_buyer_count(spark, sf001).collect()[0]
    exact_buyers = duck(sf001, "SELECT COUNT(DISTINCT user_email) FROM purchases")[0][0]
    exact_list = duck(sf001, "SELECT COUNT(DISTINCT user_email) FROM subscribers")[0][0]
    for got, exact in ((row.buyer_emails, exact_buyers), (row.list_emails, exact_list)):
        assert got == exact if exact < 100 else abs(got - exact) <= 0.05 * exact
    approx = {r.made_purchase: r for r in J.approx_engagement_by_outcome(spark, sf001).collect()}
    for flag, r in approx.items():
        values = sorted(v for (v,) in duck(sf001, LEADS_SQL + f"SELECT tag_count FROM leads WHERE made_purchase = {flag}"))
        n = len(values)
        assert r["count"] == n and r.median_tag_count in values
        ranks = [i for i, v in enumerate(values) if v == r.median_tag_count]
        assert min(abs(i - (n - 1) / 2) for i in ranks) <= 0.01 * n + 0.5
