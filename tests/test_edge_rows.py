"""Lead jobs on six made-up subscribers covering nulls, repeats, orphans, a shared email and ties."""

from __future__ import annotations

import pytest

from leadlens.operators import kpis, leads
from leadlens.sources.tables import MissingColumnsError

SUBSCRIBERS = "mailchimp_id bigint, user_email string, member_rating double, optin_time string, country_code string"
TAGS = "mailchimp_id bigint, tag string, tagged_at timestamp"
PURCHASES = "user_email string, product_id bigint, purchased_at string"


@pytest.fixture(scope="module")
def edge(spark):
    # Made-up rows: a null email on both sides, a shared email (ids 1 and 6), a case
    # mismatch ('E@x.test' against 'e@x.test'), a null rating and an orphan tag (id 99).
    subscribers = spark.createDataFrame(
        [
            (1, "a@x.test", 5.0, "2020-01-01", "us"),
            (2, "b@x.test", 2.0, "2020-01-02", "us"),
            (3, "c@x.test", 4.0, "2020-01-03", "de"),
            (4, None, 1.0, "2020-01-04", "de"),
            (5, "E@x.test", 3.0, None, None),
            (6, "a@x.test", None, "2020-01-06", None),
        ],
        SUBSCRIBERS,
    )
    tags = spark.createDataFrame(
        [(1, "lab", None), (1, "lab", None), (1, "web", None), (2, None, None), (3, "web", None), (99, "lab", None)],
        TAGS,
    )
    purchases = spark.createDataFrame(
        [
            ("a@x.test", 10, "2020-02-01"),
            ("a@x.test", 11, "2020-02-02"),
            ("c@x.test", 10, "2020-02-03"),
            ("e@x.test", 10, "2020-02-04"),
            (None, 12, "2020-02-05"),
        ],
        PURCHASES,
    )
    return subscribers, tags, purchases


def test_lead_flags_and_counts(edge):
    table = {r.mailchimp_id: (r.tag_count, r.made_purchase) for r in leads.build_leads(*edge).collect()}
    assert [table[i] for i in range(1, 7)] == [(3, 1), (0, 0), (1, 1), (0, 0), (0, 0), (0, 1)]


def test_pareto_ties_break_by_key_nulls_last(edge):
    rows = kpis.conversion_pareto(leads.build_leads(*edge)).collect()
    assert [r.country_code for r in rows] == ["de", "us", None]
    assert [round(r.cumulative_purchase_rate, 4) for r in rows] == [33.3333, 66.6667, 100.0]
    assert [r.position for r in rows] == [1, 2, 3]


def test_pairs_frequencies_rates_and_engagement(edge):
    subscribers, tags, purchases = edge
    assert leads.subscriber_purchases(subscribers, purchases).count() == 5
    assert {r.tag: r.n for r in kpis.tag_frequency(tags).collect()} == {"lab": 3, "web": 2, None: 0}
    rate = kpis.purchase_rate(leads.build_leads(*edge)).collect()[0]
    assert (rate.total_purchases, rate.total_subscribers, rate.purchase_rate) == (3, 6, 50.0)
    engagement = {r.made_purchase: r for r in kpis.engagement_by_outcome(leads.build_leads(*edge)).collect()}
    assert (engagement[0].mean_tag_count, engagement[0].median_tag_count, engagement[0]["count"]) == (0.0, 0.0, 3)
    assert engagement[1].mean_tag_count == pytest.approx(4 / 3)
    assert (engagement[1].median_tag_count, engagement[1]["count"]) == (1.0, 3)
    assert sorted(r.user_email for r in leads.buyer_emails(purchases).collect()) == ["a@x.test", "c@x.test", "e@x.test"]


def test_empty_inputs_give_empty_or_zero_results(spark):
    subscribers = spark.createDataFrame([], SUBSCRIBERS)
    tags = spark.createDataFrame([], TAGS)
    purchases = spark.createDataFrame([], PURCHASES)
    built = leads.build_leads(subscribers, tags, purchases)
    assert built.count() == 0
    rate = kpis.purchase_rate(built).collect()[0]
    assert (rate.total_purchases, rate.total_subscribers, rate.purchase_rate) == (0, 0, None)
    assert kpis.conversion_pareto(built).count() == 0


def test_missing_required_column_is_named(spark, edge):
    subscribers, tags, purchases = edge
    with pytest.raises(MissingColumnsError, match="optin_time"):
        leads.build_leads(subscribers.drop("optin_time"), tags, purchases)
    with pytest.raises(MissingColumnsError, match="tag"):
        leads.build_leads(subscribers, tags.drop("tag"), purchases)
