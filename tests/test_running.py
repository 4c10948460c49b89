"""Running sums over ranges equal those of one sorted list; days don't hang on the session's time zone."""

from __future__ import annotations

import random

import pytest

from support import assert_same_rows, duck
from leadlens.operators.evaluation import rank_auc, score_threshold_table
from leadlens.operators.running import with_running_sums
from leadlens.plans import member_jobs


@pytest.mark.parametrize("rows_per_range", [7, 100, 10**6])
def test_sums_match_a_sorted_list(spark, rows_per_range):
    rng = random.Random(2)
    rows = [(rng.choice([None, *range(40)]), rng.randrange(5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score int, n bigint")
    for r in with_running_sums(df, "score", ["n"], rows_per_range).collect():
        low = -1 if r.score is None else r.score
        assert r.n_so_far == sum(n for s, n in rows if (-1 if s is None else s) >= low)
        assert r.n_in_all == sum(n for _, n in rows)
    assert with_running_sums(df.where("false"), "score", ["n"], rows_per_range).count() == 0


def test_no_window_without_a_key(spark):
    scored = spark.range(1000).selectExpr("rand(1) AS prediction_score_1", "CAST(id % 7 = 0 AS INT) AS made_purchase")
    table = score_threshold_table(scored)
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and "[_range#" in plan
    last = table.collect()[-1]
    assert (last.cumulative_lead_share, last.cumulative_buyer_share) == (1.0, 1.0)
    rows = sorted(map(tuple, scored.collect()))
    wins = sum(sum(1 - b for _, b in rows[:i]) for i, (_, bought) in enumerate(rows) if bought)
    found = rank_auc(scored, "prediction_score_1", "made_purchase").first()
    assert found.auc == pytest.approx(wins / (found.positives * found.negatives))


def test_events_are_credited_by_utc_day(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(member_jobs.purchase_event_attribution(spark, sf0001), duck(sf0001, member_jobs.EVENT_ATTRIBUTION_SQL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
