"""Physical plan properties that keep the jobs scalable, read from ``explain`` output."""

from __future__ import annotations

import contextlib
import io

import pytest

from leadlens.plans import cost_jobs, lead_jobs, sales_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tags_are_counted_before_the_join(spark, sf001):
    plan = plan_text(lead_jobs.leads_of(spark, sf001))
    assert "partial_count(tag" in plan
    assert plan.index("partial_count(tag") < plan.rindex("Join")


def test_buyer_join_keeps_the_null_spread_key(spark, sf001, no_broadcast):
    plan = plan_text(lead_jobs.leads_of(spark, sf001))
    assert "SortMergeJoin" in plan
    keys = [line for line in plan.splitlines() if line.startswith("Left keys [2]")]
    assert any("user_email" in line and "_spread" in line for line in keys)


def test_sweeps_and_grids_need_no_join(spark, sf001):
    for df in (cost_jobs.segment_cost_sweep(spark, sf001), cost_jobs.segment_cost_grid_sweep(spark, sf001),
               cost_jobs.segment_cost_totals(spark, sf001)):
        assert "Join" not in plan_text(df)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(sales_jobs.sales_by_region(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("product" not in line and "sales_date" not in line for line in schemas)
