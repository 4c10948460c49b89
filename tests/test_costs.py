"""Cost jobs: expected-result SQL (month-by-month sums) and parity values of the cost model."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_root, duck
from leadlens.operators import costs
from leadlens.plans import cost_jobs as C

CASES = [
    ("segment_cost_projection", C.segment_cost_projection, C.SEGMENT_COST_PROJECTION_SQL),
    ("segment_cost_totals", C.segment_cost_totals, C.SEGMENT_COST_TOTALS_SQL),
    ("segment_cost_single_conversion", C.segment_cost_single_conversion, C.SEGMENT_COST_SINGLE_CONVERSION_SQL),
    ("segment_growth_uplift", C.segment_growth_uplift, C.SEGMENT_GROWTH_UPLIFT_SQL),
    ("segment_revenue_at_risk", C.segment_revenue_at_risk, C.SEGMENT_REVENUE_AT_RISK_SQL),
    ("segment_cost_sweep", C.segment_cost_sweep, C.SEGMENT_COST_SWEEP_SQL),
    ("segment_cost_matrix", C.segment_cost_matrix, C.SEGMENT_COST_MATRIX_SQL),
    ("segment_cost_grid_sweep", C.segment_cost_grid_sweep, C.SEGMENT_COST_GRID_SWEEP_SQL),
    ("unsub_reduction_what_if", C.unsub_reduction_what_if, C.UNSUB_REDUCTION_WHAT_IF_SQL),
    ("country_segment_costs", C.country_segment_costs, C.COUNTRY_SEGMENT_COSTS_SQL),
    ("cohort_segment_costs", C.cohort_segment_costs, C.COHORT_SEGMENT_COSTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, job, sql, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, source), duck(source, sql), rel=1e-9)


SEGMENT_SCHEMA = (
    "segment_id bigint, email_list_size double, email_list_growth_rate double, sales_emails_per_month int, "
    "unsub_rate_per_sales_email double, customer_conversion_rate double, average_customer_value double, "
    "n_periods int"
)


def one_segment(spark, L=None, g=None, e=None, u=None, c=None, V=None, n=None):
    return spark.createDataFrame([(1, L, g, e, u, c, V, n)], SEGMENT_SCHEMA)


# Totals worked out from the cost formulas (conversion applied twice), rounded to 4 places.
PARITY = [
    (dict(), 150000.0, 182524.5205),
    (dict(L=200000.0, g=0.10, e=12, u=0.01, c=0.07, V=4000.0), 5644800.0, 10059167.0841),
    (dict(g=0.10, c=0.10), 600000.0, 1069214.1884),
    (dict(g=0.0, c=0.04), 96000.0, 96000.0),
    (dict(g=0.35, c=0.05), 150000.0, 1273007.0739),
    (dict(L=150000.0, g=0.02, c=0.06), 324000.0, 362126.4227),
    (dict(g=0.01, c=0.04), 96000.0, 101460.0241),
]


@pytest.mark.parametrize("params,no_growth,with_growth", PARITY)
def test_total_parity(spark, params, no_growth, with_growth):
    row = costs.total_costs(one_segment(spark, **params)).collect()[0]
    assert row.cost_no_growth == pytest.approx(no_growth, abs=1e-4)
    assert row.cost_with_growth == pytest.approx(with_growth, abs=1e-4)
    summed = costs.sum_projection(costs.project_costs(one_segment(spark, **params))).collect()[0]
    assert summed.cost_with_growth == pytest.approx(row.cost_with_growth, rel=1e-12)


def test_projection_defaults(spark):
    rows = {r.period: r for r in costs.project_costs(one_segment(spark)).collect()}
    assert sorted(rows) == list(range(12))
    assert rows[0].email_list_size_with_growth == pytest.approx(100000.0)
    assert rows[0].lost_customers_no_growth == pytest.approx(125.0)
    assert rows[0].cost_with_growth == pytest.approx(12500.0)
    assert rows[11].email_list_size_with_growth == pytest.approx(145996.9717, abs=1e-4)
    assert rows[11].lost_customers_with_growth == pytest.approx(182.4962, abs=1e-4)
    assert rows[11].cost_with_growth == pytest.approx(18249.6215, abs=1e-4)


def test_zero_and_negative_horizons(spark):
    for n in (0, -3):
        seg = one_segment(spark, n=n)
        assert costs.project_costs(seg).count() == 0
        row = costs.total_costs(seg).collect()[0]
        assert (row.cost_no_growth, row.cost_with_growth) == (0.0, 0.0)
        assert costs.growth_uplift(seg).collect()[0].cost_increase_percent is None


def test_uplift_revenue_single_conversion_and_what_if(spark):
    seg = one_segment(spark)
    assert costs.growth_uplift(seg).collect()[0].cost_increase_percent == pytest.approx(0.21683014, abs=1e-8)
    risk = costs.revenue_at_risk(seg).collect()[0]
    assert (risk.lost_customers, risk.monthly_lost_revenue, risk.annual_lost_revenue) == pytest.approx(
        (125.0, 250000.0, 3000000.0)
    )
    once = costs.total_costs(seg, conversion_twice=False).collect()[0]
    assert (once.cost_no_growth, once.cost_with_growth) == pytest.approx((3000000.0, 3650490.4096), abs=1e-4)
    what_if = costs.unsub_reduction_what_if(seg).collect()[0]
    assert (what_if.cost_with_growth_current, what_if.cost_with_growth_target, what_if.savings) == pytest.approx(
        (182524.5205, 62058.3370, 120466.1835), abs=1e-4
    )


def test_matrix_defaults(spark):
    rows = {r.email_list_monthly_growth_rate: r for r in costs.cost_matrix(one_segment(spark)).collect()}
    assert (rows[0.35].conv_0_04, rows[0.35].conv_0_05, rows[0.35].conv_0_06) == pytest.approx(
        (814724.5273, 1273007.0739, 1833130.1865), abs=1e-4
    )
    assert (rows[0.0].conv_0_04, rows[0.0].conv_0_05, rows[0.0].conv_0_06) == pytest.approx((96000.0, 150000.0, 216000.0))


def test_sweep_equals_totals_of_each_scenario(spark):
    seg = one_segment(spark, L=150000.0, e=7, V=1500.0, n=18)
    for r in costs.sweep_costs(seg).collect():
        single = one_segment(spark, L=150000.0, e=7, V=1500.0, n=18, g=r.email_list_monthly_growth_rate,
                             c=r.customer_conversion_rate)
        t = costs.total_costs(single).collect()[0]
        assert (r.cost_no_growth, r.cost_with_growth) == pytest.approx((t.cost_no_growth, t.cost_with_growth), rel=1e-12)


def test_grid_shape_and_axes(spark):
    grid = costs.grid_sweep(one_segment(spark), steps=5)
    rows = grid.collect()
    assert len(rows) == 25
    assert sorted({r.email_list_monthly_growth_rate for r in rows}) == pytest.approx([0.0, 0.025, 0.05, 0.075, 0.10])
    assert all(r.cost_no_growth == 0.0 and r.cost_with_growth == 0.0 for r in rows if r.c_index == 0)
