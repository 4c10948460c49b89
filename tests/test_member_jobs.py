"""Member jobs against their expected-result SQL, on regular and on odd tables."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_root, duck
from leadlens.plans import member_jobs as M


@pytest.mark.parametrize("job,sql", [
    (M.list_growth_by_month, M.LIST_GROWTH_SQL),
    (M.purchase_email_repairs, M.EMAIL_REPAIRS_SQL),
    (M.purchase_event_attribution, M.EVENT_ATTRIBUTION_SQL),
    (M.segment_costs_from_leads, M.SEGMENT_COSTS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_member_jobs_match_expected_sql(spark, job, sql, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, source), duck(source, sql), rel=1e-7)


def test_costs_take_any_grouping(spark, sf0001):
    assert M.segment_costs_from_leads(spark, sf0001, by=["made_purchase"]).count() == 24
