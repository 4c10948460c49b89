"""Sales jobs against expected-result SQL, plus properties of the seeded sample and the report."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_root, duck
from leadlens.operators import sales
from leadlens.plans import sales_jobs as S

CASES = [
    ("sales_over_time", S.sales_over_time, S.SALES_OVER_TIME_SQL, True),
    ("sales_raw_series", S.sales_raw_series, S.SALES_RAW_SERIES_SQL, False),
    ("sales_by_product", S.sales_by_product, S.SALES_BY_PRODUCT_SQL, True),
    ("sales_by_region", S.sales_by_region, S.SALES_BY_REGION_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, job, sql, ordered, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, source), duck(source, sql), ordered=ordered)


def test_sample_is_reproducible_and_partition_independent(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "sales_log.parquet"))
    a = sorted(map(tuple, sales.sample_rows(df, 10, seed=7).collect()), key=str)
    b = sorted(map(tuple, sales.sample_rows(df.repartition(13), 10, seed=7).collect()), key=str)
    c = sorted(map(tuple, sales.sample_rows(df, 10, seed=8).collect()), key=str)
    assert a == b and len(a) == 10
    assert a != c
    everything = [tuple(r) for r in df.collect()]
    for row in a:
        assert a.count(row) <= everything.count(row)


def test_sample_of_a_short_table_returns_all_rows(spark):
    # Made-up rows for the test, one of them repeated.
    rows = [("2023-01-01", 5), ("2023-01-01", 5), ("2023-01-02", None)]
    df = spark.createDataFrame(rows, "d string, a int")
    assert sorted(map(tuple, sales.sample_rows(df, 10).collect()), key=str) == sorted(rows, key=str)


def test_report_skips_parts_without_their_columns(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "sales_log.parquet")).drop("region")
    parts = sales.sales_report(df)
    assert set(parts) == {"sample", "sales_over_time", "sales_by_product"}
    assert sales.missing_report_parts(df.columns) == {"sales_by_region": ["region"]}


def test_copies_of_a_row_have_their_own_chance(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "product string")
    drawn = [sales.sample_rows(df, 1, seed=s).first()[0] for s in range(90)]
    assert 15 <= drawn.count("b") <= 45  # 30 are due
    assert sorted(r[0] for r in sales.sample_rows(df, 5).collect()) == ["a", "a", "b"]


def test_ruling_rows_out_changes_no_sample(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "sales_log.parquet"))
    heavy = df.unionByName(df.limit(3).crossJoin(spark.range(2000)).drop("id"))
    for seed in range(3):
        # With a single bucket nothing can be ruled out.
        whole = sales.sample_rows(heavy, 10, seed, buckets=1).collect()
        assert sales.sample_rows(heavy, 10, seed).collect() == whole
    left = sales._possible_draws(df, 10, 1, 1 << 16).count()
    assert 10 <= left < df.count() / 50
