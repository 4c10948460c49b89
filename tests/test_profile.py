"""Profiles of the lead table against expected-result SQL, and bounds of the approximate forms."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck
from leadlens.operators.profile import associations, table_preview
from leadlens.operators.quantiles import exact_quantiles
from leadlens.plans import profile_jobs as P

CASES = [
    ("profile_columns", P.profile_columns, P.PROFILE_COLUMNS_SQL),
    ("profile_numeric", P.profile_numeric, P.PROFILE_NUMERIC_SQL),
    ("profile_top_values", P.profile_top_values, P.PROFILE_TOP_VALUES_SQL),
    ("profile_histograms", P.profile_histograms, P.PROFILE_HISTOGRAMS_SQL),
    ("profile_target", P.profile_target, P.PROFILE_TARGET_SQL),
    ("profile_associations", P.profile_associations, P.PROFILE_ASSOCIATIONS_SQL),
    ("duplicate_row_counts", P.duplicate_row_counts, P.DUPLICATE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, job, sql, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, source), duck(source, sql), rel=1e-7)


def test_distinct_estimates_within_bounds(spark, sf001):
    exact = {r.column_name: r.distinct_count for r in P.profile_columns(spark, sf001).collect()}
    approx = {r.column_name: r.distinct_count for r in P.profile_distinct_approx(spark, sf001).collect()}
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.05 * n


def test_approximate_quartiles_within_rank_bound(spark, sf001):
    approx = {r.column_name: r for r in P.profile_numeric_approx(spark, sf001).collect()}
    values = {c: sorted(v for (v,) in duck(sf001, P.LEADS_SQL + f"SELECT {c} FROM leads WHERE {c} IS NOT NULL"))
              for c in P.NUMERIC_PROFILE}
    for c, vals in values.items():
        n = len(vals)
        for q, got in ((0.25, approx[c].p25), (0.5, approx[c].p50), (0.75, approx[c].p75)):
            assert got in vals
            target = q * (n - 1)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_preview_lists_every_column(spark, sf001):
    rows = P.table_preview(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in rows] == ["mailchimp_id", "user_email", "member_rating", "optin_time",
                                             "country_code", "tag_count", "made_purchase"]
    assert rows[2].data_type == "tinyint" and rows[0].row_count == 15001
    assert all(len(r.examples.split(", ")) <= 5 for r in rows)


def test_uncertainty_between_categories(spark):
    # Made-up categories: b copies a, c is independent of a, d is constant.
    rows = [(x, x, y, "k", 1.0) for x in ("p", "q", None) for y in ("u", "v")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, n double")
    got = {(r.col_a, r.col_b): r for r in associations(df, numeric=[], categorical=["c", "a", "b", "d"]).collect()}
    assert {r.kind for r in got.values()} == {"uncertainty"} and len(got) == 6
    assert got["a", "b"].value == pytest.approx(1.0)
    assert got["a", "c"].value == pytest.approx(0.0, abs=1e-12)
    assert got["a", "d"].value == pytest.approx(0.0, abs=1e-12)
    constant = df.select("d", F.col("d").alias("e"), "n")
    assert [r.value for r in associations(constant, ["n"], ["d", "e"]).collect()] == [None, None, None]
    assert [r.value for r in associations(df.limit(0), ["n"], ["a", "b"]).collect()] == [None, None, None]


def test_associations_read_the_table_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for b in batches:
            reads.add(len(b))
            yield b

    # Made-up rows with nulls in every column.
    rows = [(None if i % 7 == 0 else i % 3, None if i % 5 == 0 else i * i, "ab"[i % 2], "xyz"[i % 3]) for i in range(60)]
    df = spark.createDataFrame(rows, "p int, q int, a string, b string")
    counted = df.mapInPandas(count_rows, df.schema)
    got = {(r.col_a, r.col_b): r.value for r in associations(counted, ["p", "q"], ["a", "b"]).collect()}
    assert reads.value == len(rows) and len(got) == 6
    both = [(p, q) for p, q, _, _ in rows if p is not None and q is not None]
    assert got["p", "q"] == pytest.approx(np.corrcoef(np.array(both).T)[0, 1])


def test_exact_quantiles_of_many_values(spark):
    rng = np.random.default_rng(5)
    # Made-up values: spread over many magnitudes, heavily tied, and two far ends with a gap at the median.
    wide = np.exp(rng.normal(0, 40, 20_000))
    tied = np.where(rng.random(20_000) < 0.6, 7.0, rng.normal(7, 1, 20_000))
    ends = np.r_[rng.random(10_000), 1e6 + rng.random(10_000)]
    df = spark.createDataFrame(pd.DataFrame({"wide": wide, "tied": tied, "ends": ends}))
    df = df.withColumn("none", F.lit(None).cast("double")).unionByName(df.limit(1).select(*[F.lit(None).cast("double").alias(c) for c in ("wide", "tied", "ends", "none")]))
    points = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["wide", "tied", "ends", "none"], points, max_values=50, accuracy=200)
    for name, values in (("wide", wide), ("tied", tied), ("ends", ends)):
        assert got[name] == pytest.approx(list(np.quantile(values, points)), rel=1e-12), name
    assert got["none"] == [None] * len(points)


def test_preview_finds_examples_past_null_rows(spark):
    df = spark.range(1000).select("id", F.when(F.col("id") >= 990, F.col("id")).alias("a.late"))
    rows = table_preview(df, examples=3).collect()
    assert [len(r.examples.split(", ")) for r in rows] == [3, 3]
