"""Source listing, validated raw reads and scoring-request validation."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_root, duck
from leadlens.plans import source_jobs as S
from leadlens.sources.schemas import CRM_TABLES
from leadlens.sources.tables import UnknownTableError, read_table_as_stored


def test_listing_names_exactly_the_crm_tables(spark, sf001):
    names = [r.table_name for r in S.table_listing(spark, sf001).collect()]
    assert sorted(names) == sorted(CRM_TABLES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_read_is_the_table_as_stored(spark, folder):
    source = os.path.join(data_root(), folder)
    df = S.raw_table_read(spark, source)
    assert [f.simpleString() for f in df.schema.fields] == [
        "product_id:bigint", "product_name:string", "product_type:string", "unit_price:double"
    ]
    assert_same_rows(df, duck(source, S.RAW_TABLE_READ_SQL))


@pytest.mark.parametrize(
    "name", ["products; DROP TABLE products", "customer", "../sf0.1/products", "", "Products", "no_such_table"]
)
def test_raw_read_rejects_other_names(spark, sf001, name):
    with pytest.raises(UnknownTableError):
        read_table_as_stored(spark, sf001, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_validation_matches_expected_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(S.scoring_request_validation(spark, source), duck(source, S.SCORING_REQUEST_VALIDATION_SQL))


def test_request_rating_rules(spark):
    from leadlens.operators.requests import parse_requests

    # Made-up requests covering every rating form.
    texts = ["4", " 3 ", "4.0", "", None, "five", "n/a", "9", "-1", "4,0", "5.00", "  "]
    rows = [(i, None, t, "us") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, member_rating string, country_code string")
    got = {r.request_id: (r.member_rating, r.status) for r in parse_requests(df).collect()}
    assert [got[i] for i in range(len(texts))] == [
        (4, "ok"), (3, "ok"), (4, "ok"), (None, "ok"), (None, "ok"), (None, "invalid_rating"),
        (None, "invalid_rating"), (None, "invalid_rating"), (None, "invalid_rating"), (None, "invalid_rating"),
        (None, "invalid_rating"), (None, "ok"),
    ]


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from leadlens.__main__ import jobs, main

    assert {"country_conversion_pareto", "segment_cost_grid_sweep", "lead_scores"} <= set(jobs())
    out = str(tmp_path / "pareto")
    assert main(["purchase_rate", sf0001, out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 1


def test_csv_table_reader_infers_or_declares_types(spark, tmp_path):
    from leadlens.sources.csv_files import read_csv_table

    path = tmp_path / "sales.csv"
    # Made-up sales rows in the dashboard's CSV layout.
    path.write_text('sales_date,sales_amount,region,product\r\n2023-01-01,100,North,"Product A"\r\n2023-01-02,250,South,"Product, B"\r\n')
    inferred = read_csv_table(spark, str(path))
    assert dict(inferred.dtypes)["sales_amount"] in ("int", "bigint")
    declared = read_csv_table(spark, str(path), "sales_date date, sales_amount bigint, region string, product string")
    assert [r.product for r in declared.orderBy("sales_date").collect()] == ["Product A", "Product, B"]


@pytest.mark.parametrize("name", ["subscribers; DROP TABLE x", "(SELECT 1)", "a b", ""])
def test_jdbc_reader_refuses_sql_in_names(spark, name):
    from leadlens.sources.jdbc import read_in_id_ranges

    # No connection is attempted: the names are checked first.
    with pytest.raises(ValueError, match="not a plain table or column name"):
        read_in_id_ranges(spark, "jdbc:none://unused", name)
    with pytest.raises(ValueError, match="not a plain table or column name"):
        read_in_id_ranges(spark, "jdbc:none://unused", "subscribers", column=name)
