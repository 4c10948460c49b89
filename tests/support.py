"""Helpers shared by the tests: expected-result SQL in DuckDB and row comparison."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

from leadlens.sources.schemas import CRM_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(source_dir: str, sql: str) -> list[tuple]:
    """Run expected-result SQL in DuckDB over the raw tables of a folder, registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*CRM_TABLES, "email_campaigns", "unsubscribes"):
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, expected_rows, ordered: bool = False, rel: float = 1e-9):
    """Compare a DataFrame with expected rows, as a multiset unless ``ordered``."""
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got_n = [tuple(_norm(v) for v in r) for r in got]
        exp_n = [tuple(_norm(v) for v in r) for r in expected_rows]
    else:
        got_n, exp_n = normalise(got), normalise(expected_rows)
    assert len(got_n) == len(exp_n), f"{len(got_n)} rows, expected {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (int, float)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
