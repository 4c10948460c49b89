from __future__ import annotations

import numpy as np
import pytest

from leadlens.llm.vectors import _sign_keys, near_duplicate_vectors, planes_and_tables


def plain(rows) -> dict:
    """All cosines at once."""
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    group, links = {i: i for i, _ in rows}, {i: 0 for i, _ in rows}
    names = list(usable)
    unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in names])
    linked = unit @ unit.T >= 0.95
    for k, i in enumerate(names):
        links[i] = int(linked[k].sum()) - 1
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(names):
            least = min(group[names[x]] for x in np.flatnonzero(linked[k]))
            changed |= least != group[i]
            group[i] = least
    return {i: (links[i], group[i], group[i] == i) for i, _ in rows}


@pytest.mark.parametrize("block", [7, 1024])
def test_matches_all_cosines(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.12 * rng.standard_normal(16)).tolist()) for i in range(200)]
    rows += [(300 + i, rows[3][1]) for i in range(40)]
    rows += [(400, None), (401, [0.0] * 16), (402, [0.0] * 16), (403, [float("nan")] + [1.0] * 15), (404, [None] + [1.0] * 15), (405, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table, tables=60, planes=8, block=block).collect()}
    assert got == plain(rows)


def test_default_tables_find_nearly_all_links(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    expected, got = plain(rows), {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}
    assert sum(r[0] for r in got.values()) >= 0.98 * sum(r[0] for r in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert near_duplicate_vectors(table.where("false")).count() == 0


def test_more_rows_get_more_planes_at_the_same_recall():
    assert planes_and_tables(0, 0.95) == planes_and_tables(1 << 20, 0.95) == (12, 20)
    planes, tables = planes_and_tables(1 << 25, 0.95)
    assert planes == 17
    rng = np.random.default_rng(3)
    a = rng.standard_normal((4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.standard_normal((4000, 64))
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = (_sign_keys(a, tables, planes) == _sign_keys(b, tables, planes)).any(1)
    assert met.mean() >= 0.99
