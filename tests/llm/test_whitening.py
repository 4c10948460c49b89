from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm.whitening import embedding_whitening, pivoted_cholesky, rotated_columns, whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


def exact(rows) -> tuple[np.ndarray, list[int]]:
    """Covariance and squared distances times n ** 2 with fractions."""
    x = [[int(np.floor(c * 1024)) + 100000 for c in v] for v in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = [[n * a - s for a, s in zip(v, sums)] for v in x]
    matrix = [[float(Fraction(sum(v[i] * v[j] for v in centred), n**3)) for j in range(len(sums))] for i in range(len(sums))]
    return np.array(matrix), [sum(a * a for a in v) for v in centred]


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_matches_exact_arithmetic(spark, scale):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((60, 12)) @ np.diag(scale * 0.5 ** np.arange(12))).tolist() + [[scale] * 12] * 5
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    odd = [(90, None, None), (91, [], None), (92, [None] + [1.0] * 11, None), (93, [float("nan")] * 12, None), (94, [float("inf")] * 12, None), (95, [1.0], None)]
    got = {r["vec_id"]: r for r in whiten(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    matrix, deviations = exact(vectors)
    assert [int(got[i]["deviation"]) for i in range(65)] == deviations and len(got) == 65
    values = np.linalg.eigvalsh(matrix)[::-1]
    assert got[0]["explained"] == pytest.approx(values[:8] / matrix.trace(), rel=1e-10)
    whitened = np.array([got[i]["whitened"] for i in range(65)])
    assert np.abs(whitened.T @ whitened / 65 - np.eye(8)).max() < 1e-9
    assert got[0]["identity_error"] < 1e-9 and got[0]["n"] == 65


def test_factor_and_rotation_recover_a_matrix_of_low_rank():
    rng = np.random.default_rng(2)
    half = rng.standard_normal((9, 5))
    factor = pivoted_cholesky(half @ half.T)
    assert factor.shape == (9, 5)
    columns = rotated_columns(factor)
    assert np.allclose(columns @ columns.T, half @ half.T)
    products = columns.T @ columns
    assert np.abs(products - np.diag(products.diagonal())).max() < 1e-10


def test_fewer_dimensions_and_no_rows(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], "") for i in range(4)], SCHEMA)
    assert all(len(r["whitened"]) == 1 for r in whiten(line).collect())
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(3)], SCHEMA)
    assert whiten(same).count() == whiten(same.where("false")).count() == 0


def test_every_embedding_of_a_source(spark, sf0001):
    rows = embedding_whitening(spark, sf0001)
    n = spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert rows.count() == 8 * n
    assert rows.agg(F.max("identity_error")).first()[0] < 1e-9
