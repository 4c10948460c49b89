"""Whitened principal components of embeddings: exact integer sums, pivoted Cholesky, then one-sided Jacobi."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import read_table, staged

#: Entries count in steps of 1 / SCALE, moved up by SHIFT.
SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
#: Entries beyond this size, in steps, count as this size; it keeps the digits below exact.
_LARGEST = 1 << 38
_DIGIT = 20
#: Products of two digits, summed over so many rows, stay below 2 ** 53 and so are exact in double precision.
_ROWS_AT_ONCE = 4096
_BLOCKS_PER_SUM = 1000


@dataclass(frozen=True)
class Whitening:
    """Where vectors are centred, their components as columns, and each component's eigenvalue and share of the variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The mean rounded down, so that centred vectors stay whole numbers."""
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """What the rounding left, times n."""
        return [s % self.n for s in self.sums]


def steps(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow column as whole numbers, one row each."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE)
    return values.clip(-_LARGEST, _LARGEST).astype(np.int64).reshape(-1, dimensions) + SHIFT


def _sum_vectors(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(dimensions, np.int64)
        for batch in batches:
            n, sums = n + batch.num_rows, sums + steps(batch.column(1), dimensions).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions)), pa.array([n] * dimensions), pa.array(sums)], ["i", "n", "total"])

    return run


def _scatter(centre: np.ndarray):
    """Sums of products of centred entries, kept apart by digit: high * high, high * low both ways, low * low."""
    i, j = np.triu_indices(len(centre))

    def total(sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *(pa.array(s[i, j]) for s in sums)], ["i", "j", "high", "mixed", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, blocks = np.zeros((3, len(centre), len(centre)), np.int64), 0
        for batch in batches:
            centred = steps(batch.column(1), len(centre)) - centre
            for at in range(0, len(centred), _ROWS_AT_ONCE):
                block = centred[at : at + _ROWS_AT_ONCE]
                high, low = (block >> _DIGIT).astype(float), (block & ((1 << _DIGIT) - 1)).astype(float)
                mixed = high.T @ low
                sums += np.array([high.T @ high, mixed, low.T @ low]).astype(np.int64)
                sums[1] += mixed.T.astype(np.int64)
                blocks += 1
                if blocks % _BLOCKS_PER_SUM == 0:
                    yield total(sums)
                    sums[:] = 0
        yield total(sums)

    return run


def covariance(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of all vectors: whole-number sums over centred entries, rounded once at the end."""
    centre = np.array([s // n for s in sums], np.int64)
    parts = rows.mapInArrow(_scatter(centre), "i long, j long, high long, mixed long, low long")
    whole = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "mixed", "low")]
    found, rest = np.zeros((len(sums), len(sums))), [s % n for s in sums]
    for i, j, high, mixed, low in parts.groupBy("i", "j").agg(*whole).collect():
        products = (int(high) << 2 * _DIGIT) + (int(mixed) << _DIGIT) + int(low)
        found[i, j] = found[j, i] = (n * products - rest[i] * rest[j]) / n**2
    return found


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = ``matrix``, triangular up to the order of its rows; one column per rank."""
    left, factor, columns = matrix.diagonal().copy(), np.zeros_like(matrix), 0
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    while columns < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor[:, :columns] @ factor[pivot, :columns]) / np.sqrt(left[pivot])
        column[left < 0] = 0
        factor[:, columns] = column
        left -= column**2
        left[left < 0] = 0
        left[pivot] = -1
        columns += 1
    return factor[:, :columns]


def rotated_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns turned until they are orthogonal; half of all pairs turn together."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    worst = 1.0
    for _ in range(60):
        if worst < 1e-15 * len(factor) or not half:
            break
        worst = 0.0
        for _ in range(len(order) - 1):
            i, j = order[:half], order[half:][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            worst = max(worst, float((np.abs(ab) / np.sqrt(aa * bb).clip(1e-300)).max()))
            apart = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            tangent = np.where(ab == 0, 0, np.where(apart < 0, -1, 1) / (np.abs(apart) + np.hypot(1, apart)))
            cosine = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return columns


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Vectors without null or non-finite entries, of the length that most of them have, and that length."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("embedding")).where(finite)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    return rows.where(F.size("embedding") == length), length


def fit_whitening(rows: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening:
    """Fit on every row.  Only sums per dimension and pair of dimensions reach the driver."""
    sums = rows.mapInArrow(_sum_vectors(dimensions), "i long, n long, total long").groupBy("i")
    totals = sums.agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("i").collect()
    n, totals = totals[0][1], [int(r[2]) for r in totals]
    matrix = covariance(rows, n, totals)
    columns = rotated_columns(pivoted_cholesky(matrix))
    sizes = (columns**2).sum(0)
    first = np.argsort(-sizes, kind="stable")[:components]
    first = first[sizes[first] > 0]
    return Whitening(n, totals, columns[:, first] / np.sqrt(sizes[first]), sizes[first], sizes[first] / max(matrix.trace(), 1e-300))


def _whiten(fit: Whitening):
    centre, rest, n = fit.centre, np.array(fit.rest, object), fit.n
    scaled = fit.components / np.sqrt(fit.eigenvalues)
    rest_squares, mean_rest = int((rest**2).sum()), (rest / n).astype(float)
    # Whole numbers below 2 ** 63 only: the rest has up to 40 bits and is multiplied in two digits.
    rest_high, rest_low = ((rest >> _DIGIT).astype(np.int64), (rest & ((1 << _DIGIT) - 1)).astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = steps(batch.column(1), len(centre)) - centre
            whole = centred if np.abs(centred).max(initial=0) < 1 << 24 else centred.astype(object)
            parts = zip((whole * whole).sum(1).tolist(), (whole @ rest_high).tolist(), (whole @ rest_low).tolist())
            deviation = [Decimal(n * n * a - 2 * n * ((high << _DIGIT) + low) + rest_squares) for a, high, low in parts]
            whitened = (centred - mean_rest) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(centred) + 1) * scaled.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), lists], ["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for the usable rows of ``vectors`` (vec_id, embedding).

    ``whitened`` holds a vector's values on the first ``components`` principal
    components, each with variance one; ``explained`` their shares of all
    variance.  ``deviation`` is the squared distance from the mean times n ** 2,
    and ``identity_error`` the largest entry by which the covariance of all
    whitened rows departs from the identity.  Vectors that are null, empty or
    hold null or non-finite entries are left out, as are those of another length
    than most.  Equal rows count as often as they occur.  Where vectors span
    fewer dimensions, there are fewer components; a table without two different
    vectors gives no rows.
    """
    rows, dimensions = usable(vectors)
    fit = fit_whitening(rows, dimensions, components) if dimensions else None
    if fit is None or not len(fit.eigenvalues):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
        )
    whitened = staged(rows.mapInArrow(_whiten(fit), "vec_id long, deviation decimal(38,0), whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(fit.eigenvalues)) for j in range(i + 1)]
    measured = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))
    return whitened.select(
        "vec_id",
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, fit.explained.tolist())).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened values of every embedding of the source, one row per vector and component."""
    rows = whiten(read_table(spark, source_dir, "embeddings", "vec_id", "embedding"))
    return rows.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )
