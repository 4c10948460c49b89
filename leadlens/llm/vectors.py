"""Near-duplicate embeddings: sign hashing proposes pairs, exact cosines decide."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.llm.staging import read_table, staged

MIN_COSINE = 0.95
#: Vectors with signs at random that share a bucket of one table, on average; more vectors get more planes.
BUCKET_VECTORS = 256
LEAST_PLANES = 12
#: Share of the pairs just at the least cosine that may meet in no table; it sets the number of tables.
MISSED = 1 / 600
#: Vectors of one bucket that are compared at once; larger buckets are cut into blocks, and every two blocks meet.
BLOCK = 1024


def planes_and_tables(rows: int, min_cosine: float) -> tuple[int, int]:
    """Planes that keep buckets small at this number of rows, and the tables that then find nearly all pairs."""
    planes = max(LEAST_PLANES, math.ceil(math.log2(max(rows, 1) / BUCKET_VECTORS)))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, 1 if together == 1 else math.ceil(math.log(MISSED) / math.log1p(-together))


@lru_cache(maxsize=4)
def _normals(length: int, count: int) -> np.ndarray:
    return np.random.default_rng(length).standard_normal((length, count))


def _sign_keys(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """A key per vector and table: the signs of its products with random hyperplanes."""
    signs = (vectors @ _normals(vectors.shape[1], tables * planes) > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def _prepare(tables: int, planes: int):
    """Bytes that equal vectors share, the vector with length one and its keys; null where it can't be compared."""

    def row(values: list | None) -> tuple:
        if not values or None in values:
            return None, None, None
        vector = np.array(values, np.float64)
        size = np.abs(vector).max()
        if not np.isfinite(size) or size == 0:
            return None, None, None
        unit = vector / size
        unit /= np.sqrt(unit @ unit)
        code = hashlib.blake2b((vector + 0.0).tobytes(), digest_size=16).digest()
        return code, unit, _sign_keys(unit[None, :], tables, planes)[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, units, keys = zip(*map(row, batch.column(1).to_pylist())) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(codes, pa.binary()), pa.array(units, pa.list_(pa.float64())), pa.array(keys, pa.list_(pa.int64()))],
                ["vec_id", "code", "unit", "keys"],
            )

    return run


def _compare(left: tuple, right: tuple, table: int, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks that meet in no earlier table: counts for both sides, and links that hold them together."""
    (a, ka, na), (b, kb, nb) = left, right
    linked = a @ b.T >= min_cosine
    for t in range(table):
        linked &= ka[:, t, None] != kb[None, :, t]
    if same:
        np.fill_diagonal(linked, False)
    # Smallest-label spreading over the links of these two blocks; what it joins is a star per group.
    rows, columns = np.nonzero(linked)
    shift = 0 if same else len(a)
    label = np.arange(len(a) + (0 if same else len(b)))
    while True:
        least = np.minimum(label[rows], label[columns + shift])
        before = label.copy()
        np.minimum.at(label, rows, least)
        np.minimum.at(label, columns + shift, least)
        if (label == before).all():
            break
    return linked @ nb, (na @ linked if not same else np.zeros(len(b), np.int64)), label


def _verify(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        out: list[tuple] = []
        for (table, _, i, j), members in groupby(rows(), key=lambda r: r[:4]):
            blocks: dict[int, list] = {}
            for _, _, _, _, block, own, copies, unit, keys in members:
                blocks.setdefault(block, []).append((own, copies, unit, keys))
            if len(blocks) < 2 and (i != j or len(blocks[i]) < 2):
                continue
            ids, parts = [], []
            for block in sorted(blocks):
                own, copies, unit, keys = zip(*blocks[block])
                ids += own
                parts.append((np.array(unit), np.array(keys), np.array(copies)))
            left, right, label = _compare(parts[0], parts[-1], table, i == j, min_cosine)
            counts = left if i == j else np.concatenate([left, right])
            out += [(ids[k], int(counts[k]), ids[label[k]]) for k in np.flatnonzero(counts)]
            if len(out) > 20_000:
                yield _links(out)
                out = []
        yield _links(out)

    return run


def _links(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "n", "near"])


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int | None = None, planes: int | None = None, block: int = BLOCK
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked at a cosine of at least ``min_cosine`` in double
    precision.  Null or zero vectors and those with null or non-finite parts
    link with nothing; vectors of different length never link.  Equal vectors
    are compared once and counted as often as they occur.  A pair counts in the
    first table where it shares a bucket, so no pairs are written.  Planes and
    tables follow the number of rows unless given.
    """
    if planes is None or tables is None:
        fitting = planes_and_tables(vectors.count(), min_cosine)
        planes, tables = planes or fitting[0], tables or fitting[1]
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = staged(ids.mapInArrow(_prepare(tables, planes), "vec_id long, code binary, unit array<double>, keys array<long>"), "vectors")
    distinct = staged(
        rows.where("code IS NOT NULL AND vec_id IS NOT NULL")
        .groupBy("code")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("keys").alias("keys")),
        "distinct-vectors",
    )
    placed = distinct.select("id", "copies", "unit", "keys", F.posexplode("keys").alias("table", "bucket"))
    placed = placed.withColumn("bucket", F.xxhash64("bucket", F.size("unit")))
    sizes = placed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = (
        placed.join(sizes.where("n > 1"), ["table", "bucket"])
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("table", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "unit", "keys")
    )
    keys = ["table", "bucket", "i", "j"]
    links = staged(met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_verify(min_cosine), "id long, n long, near long"), "links")
    counts = links.groupBy(F.col("id").alias("_linked")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("id", "near")).toDF("_node", "component")
    classes = (
        distinct.join(counts, distinct["id"] == F.col("_linked"), "left")
        .join(groups, distinct["id"] == F.col("_node"), "left")
        .select(
            F.col("code").alias("_code"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return rows.join(classes, (rows["code"] == classes["_code"]) & rows["vec_id"].isNotNull(), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of every embedding of the source."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings", "vec_id", "embedding"))
