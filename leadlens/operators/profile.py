"""Data profiling: per-column statistics, frequent values, histograms, target rates and associations.

Each profile is one or two aggregation passes over the table, with map-side
partial aggregation; results are small tables (a few rows per column).
Driver-side work is limited to bounded metadata such as per-column minima.
Exact quantiles narrow down the values around each rank in a few passes; the
approximate forms use quantile sketches and HyperLogLog in a single one.  Both
stay bounded for any cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.operators.kpis import estimated_distinct
from leadlens.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _stack(pairs: list[tuple[str, Column]], alias: str) -> Column:
    """``stack`` of (name, value) pairs into rows of (column_name, alias)."""
    args = []
    for name, value in pairs:
        args += [F.lit(name), value]
    return F.stack(F.lit(len(pairs)), *args).alias("column_name", alias)


def profile_columns(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column: Spark type name, rows, nulls and distinct non-null values.

    Row, null and distinct counts come from one aggregation pass.
    ``approximate`` estimates distinct counts with a sketch of bounded size per column.
    """
    spark = df.sparkSession
    cols = df.columns
    distinct = estimated_distinct if approximate else F.count_distinct
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[distinct(F.col(c)).alias(f"d_{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    counts = {c: int(row[f"d_{i}"]) for i, c in enumerate(cols)}
    rows = int(row["_rows"])
    out = [
        (c, df.schema[c].dataType.simpleString(), rows, rows - int(row[f"n_{i}"]), counts[c])
        for i, c in enumerate(cols)
    ]
    return spark.createDataFrame(
        out, "column_name string, data_type string, row_count bigint, null_count bigint, distinct_count bigint"
    )


def profile_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Count, min, max, mean, sample stddev, quartiles, population skewness and excess kurtosis, zeros.

    Statistics are over non-null values and null when undefined.  Quartiles
    interpolate linearly between the closest ranks, or come from a sketch
    with rank error ``1/accuracy`` when ``approximate``.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    quartiles = [0.25, 0.5, 0.75]
    exact = {} if approximate else exact_quantiles(df, columns, quartiles)
    stats = []
    for c in columns:
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, quartiles, accuracy) if approximate else F.array(*[F.lit(v) for v in exact[c]])
        stats.append(
            F.struct(
                F.count(x).alias("count"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                q.cast("array<double>").alias("q"),
                F.skewness(x).alias("skewness"),
                F.kurtosis(x).alias("kurtosis"),
                F.count_if(x == 0).alias("zeros"),
            ).alias(c)
        )
    wide = df.agg(*stats)
    long = wide.select(_stack([(c, F.col(c)) for c in columns], "s"))
    return long.select(
        "column_name",
        F.col("s.count").alias("count"),
        F.col("s.min").alias("min"),
        F.col("s.max").alias("max"),
        F.col("s.mean").alias("mean"),
        nan_to_null(F.col("s.stddev")).alias("stddev"),
        F.col("s.q")[0].alias("p25"),
        F.col("s.q")[1].alias("p50"),
        F.col("s.q")[2].alias("p75"),
        nan_to_null(F.col("s.skewness")).alias("skewness"),
        nan_to_null(F.col("s.kurtosis")).alias("kurtosis"),
        F.col("s.zeros").cast("bigint").alias("zeros"),
    )


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def as_text(df: DataFrame, column: str) -> Column:
    """A column's values as text: numbers as plain digits, dates as ``YYYY-MM-DD``."""
    return F.col(column).cast("string")


def top_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 10, buckets: int = 1024) -> DataFrame:
    """The ``k`` most frequent values of each column, null counting as a value.

    Ranked by count descending, ties by the value's text ascending, null last.
    Values are counted per (column, value) with map-side aggregation, then the
    top ``k`` is found in two rounds: within hash buckets of values (many small
    window partitions), then among the surviving candidates of each column.
    A column with very many distinct values therefore never lands in one task.
    """
    columns = list(columns) if columns is not None else df.columns
    long = df.select(_stack([(c, as_text(df, c)) for c in columns], "value"))
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    local = Window.partitionBy("column_name", F.pmod(F.xxhash64("value"), F.lit(buckets))).orderBy(*order)
    candidates = counted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy("column_name").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "value", "n")
    )


def _bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in columns],
        *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in columns],
    ).collect()[0]
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in columns}


def _bin(column: str, lo: float | None, hi: float | None, bins: int) -> Column:
    """Equal-width bin 1..bins of a value; the maximum joins the last bin; one bin when min = max."""
    x = F.col(column).cast("double")
    if lo is None:
        return F.lit(None).cast("int")
    if lo == hi:
        return F.when(x.isNotNull(), F.lit(1))
    width = (hi - lo) / bins
    return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins)))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms: one row per column and bin, empty bins included; nulls are not counted.

    Bin ``i`` covers ``[min + (i-1)w, min + iw)``, with the last bin closed; a
    column whose values are all equal has the single bin 1 with ``lower = upper``.
    """
    spark = df.sparkSession
    bounds = _bounds(df, columns)
    long = df.select(_stack([(c, _bin(c, *bounds[c], bins)) for c in columns], "bin"))
    counts = long.where(F.col("bin").isNotNull()).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    frame = []
    for c in columns:
        lo, hi = bounds[c]
        if lo is None:
            continue
        if lo == hi:
            frame.append((c, 1, lo, hi))
            continue
        width = (hi - lo) / bins
        frame += [(c, i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)]
    skeleton = spark.createDataFrame(frame, "column_name string, bin int, lower double, upper double")
    return (
        skeleton.join(counts, ["column_name", "bin"], "left")
        .select("column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def target_rates(
    df: DataFrame,
    target: str,
    categorical: Sequence[str],
    binned: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Target mean per value of each categorical column and per histogram bin of each binned column.

    ``grp`` is the value (or bin number) as text; null is its own group.
    """
    bounds = _bounds(df, binned) if binned else {}
    pairs = [(c, as_text(df, c)) for c in categorical] + [
        (c, _bin(c, *bounds[c], bins).cast("string")) for c in binned
    ]
    long = df.select(_stack(pairs, "grp"), F.col(target).cast("double").alias("_t"))
    return long.groupBy("column_name", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_t").alias("target_rate")
    )


def associations(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Association strength of every unordered pair of columns, ``col_a`` before ``col_b`` by name.

    Two numerics: Pearson correlation over rows where both are present.
    Category and numeric: correlation ratio (square root of between-group
    over total sum of squares of the numeric; null category is a group).
    Two categories: symmetric uncertainty coefficient, ``2 * I(a; b) / (H(a) + H(b))``
    with null as a category.  Values are null when undefined.

    The table is read once: grouping sets give the groups of all rows, of each
    category and of each pair of categories together, and these groups are
    summed to one row per set.
    """
    spark = df.sparkSession
    numeric_pairs = list(combinations(sorted(numeric), 2))
    category_pairs = list(combinations(sorted(categorical), 2))
    sets = [(), *[(c,) for c in categorical], *category_pairs]
    rows = df.select(
        F.lit(0).alias("_all"),
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(categorical)],
        *[F.col(x).cast("double").alias(f"x{i}") for i, x in enumerate(numeric)],
    )
    place = {c: f"c{i}" for i, c in enumerate(categorical)} | {x: f"x{i}" for i, x in enumerate(numeric)}
    keys = [place[c] for c in categorical]
    moments = []
    for x in (place[x] for x in numeric):
        moments += [F.count(x).alias(f"n_{x}"), F.avg(x).alias(f"m_{x}"), F.var_pop(x).alias(f"v_{x}")]
    for i, (a, b) in enumerate(numeric_pairs):
        xa, xb = F.col(place[a]), F.col(place[b])
        xa, xb = F.when(xb.isNotNull(), xa), F.when(xa.isNotNull(), xb)
        moments.append(F.try_divide(F.covar_pop(xa, xb), F.stddev_pop(xa) * F.stddev_pop(xb)).alias(f"p{i}"))
    groups = rows.groupingSets([["_all", *[place[c] for c in s]] for s in sets], "_all", *keys).agg(
        F.grouping_id("_all", *keys).alias("_set"), F.count(F.lit(1)).alias("n"), *moments
    )
    sums = [F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("n_log_n")]
    for x in (place[x] for x in numeric):
        n, m = F.col(f"n_{x}"), F.col(f"m_{x}")
        sums += [
            F.sum(n).alias(f"n_{x}"),
            F.sum(n * m * m).alias(f"s2_{x}"),
            F.sum(n * m).alias(f"s1_{x}"),
            F.first(f"v_{x}").alias(f"v_{x}"),
        ]
    sums += [F.first(f"p{i}").alias(f"p{i}") for i in range(len(numeric_pairs))]
    by_set = {r["_set"]: r for r in groups.groupBy("_set").agg(*sums).collect()}

    def summed(*columns: str):
        left_out = [0 if c in columns else 1 for c in categorical]
        return by_set.get(int("0" + "".join(map(str, left_out)), 2))

    def entropy(*columns: str) -> float:
        s = summed(*columns)
        return math.log(s["n"]) - s["n_log_n"] / s["n"] if s["groups"] > 1 else 0.0

    every = summed()
    results: list[tuple[str, str, str, float | None]] = []
    for i, (a, b) in enumerate(numeric_pairs):
        v = every[f"p{i}"] if every else None
        results.append((a, b, "pearson", None if v is None or math.isnan(v) else v))
    for c in categorical:
        for name in numeric:
            x, value = place[name], None
            if every and every[f"n_{x}"] and every[f"v_{x}"] > 0:
                s = summed(c)
                between = s[f"s2_{x}"] - s[f"s1_{x}"] ** 2 / s[f"n_{x}"]
                value = math.sqrt(max(between, 0.0) / (s[f"n_{x}"] * every[f"v_{x}"]))
            results.append((*sorted((c, name)), "correlation_ratio", value))
    for a, b in category_pairs:
        value = None
        if every and entropy(a) + entropy(b) > 0:
            value = max(0.0, 2.0 * (1 - entropy(a, b) / (entropy(a) + entropy(b))))
        results.append((a, b, "uncertainty", value))
    results.sort(key=lambda r: (r[0], r[1]))
    return spark.createDataFrame(results, "col_a string, col_b string, kind string, value double")


def table_preview(df: DataFrame, examples: int = 5) -> DataFrame:
    """Row count, column types and a few non-null example values per column, in schema order.

    Examples come from the first rows; only a column that is mostly null there is searched further.
    """
    spark = df.sparkSession
    rows = df.count()
    texts = df.select(*[F.col(f"`{c}`").cast("string").alias(f"v{i}") for i, c in enumerate(df.columns)])
    first = texts.take(20 * examples)
    out = []
    for i, f in enumerate(df.schema.fields):
        values = [r[i] for r in first if r[i] is not None][:examples]
        if len(values) < examples and len(first) < rows:
            values = [r[0] for r in texts.select(f"v{i}").where(F.col(f"v{i}").isNotNull()).take(examples)]
        out.append((i + 1, f.name, f.dataType.simpleString(), rows, ", ".join(values)))
    return spark.createDataFrame(
        out, "position int, column_name string, data_type string, row_count bigint, examples string"
    )


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal, text exact) and their difference.

    Each table is grouped on all of its columns once, with map-side
    aggregation; the per-table results are stacked by name.
    """
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))
