"""Running sums over a whole table in order of a column, without one task that sorts it all."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one range of the order holds on average, and the most ranges.
ROWS_PER_RANGE = 500_000
MOST_RANGES = 10_000


def with_running_sums(df: DataFrame, by: str, columns: Sequence[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add, for each of ``columns``, its sum down to a row (``<name>_so_far``) and over all rows (``<name>_in_all``).

    Rows go by falling ``by``, nulls last.  Equal values of ``by`` share one sum,
    that of the last of them.  The order is cut into ranges at approximate
    quantiles; each range is summed on its own and starts from the total of the
    ranges before it.  Only those totals reach the driver.
    """
    df = df.cache()
    rows = df.count()
    ranges = min(MOST_RANGES, max(2, -(-rows // rows_per_range)))
    cuts = df.agg(F.percentile_approx(by, [i / ranges for i in range(1, ranges)])).first()[0]
    cuts = sorted(set(cuts or []))
    # A value belongs after as many ranges as there are cuts above it.
    place = F.when(F.col(by).isNull(), len(cuts) + 1).otherwise(
        F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col(by))) if cuts else 0
    )
    placed = df.withColumn("_range", place.cast("int"))
    totals = {r[0]: r[1:] for r in placed.groupBy("_range").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in columns]).collect()}
    down = Window.partitionBy("_range").orderBy(F.col(by).desc_nulls_last())
    added = {}
    for i, name in enumerate(columns):
        before = [0, *accumulate(totals[r][i] if r in totals else 0 for r in range(len(cuts) + 2))]
        added[f"{name}_so_far"] = F.coalesce(F.sum(name).over(down), F.lit(0)) + F.array(*map(F.lit, before))[F.col("_range")]
        added[f"{name}_in_all"] = F.lit(before[-1])
    return placed.withColumns(added).drop("_range")
