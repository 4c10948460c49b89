"""Exact quantiles in bounded memory, whatever the number of distinct values.

A quantile lies between two neighbouring ranks.  Each round estimates, with a
sketch of fixed size, an interval of values around them and then counts exactly
how many rows lie below it and how many distinct values inside.  Once few
distinct values are left, these are counted one by one and the ranks read off.
A round keeps about one row in ``accuracy / 4``, so even a trillion rows need
only a few; columns with few distinct values need none.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class _Search:
    column: str
    position: float  # zero-based rank, fractional between two rows
    low: float
    high: float
    below: int
    inside: int
    distinct: int

    def holds(self):
        return F.col(self.column).cast("double").between(F.lit(self.low), F.lit(self.high))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_values: int = 100_000,
    accuracy: int = 10_000,
) -> dict[str, list[float | None]]:
    """The quantiles of each numeric column over its non-null values, as doubles.

    A quantile between two ranks is interpolated linearly.  No task counts more
    than about ``max_values`` distinct values for a quantile.  A column without
    values has null quantiles.  ``df`` is read once, then twice per round, then once more.
    """
    if max_values < 16 or accuracy < 100:
        raise ValueError("intervals only shrink with max_values of 16 and an accuracy of 100 or more")
    if not columns:
        return {}
    x = {c: F.col(c).cast("double") for c in columns}
    facts = df.agg(
        *[
            F.struct(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.approx_count_distinct(v).alias("d")).alias(f"s{i}")
            for i, v in enumerate(x.values())
        ]
    ).first()
    searches: dict[tuple[str, float], _Search] = {}
    for i, c in enumerate(columns):
        s = facts[f"s{i}"]
        if s["n"]:
            for p in probabilities:
                searches[c, p] = _Search(c, p * (s["n"] - 1), s["lo"], s["hi"], 0, s["n"], s["d"])
    while wide := [s for s in searches.values() if s.distinct > max_values]:
        _narrow(df, wide, accuracy)
    found = _read_off(df, list(searches.values()))
    values = dict(zip(searches, found))
    return {c: [values.get((c, p)) for p in probabilities] for c in columns}


def _narrow(df: DataFrame, searches: list[_Search], accuracy: int) -> None:
    """Shrink each interval to the values near its ranks and count what it then holds."""
    sketches = []
    for i, s in enumerate(searches):
        slack = 1.5 / accuracy
        first = (math.floor(s.position) - s.below) / s.inside - slack
        last = (math.ceil(s.position) - s.below + 1) / s.inside + slack
        inside = F.when(s.holds(), F.col(s.column).cast("double"))
        ends = [min(max(first, 0.0), 1.0), min(max(last, 0.0), 1.0)]
        sketches.append(F.percentile_approx(inside, ends, accuracy).alias(f"s{i}"))
    ends = df.agg(*sketches).first()
    counts = []
    tries = []
    for i, s in enumerate(searches):
        low, high = ends[f"s{i}"]
        t = _Search(s.column, s.position, low, high, 0, 0, 0)
        tries.append(t)
        v = F.col(s.column).cast("double")
        counts.append(
            F.struct(
                F.count_if(v < F.lit(low)).alias("below"),
                F.count_if(t.holds()).alias("inside"),
                F.approx_count_distinct(F.when(t.holds(), v)).alias("distinct"),
            ).alias(f"s{i}")
        )
    counted = df.agg(*counts).first()
    for i, (s, t) in enumerate(zip(searches, tries)):
        c = counted[f"s{i}"]
        if not c["below"] <= math.floor(s.position) or not math.ceil(s.position) < c["below"] + c["inside"]:
            raise ArithmeticError(f"the sketch of {s.column} missed rank {s.position} by more than its stated error")
        s.low, s.high, s.below, s.inside, s.distinct = t.low, t.high, c["below"], c["inside"], c["distinct"]


def _read_off(df: DataFrame, searches: list[_Search]) -> list[float]:
    """Count the distinct values left in each interval and take those at its ranks."""
    if not searches:
        return []
    hits = F.array_compact(
        F.array(
            *[
                F.when(s.holds(), F.struct(F.lit(i).alias("search"), F.col(s.column).cast("double").alias("value")))
                for i, s in enumerate(searches)
            ]
        )
    )
    counted = df.select(F.explode(hits).alias("h")).groupBy("h.search", "h.value").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("search").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("up_to", F.sum("n").over(up_to))
    lower = F.element_at(F.array(*[F.lit(math.floor(s.position) - s.below) for s in searches]), F.col("search") + 1)
    upper = F.element_at(F.array(*[F.lit(math.ceil(s.position) - s.below) for s in searches]), F.col("search") + 1)
    rows = ranked.groupBy("search").agg(
        F.min(F.when(F.col("up_to") > lower, F.col("value"))).alias("lower"),
        F.min(F.when(F.col("up_to") > upper, F.col("value"))).alias("upper"),
    )
    ends = {r["search"]: (r["lower"], r["upper"]) for r in rows.collect()}
    out = []
    for i, s in enumerate(searches):
        low, high = ends[i]
        part = s.position - math.floor(s.position)
        out.append(low if low == high or part == 0 else low * (1 - part) + high * part)
    return out
