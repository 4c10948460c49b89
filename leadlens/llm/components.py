"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every neighbour above a node onto the smallest id around that node."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.min("low").alias("near")).select(
        F.col("high").alias("node"), F.least("high", "near").alias("least")
    )
    return both.join(least, both["high"] == least["node"]).where("low > high").select(
        F.col("low").alias("high"), F.col("least").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and every neighbour below it onto the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
    below = links.join(least, links["high"] == least["node"]).where("low > least").select("low", "least")
    return below.union(least).toDF("high", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``links`` has two columns of node ids in any order; repeats, links of a
    node to itself and links with a null end are harmless.  Stars are formed
    in turn around larger and smaller neighbours until nothing moves, which
    takes about log(size) rounds.  Only minima are gathered per node, never
    its neighbours, so a node with very many links is no burden.
    """
    first, second = links.columns
    pairs = links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("high"), F.least(first, second).alias("low")
    )
    current, mark = staged(pairs.distinct(), "links"), None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if seen == mark or not seen[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct()
            )
        mark = seen
        current = staged(_small_star(_large_star(current)).distinct(), "links")
