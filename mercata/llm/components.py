"""Connected components of a graph whose edges fill a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.tables import saved

EDGES_PER_FILE = 1_000_000


def _least(edges: DataFrame, files: int) -> DataFrame:
    """For every node its smallest neighbour, or itself if that is smaller."""
    return saved(edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), files)


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(u, v)``; root is its component's smallest node.

    Alternates two steps until the edges stay as they are: every node hands its
    larger neighbours to its smallest one, then its smaller ones.  Each step
    shortens long chains, so the number of rounds grows with their logarithm.
    Neighbourhoods are never gathered: only minima are aggregated and joined.
    The minima are stored before their joins, because Spark splits the many
    edges of one node over several tasks only where no aggregation stands
    between the shuffle and the join.
    """
    edges = saved(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    files, seen = -(-max(1, edges.count()) // EDGES_PER_FILE), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_least(both, files), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = saved(larger.filter("u != v").distinct(), files)
        least = _least(larger, files)
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(smaller.union(least.select("u", F.col("m").alias("v"))).filter("u != v").distinct(), files)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
