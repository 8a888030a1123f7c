"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("least", "u"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("least"))
    return down.join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b")).union(least)


def connected(edges: DataFrame) -> DataFrame:
    """(a, b): each node of the edges (a, b) but the smallest of its component, with that smallest.

    Alternates two local steps until the edges are stars; the number of rounds grows with the
    logarithm of the longest path.  Every round is a written table.
    """
    def tidy(x: DataFrame) -> DataFrame:
        return stored(x.where("a != b").distinct(), "components")

    def state(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = tidy(edges.select("a", "b"))
    before = state(edges)
    while before[0]:
        edges = tidy(_small_star(_large_star(edges)))
        now = state(edges)
        if now == before:
            break
        before = now
    return edges
