"""Connected components of a large graph, as rounds of joins on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stage


def _least(edges: DataFrame, others: DataFrame) -> DataFrame:
    """(u, v, m) for each edge (u, v): m is the least of u and its partners in ``others``."""
    least = others.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m"))
    return edges.join(least, F.col("u") == F.col("_u")).select("u", "v", F.least("u", "m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (u, v); a component is named by its least node.

    Each round ties all larger partners of a node to the least one, then all smaller ones,
    until only stars around the least nodes are left.  The number of rounds grows with the
    logarithm of the longest chain.
    """
    edges = stage(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _least(both, both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        joined = _least(larger, larger)
        smaller = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(joined.select("u", F.col("m").alias("v")))
        edges = stage(smaller.filter("u <> v").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
