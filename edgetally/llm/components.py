"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.stages import stage


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)`` that is not itself the smallest of its component.

    Alternates two steps until nothing changes: every larger neighbour of a node links to the node's smallest
    neighbour, then every node's smaller neighbours do.  Each step aggregates before it joins, so a node with
    very many links costs one partial row per task.  Nulls and links of a node to itself are left out."""
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(lower.union(least.select("a", "low")).distinct(), "links")
