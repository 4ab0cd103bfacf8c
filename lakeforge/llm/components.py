"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import written


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours straight to the smallest node around each node ``u``."""
    if larger_only:
        edges = edges.union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
    joined = edges.join(least, "u")
    if larger_only:
        out = joined.filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).union(least.select("u", F.col("low").alias("v")))
    return out.filter("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    ``links`` has two columns of node ids. Alternates large-star and small-star steps, which
    take a number of rounds logarithmic in the size, until the links no longer change. Each
    round is written out, so a lost executor costs one round at most. Links of a node to itself
    and repeated links change nothing; nodes without links are absent from the result.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct(), "links")
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        edges = written(_stars(_stars(edges, True), False), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
