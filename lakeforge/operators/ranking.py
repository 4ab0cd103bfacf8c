"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.joins import join_lookup


def with_rank(df: DataFrame, value: str, rank: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater ``value``, a whole number that is never NULL.

    Rows are first counted by value. Values are then added up inside buckets and the buckets among themselves; buckets
    are as wide as the root of their values, so neither step meets more than some 2 * sqrt(greatest value) rows in a task.
    ``df`` is read twice, so it should be a written table.
    """
    bucket = (F.signum("__value") * F.floor(F.sqrt(F.abs("__value")))).cast("bigint")
    counts = df.groupBy(F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__n")).withColumn("__bucket", bucket)
    ahead = Window.orderBy(F.desc("__bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("__bucket").agg(F.sum("__n").alias("__n")).select("__bucket", F.coalesce(F.sum("__n").over(ahead), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__bucket").orderBy(F.desc("__value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("__inside", F.coalesce(F.sum("__n").over(inside), F.lit(0))).join(buckets, "__bucket")
    return join_lookup(df, ranks.select("__value", (F.col("__before") + F.col("__inside") + 1).alias(rank)), value, "__value")
