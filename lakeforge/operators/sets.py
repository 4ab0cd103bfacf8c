"""Distinct set operations as one tagged union and one aggregate.

``INTERSECT`` and ``EXCEPT`` (both DISTINCT) are computed by tagging each
side, unioning them by position and grouping on every column: one shuffle,
with map-side partial aggregation, instead of a distinct plus a semi or anti
join. Grouping treats NULLs as equal, as set operations require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tagged(left: DataFrame, right: DataFrame) -> DataFrame:
    cols = left.columns
    right = right.toDF(*cols)
    a = left.select(*cols, F.lit(True).alias("__in_left"), F.lit(False).alias("__in_right"))
    b = right.select(*cols, F.lit(False).alias("__in_left"), F.lit(True).alias("__in_right"))
    return a.unionByName(b).groupBy(*cols).agg(F.max("__in_left").alias("__l"), F.max("__in_right").alias("__r"))


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs (columns matched by position)."""
    return _tagged(left, right).where("__l AND __r").drop("__l", "__r")


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right`` (columns matched by position)."""
    return _tagged(left, right).where("__l AND NOT __r").drop("__l", "__r")
