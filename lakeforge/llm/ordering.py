"""Places in a global order, without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import written


def totals_before(rows: DataFrame, size: Column) -> DataFrame:
    """``part`` and ``before``: the sum of ``size`` over all rows of smaller parts.

    ``rows`` has a column ``part``, one number for each task that wrote it, so the one window
    over all parts sees a row per task.
    """
    parts = rows.groupBy("part").agg(F.sum(size).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).cast("long").alias("before"))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in the given order.

    The rows are sorted by ranges and written once; a place is the row's number in its range
    behind the rows of earlier ranges.
    """
    within = F.monotonically_increasing_id()  # the range's number in the upper bits, the row's in the lower 33
    found = written(rows.orderBy(*order).withColumn("place", within), "ordered")
    found = found.withColumn("part", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    return found.join(totals_before(found, F.lit(1)), "part").withColumn("place", F.col("place") + F.col("before")).drop("part", "before")
