"""Metric arithmetic shared by batch and streaming aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(total: str | Column, count: str | Column, precision: int = 10) -> Column:
    """``total / count`` rounded half away from zero to a whole DECIMAL.

    Exact integer arithmetic: ``sign(t) * ((2|t| + c) div 2c)``. NULL when the
    count is 0 or the total is NULL.
    """
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(count) if isinstance(count, str) else count
    t = t.cast("bigint")
    c = c.cast("bigint")
    num = F.abs(t) * 2 + c
    den = c * 2
    # num - pmod(num, den) is an exact multiple of den, so the decimal quotient is exact.
    quotient = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    q = quotient * F.signum(t).cast("decimal(38,0)")
    return F.when((c > 0) & t.isNotNull(), q.cast(f"decimal({precision},0)"))
