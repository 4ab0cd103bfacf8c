"""Names that differ by one character, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _variants(name: Column) -> Column:
    """Hashes of the name and of all that is left of it when one character is deleted."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.when(i > 0, name.substr(F.lit(1), i - 1)).otherwise(""), name.substr(i + 1, F.length(name))))))


def near_names(names: DataFrame, column: str) -> DataFrame:
    """``column`` and ``other``: all ordered pairs of names one insertion, deletion or replacement of a character apart.

    ``names`` holds each name once. Such names share a variant with at most one character deleted. As few different
    names can share one (one for each character and place of insertion), no group grows with the table.
    """
    cut = names.select(column, F.explode(_variants(F.col(column))).alias("variant"))
    others = cut.select(F.col(column).alias("other"), "variant")
    pairs = cut.join(others, "variant").filter(F.col(column) != F.col("other")).select(column, "other").distinct()
    return pairs.filter(F.levenshtein(column, "other", 1) == 1)
