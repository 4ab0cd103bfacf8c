"""Join helpers that keep shuffles bounded on skewed, growing data.

* :func:`join_lookup` broadcasts a lookup only after checking its row count
  against a limit; beyond it, the join is left to a shuffle join that adaptive
  execution can split when keys are skewed.
* :func:`distinct_keys` reduces a large fact table to its distinct join keys
  before a semi or anti join; the partial aggregate runs map-side, so a hot key
  costs one row per map task.
* :func:`unmatched_rows` is the anti-join half used to rewrite full and
  right outer joins as a left (or inner) join plus the unmatched rows of the
  other side; adaptive execution can split skewed partitions of those forms,
  but not of a full outer sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lookups whose input files total at most this many bytes are broadcast.
#: Compressed Parquet grows several times in memory, so the bound is kept well
#: below executor memory.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
#: Lookups without input files (derived frames) are broadcast up to this many rows, and as many bytes as above.
BROADCAST_ROW_LIMIT = 2_000_000


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads, as its plan's sources state it (no job runs).

    An upper bound on what the lookup holds after filters and projections;
    ``None`` when ``df`` does not read files.
    """
    if not df.inputFiles():
        return None
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))


def fits_broadcast(df: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT,
                   row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` is proven small enough to copy to every task.

    File-backed frames are checked by input bytes; others by their rows and the bytes of their
    values as text (the count stops past the row limit).
    """
    size = input_bytes(df) if not df.isStreaming else None
    if size is not None:
        return size <= byte_limit
    width = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    rows, found = df.limit(row_limit + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= row_limit and found <= byte_limit


def sized_broadcast(df: DataFrame, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if its size is checked to be within the limits.

    Beyond them the hint is left out and the planner picks a shuffle join,
    which adaptive execution can still turn into a broadcast at runtime or
    split where keys are skewed.
    """
    return F.broadcast(df) if fits_broadcast(df, byte_limit) else df


#: Salt buckets for shuffled stream-static lookup joins.
STREAM_SALT_BUCKETS = 16


def _join_on(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, how: str,
             extra: list[tuple[str, str]] | None = None, spread: Column | None = None) -> DataFrame:
    right = lookup.alias("__lk")
    cond = (facts[fact_key] if spread is None else spread) == F.col(f"__lk.`{lookup_key}`")
    if spread is not None:
        cond = cond & facts[fact_key].isNotNull()
    for f_col, l_col in extra or []:
        cond = cond & (facts[f_col] == F.col(f"__lk.`{l_col}`"))
    return facts.join(right, cond, how).drop(F.col(f"__lk.`{lookup_key}`"))


def join_lookup(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                how: str = "left", byte_limit: int = BROADCAST_BYTE_LIMIT,
                salt_buckets: int = STREAM_SALT_BUCKETS) -> DataFrame:
    """Join facts to a lookup table on one key, dropping the lookup's key column.

    A lookup within the size bound is broadcast. Beyond it the join shuffles,
    and two things keep hot keys from landing in one task:

    * for a left join, fact rows with a NULL key are spread by a hash of the row,
      under a condition that keeps them from matching;
    * for streaming facts, where adaptive execution does not split skewed
      partitions, facts are salted by a hash of the row into ``salt_buckets``
      groups and the lookup is replicated once per group, so a hot key spreads
      over that many tasks. Batch joins leave skew to adaptive execution.
    """
    if fits_broadcast(lookup, byte_limit):
        return _join_on(facts, F.broadcast(lookup), fact_key, lookup_key, how)
    if facts.isStreaming and salt_buckets > 1:
        keyed = facts.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt_buckets)))
        salted = lookup.withColumn("__lk_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
        return _join_on(keyed, salted, fact_key, lookup_key, how, [("__salt", "__lk_salt")]).drop(
            "__salt", "__lk_salt")
    if how != "left":
        return _join_on(facts, lookup, fact_key, lookup_key, how)
    row = F.pmod(F.xxhash64(*[facts[c] for c in facts.columns]), F.lit(1 << 30))
    spread = F.coalesce(facts[fact_key], row.cast(facts.schema[fact_key].dataType))
    return _join_on(facts, lookup, fact_key, lookup_key, how, spread=spread)


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``key`` (a partial aggregate before the shuffle)."""
    return df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull()).distinct()


def unmatched_rows(side: DataFrame, other: DataFrame, side_key: str, other_key: str) -> DataFrame:
    """Rows of ``side`` whose key matches no row of ``other`` (NULL keys included)."""
    keys = other.select(F.col(other_key).alias("__k")).where("__k is not null")
    return side.join(keys, side[side_key] == keys["__k"], "left_anti")
