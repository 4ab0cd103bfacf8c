"""Change data capture: fold a change feed into the current state of a keyed table.

For each key the change with the greatest sequence value wins, whatever order
or batch the changes arrived in. A winning delete removes the key from the
published state, but the stored state keeps it (a tombstone with its sequence),
so a late, older update cannot revive a deleted key while a later insert can.

The winner per key is a ``max`` over a struct that starts with the sequence
columns. It is an aggregate, so Spark combines rows map-side before the shuffle
and a key that holds a large share of all changes still sends one row per map
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_unappliable(df: DataFrame, keys: list[str], sequence_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """(applicable rows, quarantine): rows with a NULL key or sequence value are quarantined."""
    ok = None
    for c in keys + sequence_by:
        test = F.col(c).isNotNull()
        ok = test if ok is None else ok & test
    return df.filter(ok), df.filter(~ok)


def latest_per_key(df: DataFrame, keys: list[str], sequence_by: list[str]) -> DataFrame:
    """The row with the greatest ``sequence_by`` values per key, all columns kept.

    Exact copies of one change collapse to one row. Sequence columns must be
    non-NULL (see :func:`split_unappliable`).
    """
    payload = [c for c in df.columns if c not in keys and c not in sequence_by]
    winner = F.max(F.struct(*[F.col(c) for c in sequence_by + payload])).alias("__w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in sequence_by + payload]) \
        .select(*df.columns)


def is_delete(operation_col: str = "operation", delete_value: str = "DELETE") -> Column:
    """TRUE only for the exact delete marker; any other value, NULL included, upserts."""
    return F.coalesce(F.col(operation_col) == F.lit(delete_value), F.lit(False))


def apply_changes(changes: DataFrame, keys: list[str], sequence_by: list[str],
                  delete_when: Column, except_columns: list[str] | None = None,
                  state: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``APPLY CHANGES INTO``: returns (published, stored_state, quarantine).

    ``stored_state`` holds the latest change per key, deletes included, and is
    what an incremental run passes back as ``state`` together with the next
    batch of changes. ``published`` hides deleted keys and drops
    ``except_columns``. Replaying a batch leaves the state unchanged.
    """
    applicable, quarantine = split_unappliable(changes, keys, sequence_by)
    if state is not None:
        applicable = applicable.unionByName(state.select(*applicable.columns))
    stored = latest_per_key(applicable, keys, sequence_by)
    published = stored.filter(~delete_when)
    if except_columns:
        published = published.drop(*except_columns)
    return published, stored, quarantine
