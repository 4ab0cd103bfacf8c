"""UPDATE, DELETE and MERGE applied to versioned tables.

Each change is made with the DataFrame operators of :mod:`lakeforge.operators.changes` and written as a
new version. If the table is divided into parts, only those with rows to change are read whole and written;
a table without parts is written whole. Partitioning and properties are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.changes import WhenMatched, WhenNotMatched, delete_where, merge, update_where
from lakeforge.operators.joins import unmatched_rows
from lakeforge.operators.versioned import VersionedTable


def _change(table: VersionedTable, touched: DataFrame | None, change: Callable[[DataFrame], DataFrame], operation: str, parameters: dict) -> int:
    """Apply ``change`` to the parts of the rows in ``touched``, or to the whole table if that is None."""
    if touched is None:
        return table.commit(change(table.read()), operation, parameters=parameters)
    numbers = {r[0] for r in touched.select(F.expr(table.parts.number)).distinct().collect()}
    return table.replace_parts(change(table.read_parts(numbers.__contains__)), numbers.__contains__, operation, parameters)


def update_table(table: VersionedTable, condition: str, assignments: dict[str, str]) -> int:
    """``UPDATE t SET ... WHERE condition`` as a new version."""
    # An assignment to a column that divides the table may move rows to other parts.
    moves = table.parts and {c.lower() for c in assignments} & {c.lower() for c in table.parts.columns}
    touched = table.read().filter(condition) if table.parts and not moves else None
    return _change(table, touched, lambda rows: update_where(rows, condition, assignments), "UPDATE", {"predicate": condition})


def delete_from_table(table: VersionedTable, condition: str) -> int:
    """``DELETE FROM t WHERE condition`` as a new version."""
    touched = table.read().filter(condition) if table.parts else None
    return _change(table, touched, lambda rows: delete_where(rows, condition), "DELETE", {"predicate": condition})


def delete_keys(table: VersionedTable, keys: DataFrame, key: str) -> int:
    """Delete the rows whose ``key`` is one of ``keys`` as a new version, if there are any; returns their number.

    Rows with a NULL key stay.
    """
    held = table.read().join(keys.select(key), key, "left_semi")
    if held.isEmpty():
        return 0
    before = table.latest().num_rows
    _change(table, held if table.parts else None, lambda rows: unmatched_rows(rows, keys, key, key), "DELETE", {"keys": key})
    return before - table.latest().num_rows


def merge_into_table(table: VersionedTable, source: DataFrame, keys: list[str], clauses: list,
                     schema_evolution: bool = False, parameters: dict | None = None) -> int:
    """``MERGE INTO t USING source ON keys ...`` as a new version."""
    params = {"keys": keys, "schema_evolution": schema_evolution}
    params.update(parameters or {})
    touched = None
    if table.parts and set(table.parts.columns) <= set(keys) and all(_keeps_key(c, keys) for c in clauses):
        types = table.latest().schema
        touched = source.select(*[F.col(k).cast(types[k].dataType).alias(k) for k in keys])
    return _change(table, touched, lambda rows: merge(rows, source, keys, clauses, schema_evolution), "MERGE", params)


def _keeps_key(clause, keys: list[str]) -> bool:
    """Whether the clause only touches rows with a key of the source and leaves or takes that key as it is."""
    given = (clause.values if isinstance(clause, WhenNotMatched) else clause.assignments) or {}
    changed = {name.lower() for name, value in given.items() if value.replace("`", "").lower() != f"s.{name.lower()}"}
    whole = not isinstance(clause, WhenNotMatched) or clause.values is None or {k.lower() for k in keys} <= {k.lower() for k in given}
    return isinstance(clause, (WhenMatched, WhenNotMatched)) and whole and not changed & {k.lower() for k in keys}


def upsert_table(table: VersionedTable, source: DataFrame, keys: list[str]) -> int:
    """Matched keys take the source row; unseen source keys are inserted."""
    return merge_into_table(table, source, keys, [WhenMatched("update"), WhenNotMatched()])
