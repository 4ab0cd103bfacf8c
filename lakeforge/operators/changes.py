"""Row-level changes expressed as DataFrame transformations.

Each function maps DataFrames to the DataFrame of the changed table; saving it
(for example as a new version of a :class:`~lakeforge.operators.versioned.VersionedTable`)
is a separate step.

Merge joins the target to the source with a presence marker on the source side
(NULL keys never match, so the key itself cannot tell matched rows apart),
adds the source rows with no target match, and applies the first clause whose
condition is TRUE in a single projection per side.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_S = "__merge_source"


def _refuse_unknown(assigned, columns: list[str]) -> None:
    unknown = sorted({name.lower() for name in assigned} - {c.lower() for c in columns})
    if unknown:
        raise ValueError(f"no such column to set: {', '.join(unknown)}")


def update_where(df: DataFrame, condition: str | Column, assignments: dict[str, str | Column]) -> DataFrame:
    """``UPDATE t SET c = e WHERE p``: one projection; every assignment reads the old row.

    Rows where ``condition`` is NULL or FALSE are unchanged. Column names match
    whatever their case; an unknown one raises ``ValueError``.
    """
    assignments = {name.lower(): value for name, value in assignments.items()}
    _refuse_unknown(assignments, df.columns)
    cond = F.expr(condition) if isinstance(condition, str) else condition
    cols = []
    for f in df.schema.fields:
        if f.name.lower() in assignments:
            value = assignments[f.name.lower()]
            value = F.expr(value) if isinstance(value, str) else value
            cols.append(F.when(cond, value.cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def delete_where(df: DataFrame, condition: str | Column | None = None) -> DataFrame:
    """``DELETE FROM t [WHERE p]``: drop rows where ``p`` is TRUE (NULL keeps the row)."""
    if condition is None:
        return df.limit(0)
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(~F.coalesce(cond, F.lit(False)))


@dataclass
class WhenMatched:
    """Action for target rows with a matching source row.

    ``action`` is ``"update"`` or ``"delete"``. ``assignments`` maps target
    columns to SQL over aliases ``t`` and ``s``; ``None`` means all source
    columns (``UPDATE SET *``).
    """
    action: str = "update"
    condition: str | None = None
    assignments: dict[str, str] | None = None


@dataclass
class WhenNotMatched:
    """Insert a source row with no target match; ``values=None`` inserts all columns."""
    condition: str | None = None
    values: dict[str, str] | None = None


@dataclass
class WhenNotMatchedBySource:
    """Action for target rows with no source match (``"update"`` or ``"delete"``)."""
    action: str = "delete"
    condition: str | None = None
    assignments: dict[str, str] = field(default_factory=dict)


class MergeConflictError(RuntimeError):
    """Several source rows matched one target row."""


def _resolve(sql: str) -> Column:
    return F.expr(sql)


def _key_condition(left: str, right: str, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.`{k}`") == F.col(f"{right}.`{k}`")
        cond = c if cond is None else cond & c
    return cond


def _non_null_keys(keys: list[str]) -> str:
    return " AND ".join(f"`{k}` IS NOT NULL" for k in keys)


def assert_single_matches(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise :class:`MergeConflictError` if several source rows match one target row.

    Source keys are counted by an aggregate (combined map-side, so a hot key
    costs one row per task) and only repeated keys are joined to the target.
    """
    repeated = (source.where(_non_null_keys(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                .where("__n > 1").select(*keys))
    if repeated.join(target.select(*keys), keys, "left_semi").limit(1).count():
        raise MergeConflictError("MERGE failed: several source rows matched one target row")


def _apply_clauses(df: DataFrame, numbered: list, kind_of, out_cols: list[str], types: dict, default_value,
                   clause_value, keep_untouched: bool) -> DataFrame:
    """Pick the first clause whose condition is TRUE per row and project the outcome."""
    clause_id = None
    for i, c in numbered:
        test = kind_of(c)
        if c.condition is not None:
            test = test & F.coalesce(_resolve(c.condition), F.lit(False))
        clause_id = F.when(test, F.lit(i)) if clause_id is None else clause_id.when(test, F.lit(i))
    df = df.withColumn("__merge_clause", clause_id if clause_id is not None else F.lit(None).cast("int"))
    chosen = F.col("__merge_clause")
    keep = F.when(chosen.isNull(), F.lit(keep_untouched))
    projections = {col: None for col in out_cols}
    for i, c in numbered:
        is_delete = getattr(c, "action", "insert") == "delete"
        keep = keep.when(chosen == i, F.lit(not is_delete))
        if is_delete:
            continue
        for col in out_cols:
            value = clause_value(c, col)
            projections[col] = (F.when(chosen == i, value) if projections[col] is None
                                else projections[col].when(chosen == i, value))
    select = []
    for col in out_cols:
        expr = projections[col]
        expr = default_value(col) if expr is None else expr.otherwise(default_value(col))
        select.append(expr.cast(types[col]).alias(col))
    return df.filter(keep).select(*select)


def _with_table_names(clause, columns: list[str]):
    """The clause with its assigned columns named as in the table."""
    field_name = "values" if isinstance(clause, WhenNotMatched) else "assignments"
    given = getattr(clause, field_name)
    if not given:
        return clause
    _refuse_unknown(given, columns)
    names = {c.lower(): c for c in columns}
    return replace(clause, **{field_name: {names[k.lower()]: v for k, v in given.items()}})


def merge(target: DataFrame, source: DataFrame, keys: list[str], clauses: list,
          schema_evolution: bool = False) -> DataFrame:
    """``MERGE INTO t USING s ON keys WHEN ...``: the merged table as a DataFrame.

    * The first clause (in order, per match kind) whose condition is TRUE applies.
    * Target rows that no clause touches are kept unchanged.
    * Several source rows matching one target row raise
      :class:`MergeConflictError` (checked eagerly) when a matched clause exists.
    * Results are cast to the target's column types. With ``schema_evolution``
      new source columns are appended to the target schema (NULL in untouched
      target rows); source columns missing from an ``UPDATE SET *`` keep the
      target value.

    Plan: target LEFT JOIN source carries the matched and not-matched-by-source
    clauses; source rows with no target match (an anti join) carry the insert
    clauses; the two are unioned. Unlike a full outer join, both joins let
    adaptive execution split a skewed key. NULL keys never match.
    """
    t_cols = target.columns
    s_cols = source.columns
    lower_t = {c.lower() for c in t_cols}
    new_cols = [c for c in s_cols if c.lower() not in lower_t] if schema_evolution else []
    out_cols = t_cols + new_cols
    types = {f.name: f.dataType for f in target.schema.fields}
    types.update({f.name: f.dataType for f in source.schema.fields if f.name in new_cols})
    s_has = {c.lower(): c for c in s_cols}
    clauses = [_with_table_names(c, out_cols) for c in clauses]
    numbered = list(enumerate(clauses))
    on_target = [(i, c) for i, c in numbered if not isinstance(c, WhenNotMatched)]
    inserts = [(i, c) for i, c in numbered if isinstance(c, WhenNotMatched)]
    has_matched = any(isinstance(c, WhenMatched) for _, c in on_target)
    if has_matched:
        assert_single_matches(target, source, keys)

    def null_of(col: str) -> Column:
        return F.lit(None).cast(types[col])

    def target_value(col: str) -> Column:
        return null_of(col) if col in new_cols else F.col(f"t.`{col}`")

    def source_value(col: str) -> Column:
        return F.col(f"s.`{s_has[col.lower()]}`") if col.lower() in s_has else null_of(col)

    # Target side: every target row, with its match (if any).
    if on_target:
        if has_matched:
            matches = source.withColumn(_S, F.lit(True))
        else:  # only presence matters: one row per source key
            matches = source.select(*keys).where(_non_null_keys(keys)).distinct().withColumn(_S, F.lit(True))
        joined = target.alias("t").join(matches.alias("s"), _key_condition("t", "s", keys), "left")
        is_matched = F.col(f"s.{_S}").isNotNull()

        def kind_of(c):
            return is_matched if isinstance(c, WhenMatched) else ~is_matched

        def on_target_value(c, col):
            if isinstance(c, WhenMatched) and c.assignments is None:
                return source_value(col) if col.lower() in s_has else target_value(col)
            return _resolve(c.assignments[col]) if col in c.assignments else target_value(col)

        target_side = _apply_clauses(joined, on_target, kind_of, out_cols, types, target_value,
                                     on_target_value, keep_untouched=True)
    else:
        target_side = target.alias("t").select(*[target_value(c).cast(types[c]).alias(c) for c in out_cols])

    if not inserts:
        return target_side

    # Source side: source rows whose key matches no target row (NULL keys included).
    unmatched = source.alias("s").join(target.select(*keys).alias("t"), _key_condition("s", "t", keys), "left_anti")

    def insert_value(c, col):
        if c.values is None:
            return source_value(col)
        return _resolve(c.values[col]) if col in c.values else null_of(col)

    source_side = _apply_clauses(unmatched.alias("s"), inserts, lambda c: F.lit(True), out_cols, types, null_of,
                                 insert_value, keep_untouched=False)
    return target_side.unionByName(source_side)


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Matched keys take the source row; unseen source keys are inserted."""
    return merge(target, source, keys, [WhenMatched("update"), WhenNotMatched()])


def insert_new_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key matches no target row (``WHEN NOT MATCHED THEN INSERT *``).

    Duplicates within the source are kept. Appending these rows to the target
    is the whole insert-only merge, so the target itself is never rewritten.
    """
    s = source.alias("s")
    t = target.select(*keys).alias("t")
    cond = None
    for k in keys:
        c = F.col(f"s.`{k}`") == F.col(f"t.`{k}`")
        cond = c if cond is None else cond & c
    return s.join(t, cond, "left_anti").select(*[F.col(f"s.`{c}`") for c in target.columns])
