"""Table constraints and generated columns, enforced when rows are written.

Table properties (kept with each version of a versioned table) may hold

* ``constraints``: ``{name: sql_predicate}``; CHECK semantics, so a NULL
  result passes, as in standard SQL;
* ``not_null``: a list of columns that may not hold NULL;
* ``generated``: ``{column: {"expr": sql, "type": ddl_type, "comment": text}}``.

Guards run inside the write job as a ``filter`` over ``assert_true`` (a guard
in a projection that nothing reads would be optimized away), so a violating
row fails the whole write and nothing is committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when existing rows violate a constraint being added."""


def check_passes(predicate: str) -> Column:
    """TRUE unless ``predicate`` is FALSE (CHECK constraint semantics)."""
    return F.coalesce(F.expr(predicate), F.lit(True))


def _guard(df: DataFrame, ok: Column, message: str) -> DataFrame:
    return df.filter(F.assert_true(ok, F.lit(message)).isNull())


def generated_value(spec: dict) -> Column:
    return F.expr(spec["expr"]).cast(spec["type"])


def with_generated_columns(df: DataFrame, generated: dict) -> DataFrame:
    """Compute omitted generated columns; check supplied ones equal the expression."""
    for name, spec in generated.items():
        value = generated_value(spec)
        meta = {"comment": spec["comment"]} if spec.get("comment") else {}
        if name in df.columns:
            df = _guard(df, F.col(name).cast(spec["type"]).eqNullSafe(value),
                        f"generated column {name} must equal {spec['expr']}")
            df = df.withColumn(name, F.col(name).cast(spec["type"]).alias(name, metadata=meta))
        else:
            df = df.withColumn(name, value.alias(name, metadata=meta))
    return df


def guard_constraints(df: DataFrame, constraints: dict, not_null: list[str]) -> DataFrame:
    """Fail the write on any row violating a CHECK or NOT NULL constraint."""
    for column in not_null:
        df = _guard(df, F.col(column).isNotNull(), f"NOT NULL constraint violated for column {column}")
    for name, predicate in constraints.items():
        df = _guard(df, check_passes(predicate), f"CHECK constraint {name} ({predicate}) violated")
    return df


def enforce_on_write(df: DataFrame, properties: dict) -> DataFrame:
    """Apply generated columns, then constraint guards, from table properties."""
    if properties.get("generated"):
        df = with_generated_columns(df, properties["generated"])
    if properties.get("constraints") or properties.get("not_null"):
        df = guard_constraints(df, properties.get("constraints", {}), properties.get("not_null", []))
    return df


def check_violations(df: DataFrame, predicate: str) -> DataFrame:
    """Rows of ``df`` for which the CHECK ``predicate`` is FALSE."""
    return df.filter(~check_passes(predicate))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: column_name, null_rows; computed in one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)")


def add_check_constraint(table, name: str, predicate: str) -> int:
    """Add a CHECK constraint to a versioned table after verifying existing rows.

    Refused, with the table left unchanged, when any current row violates it.
    """
    violations = check_violations(table.read(), predicate).limit(1).count()
    if violations:
        raise ConstraintViolation(f"cannot add CHECK constraint {name}: existing rows violate {predicate}")
    constraints = dict(table.properties.get("constraints", {}))
    constraints[name] = predicate
    return table.set_properties({"constraints": constraints}, "ADD CONSTRAINT")
