"""Data-quality rules (expectations) with warn, drop and fail actions.

A rule passes a row only when its predicate is TRUE; NULL counts as failing.
Violation counts are gathered with ``DataFrame.observe`` inside the job that
processes the rows, so recording them costs no extra pass over the data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")
COUNTS_SCHEMA = "rule STRING, action STRING, passed_records BIGINT, failed_records BIGINT"


class ExpectationFailed(RuntimeError):
    """A fail-action rule was violated; nothing was written."""


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, got {self.action!r}")

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def violation_counter(rules: list[Expectation]) -> list[Column]:
    """Aggregate columns counting rows and violations per rule (for ``observe``)."""
    return [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~r.passes()).alias(r.name) for r in rules]


def apply_expectations(df: DataFrame, rules: list[Expectation],
                       name: str | None = None) -> tuple[DataFrame, Observation | None]:
    """Apply rules to ``df``: warn keeps rows, drop filters them, fail aborts the job.

    Returns the resulting frame and an :class:`Observation` holding, once an
    action has run, the input row count (``__rows``) and the violation count of
    each rule, measured before any row is dropped. A streaming ``df`` reports
    the same metrics per micro-batch in the query progress under ``name``
    (``observedMetrics``), and no Observation is returned.
    """
    name = name or f"expectations_{uuid.uuid4().hex[:8]}"
    if df.isStreaming:
        obs = None
        out = df.observe(name, *violation_counter(rules))
    else:
        obs = Observation(name)
        out = df.observe(obs, *violation_counter(rules))
    for r in rules:
        if r.action == "drop":
            out = out.filter(r.passes())
        elif r.action == "fail":
            out = out.filter(F.assert_true(r.passes(), F.lit(
                f"expectation {r.name} violated: {r.predicate} (ON VIOLATION FAIL UPDATE)")).isNull())
    return out, obs


def record_counts(observation: Observation, rules: list[Expectation], target: str) -> DataFrame:
    """Append the rule counts of a finished job to the table ``target``, and return the table.

    One row per rule: rule, action, passed_records, failed_records.
    """
    spark, seen = SparkSession.active(), observation.get
    failed = {r: int(seen.get(r.name) or 0) for r in rules}
    rows = [(r.name, r.action, int(seen.get("__rows") or 0) - n, n) for r, n in failed.items()]
    spark.createDataFrame(rows, COUNTS_SCHEMA).coalesce(1).write.mode("append").parquet(target)
    return spark.read.schema(COUNTS_SCHEMA).parquet(target)


def flag_violations(df: DataFrame, rules: list[Expectation], prefix: str = "violates_") -> DataFrame:
    """Add a boolean column per rule, TRUE where the row fails it."""
    return df.select("*", *[(~r.passes()).alias(f"{prefix}{r.name}") for r in rules])


def quality_metrics(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    """One row per rule: rule, action, passed_records, failed_records.

    All rules are counted in a single aggregate, then unpivoted.
    """
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(~r.passes()).alias(f"__f{i}") for i, r in enumerate(rules)])
    stack = ", ".join(f"'{r.name}', '{r.action}', `__f{i}`" for i, r in enumerate(rules))
    return (agg.selectExpr("__rows", f"stack({len(rules)}, {stack}) AS (rule, action, failed_records)")
            .select("rule", "action", (F.col("__rows") - F.col("failed_records")).alias("passed_records"),
                    F.col("failed_records").cast("bigint").alias("failed_records")))


def failed_rule_names(rules: list[Expectation], sep: str = ",") -> Column:
    """Names of the rules a row fails, sorted by name and joined by ``sep``; '' if none."""
    ordered = sorted(rules, key=lambda r: r.name)
    return F.concat_ws(sep, *[F.when(~r.passes(), F.lit(r.name)) for r in ordered])
