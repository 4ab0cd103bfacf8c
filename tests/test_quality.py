import pytest

from lakeforge.operators.quality import (Expectation, apply_expectations, failed_rule_names, flag_violations,
                                         quality_metrics, record_counts)


def _df(spark):
    return spark.createDataFrame([(1, 5, "s"), (None, -1, None), (3, None, "t"), (3, None, "t")],
                                 "id BIGINT, qty INT, supplier STRING")


def test_warn_keeps_rows_drop_filters_and_counts_before_dropping(spark):
    rules = [Expectation("has_id", "id IS NOT NULL", "drop"), Expectation("pos_qty", "qty > 0", "warn")]
    out, obs = apply_expectations(_df(spark), rules)
    assert out.count() == 3
    assert obs.get == {"__rows": 4, "has_id": 1, "pos_qty": 3}


def test_fail_aborts_with_rule_name(spark):
    out, _ = apply_expectations(_df(spark), [Expectation("has_id", "id IS NOT NULL", "fail")])
    with pytest.raises(Exception, match="has_id"):
        out.collect()


def test_metrics_and_flags(spark):
    rules = [Expectation("has_id", "id IS NOT NULL", "drop"), Expectation("pos_qty", "qty > 0", "warn")]
    got = {r["rule"]: (r["action"], r["passed_records"], r["failed_records"])
           for r in quality_metrics(_df(spark), rules).collect()}
    assert got == {"has_id": ("drop", 3, 1), "pos_qty": ("warn", 1, 3)}
    flags = flag_violations(_df(spark), rules).where("violates_pos_qty").count()
    assert flags == 3


def test_failed_rule_names_sorted(spark):
    rules = [Expectation("valid_supplier", "supplier IS NOT NULL"), Expectation("valid_qty", "qty > 0")]
    got = [r[0] for r in _df(spark).select(failed_rule_names(rules)).collect()]
    assert got == ["", "valid_qty,valid_supplier", "valid_qty", "valid_qty"]


def test_unknown_action_rejected():
    with pytest.raises(ValueError):
        Expectation("x", "true", "ignore")


def test_counts_of_a_finished_job_are_stored(spark, workdir):
    rules = [Expectation("has_id", "id IS NOT NULL", "drop"), Expectation("pos_qty", "qty > 0", "warn")]
    for _ in range(2):
        out, observation = apply_expectations(_df(spark), rules)
        out.write.mode("append").parquet(f"{workdir}/rows")
        stored = record_counts(observation, rules, f"{workdir}/counts")
    assert sorted(map(tuple, stored.collect())) == [("has_id", "drop", 3, 1)] * 2 + [("pos_qty", "warn", 1, 3)] * 2
