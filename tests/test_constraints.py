import pytest

from lakeforge.operators.constraints import (ConstraintViolation, add_check_constraint, check_violations,
                                             null_counts)
from lakeforge.operators.versioned import VersionedTable

SCHEMA = "id BIGINT, d DATE, sales DOUBLE"


def test_check_passes_on_null_and_add_is_refused_with_violations(spark, workdir):
    df = spark.createDataFrame([(1, None, 1.0), (2, None, 2.0)], SCHEMA).selectExpr(
        "id", "CASE WHEN id = 2 THEN DATE '2021-05-01' END AS d", "sales")
    assert [r["id"] for r in check_violations(df, "d >= DATE '2022-01-01'").collect()] == [2]
    table = VersionedTable(spark, workdir)
    table.commit(df, "CREATE TABLE AS SELECT")
    with pytest.raises(ConstraintViolation):
        add_check_constraint(table, "valid_date", "d >= DATE '2022-01-01'")
    assert table.latest().version == 0
    table.commit(df.where("id = 1"), "DELETE")
    add_check_constraint(table, "valid_date", "d >= DATE '2022-01-01'")
    with pytest.raises(Exception, match="valid_date"):
        table.commit(df, "WRITE", mode="append")
    assert table.read().count() == 1


def test_generated_column_computed_and_mismatch_rejected(spark, workdir):
    table = VersionedTable(spark, workdir)
    gen = {"adj": {"expr": "CAST(sales / 1.14 AS INT)", "type": "int", "comment": "adjusted"}}
    df = spark.createDataFrame([(1, None, 200.0), (2, None, 75.0), (3, None, None), (4, None, -200.0)], SCHEMA)
    table.commit(df.limit(0), "CREATE TABLE", properties={"generated": gen})
    table.commit(df, "WRITE", mode="append")
    got = {r["id"]: r["adj"] for r in table.read().collect()}
    assert got == {1: 175, 2: 65, 3: None, 4: -175}
    assert table.read().schema["adj"].metadata.get("comment") == "adjusted"
    bad = df.selectExpr("*", "7 AS adj")
    with pytest.raises(Exception, match="generated column adj"):
        table.commit(bad, "WRITE", mode="append")
    good = df.selectExpr("*", "CAST(sales / 1.14 AS INT) AS adj")
    table.commit(good, "WRITE", mode="append")
    assert table.read().count() == 8


def test_not_null_guard_fails_whole_write(spark, workdir):
    df = spark.createDataFrame([(1, None, 1.0), (2, None, None)], SCHEMA)
    assert {r["column_name"]: r["null_rows"] for r in null_counts(df, ["d", "sales"]).collect()} == {"d": 2, "sales": 1}
    table = VersionedTable(spark, workdir)
    table.commit(df.limit(0), "CREATE TABLE", properties={"not_null": ["sales"]})
    with pytest.raises(Exception, match="NOT NULL"):
        table.commit(df, "WRITE", mode="append")
    assert table.read().count() == 0
