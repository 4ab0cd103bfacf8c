import pytest

from lakeforge.operators.changes import WhenMatched, WhenNotMatched, WhenNotMatchedBySource, update_where
from lakeforge.operators.table_changes import delete_from_table, merge_into_table, update_table, upsert_table
from lakeforge.operators.versioned import VersionedTable, by_key
from tests.conftest import rows


def _table(spark, workdir, **options):
    table = VersionedTable(spark, workdir)
    table.commit(spark.range(10).selectExpr("id", "CAST(id * 10 AS INT) AS v", "id % 2 AS p"), "WRITE", **options)
    return table


def test_update_keeps_other_rows_and_the_old_version(spark, workdir):
    table = _table(spark, workdir)
    update_table(table, "id = 3", {"V": "v + 1"})
    assert table.latest().num_rows == 10
    assert rows(table.read().where("id IN (2, 3, 4)").select("id", "v")) == [(2, 20), (3, 31), (4, 40)]
    assert table.read(version=0).where("id = 3").first()["v"] == 30


def test_unknown_set_column_is_refused(spark):
    with pytest.raises(ValueError, match="salry"):
        update_where(spark.range(1), "id = 0", {"salry": "1"})


def test_changes_keep_the_partitioning(spark, workdir):
    table = _table(spark, workdir + "/with space", partition_by=["p"])
    update_table(table, "id = 3", {"v": "0"})
    delete_from_table(table, "id >= 8 OR v IS NULL")
    upsert_table(table, spark.range(7, 12).selectExpr("id", "-1 AS v", "5L AS p"), ["id"])
    assert table.latest().partition_columns == ["p"]
    assert table.latest().num_rows == table.read().count() == 12
    assert table.read().where("p = 5").count() == 5


def test_merge_from_a_computed_source_with_shuffled_joins(spark, workdir):
    table = _table(spark, workdir)
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        merge_into_table(table, spark.range(5, 15).selectExpr("id", "id AS grade"), ["id"],
                         [WhenMatched("update"), WhenNotMatched()], schema_evolution=True)
    finally:
        spark.conf.set(key, old)
    out = table.read()
    assert out.columns == ["id", "v", "p", "grade"] and out.count() == 15
    assert rows(out.where("id IN (4, 5)").select("id", "v", "grade")) == [(4, 40, None), (5, 50, 5)]


def test_expire_says_what_stays_on_disk(spark, workdir, monkeypatch):
    from lakeforge.operators import versioned
    table = _table(spark, workdir)
    delete_from_table(table, "id = 0")
    monkeypatch.setattr(versioned, "_CREATED_HERE", set())  # as if another process had written the table
    report = {r["version"]: r for r in table.expire(0, enforce_retention=False).collect()}
    assert report[0]["removed_paths"] == [] and len(report[0]["left_paths"]) == 1
    assert report[1]["status"] == "kept" and table.read().count() == 9


def test_changes_leave_untouched_parts_alone(spark, workdir):
    table = VersionedTable(spark, workdir)
    table.commit(spark.range(200).selectExpr("id", "CAST(id AS DOUBLE) AS pay"), "CREATE", parts=by_key(["id"], 16))
    source = spark.createDataFrame([(3, -1.0), (1000, 5.0)], "id INT, pay DOUBLE")

    def kept_after(change):
        before, old = set(table.latest().data_dirs), table.latest().num_rows
        change()
        assert table.latest().num_rows == table.read().count()
        return len(before & set(table.latest().data_dirs)), table.latest().num_rows - old

    assert kept_after(lambda: update_table(table, "id = 7", {"pay": "0"})) == (15, 0)
    assert kept_after(lambda: delete_from_table(table, "id = 9")) == (15, -1)
    kept, more = kept_after(lambda: upsert_table(table, source, ["id"]))
    assert kept >= 14 and more == 1
    assert kept_after(lambda: delete_from_table(table, "id < 0")) == (16, 0)
    found = {r.id: r.pay for r in table.read().collect()}
    assert found == {i: float(i) for i in range(200) if i != 9} | {7: 0.0, 3: -1.0, 1000: 5.0}
    # Changes that may reach any row, or move it, take the whole table.
    merge_into_table(table, source, ["id"], [WhenNotMatchedBySource("delete")])
    update_table(table, "id = 3", {"id": "id + 1"})
    assert upsert_table(table, spark.createDataFrame([(4, 1.0)], "id LONG, pay DOUBLE"), ["id"])
    assert {tuple(r) for r in table.read().collect()} == {(4, 1.0), (1000, 5.0)}
