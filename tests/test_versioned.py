from datetime import timedelta

import pytest

from lakeforge.operators.changes import delete_where
from lakeforge.operators.versioned import SchemaMismatchError, VersionedTable, VersionError
from lakeforge.sources.filesystem import path_exists


def _table(spark, workdir, n=5):
    table = VersionedTable(spark, workdir)
    table.commit(spark.range(n).selectExpr("id", "CAST(id * 10 AS INT) AS v"), "CREATE TABLE AS SELECT")
    return table


def test_versions_history_and_time_travel(spark, workdir):
    table = _table(spark, workdir)
    table.commit(spark.range(5, 7).selectExpr("id", "CAST(id * 10 AS INT) AS v"), "WRITE", mode="append")
    table.commit(delete_where(table.read(), "id < 2"), "DELETE")
    hist = {r["version"]: (r["operation"], r["num_rows"]) for r in table.history().collect()}
    assert hist == {0: ("CREATE TABLE AS SELECT", 5), 1: ("WRITE", 7), 2: ("DELETE", 5)}
    assert table.read(version=0).count() == 5
    assert table.read(version=1).count() == 7
    t0, t1 = table.entry(0).commit_time, table.entry(1).commit_time
    assert table.read(timestamp=t0 + (t1 - t0) / 2).count() == 5
    with pytest.raises(VersionError):
        table.read(timestamp=t0 - timedelta(seconds=1))
    assert len(table.entry(1).data_dirs) == 2  # the append reuses version 0's files


def test_failed_write_leaves_last_version(spark, workdir):
    table = _table(spark, workdir)
    table.set_properties({"constraints": {"positive": "v >= 0"}})
    bad = spark.createDataFrame([(9, -1)], "id BIGINT, v INT")
    with pytest.raises(Exception, match="positive"):
        table.commit(bad, "WRITE", mode="append")
    assert table.latest().version == 1
    assert table.read().count() == 5
    table.commit(spark.createDataFrame([(9, 1)], "id BIGINT, v INT"), "WRITE", mode="append")
    assert table.read().count() == 6


def test_schema_check_on_overwrite_and_append(spark, workdir):
    table = _table(spark, workdir)
    other = spark.range(3).selectExpr("id", "'x' AS v")
    with pytest.raises(SchemaMismatchError):
        table.commit(other, "WRITE", mode="overwrite", check_schema=True)
    with pytest.raises(SchemaMismatchError):
        table.commit(other, "WRITE", mode="append")
    table.commit(other, "CREATE OR REPLACE TABLE AS SELECT")
    assert [f.dataType.simpleString() for f in table.read().schema] == ["bigint", "string"]
    assert [f.dataType.simpleString() for f in table.read(version=0).schema] == ["bigint", "int"]


def test_delete_all_keeps_schema_and_restore_is_new_version(spark, workdir):
    table = _table(spark, workdir)
    table.commit(delete_where(table.read()), "DELETE")
    assert table.read().count() == 0 and table.read().columns == ["id", "v"]
    table.restore(0)
    assert table.latest().version == 2 and table.latest().operation == "RESTORE"
    assert table.read().count() == 5


def test_expire_refuses_short_retention_and_keeps_current(spark, workdir):
    table = _table(spark, workdir)
    table.commit(table.read().where("id > 0"), "DELETE")
    table.commit(table.read().where("id > 1"), "DELETE")
    with pytest.raises(ValueError, match="168"):
        table.expire(retention_hours=1)
    dry = {r["version"]: r["status"] for r in table.expire(0, enforce_retention=False, dry_run=True).collect()}
    assert dry == {0: "removed", 1: "removed", 2: "kept"}
    assert table.read(version=0).count() == 5  # dry run removed nothing
    old_dirs = table.entry(0).data_dirs
    table.expire(0, enforce_retention=False)
    assert not path_exists(spark, old_dirs[0])
    with pytest.raises(VersionError, match="removed"):
        table.read(version=0)
    assert table.read().count() == 3


def test_shallow_clone_shares_files_and_fails_when_source_expires(spark, workdir):
    source = _table(spark, workdir + "/src")
    clone = source.shallow_clone(workdir + "/clone")
    assert clone.latest().data_dirs == source.latest().data_dirs
    clone.commit(clone.read().where("id > 2"), "DELETE")
    assert clone.read().count() == 2 and source.read().count() == 5
    assert all(d.startswith(clone.root) for d in clone.latest().data_dirs)
    pinned = source.shallow_clone(workdir + "/pinned")
    source.commit(source.read().where("id > 0"), "DELETE")
    source.expire(0, enforce_retention=False)
    with pytest.raises(VersionError, match="removed data"):
        pinned.read()


def test_deep_clone_copies_and_syncs_only_changes(spark, workdir):
    source = _table(spark, workdir + "/src")
    clone = source.deep_clone(workdir + "/clone")
    first_dirs = clone.latest().data_dirs
    assert all(d.startswith(clone.root) for d in first_dirs)
    source.commit(spark.range(10, 12).selectExpr("id", "CAST(id AS INT) AS v"), "WRITE", mode="append")
    clone = source.deep_clone(workdir + "/clone")
    assert clone.read().count() == 7
    assert first_dirs[0] in clone.latest().data_dirs  # unchanged folder was not copied again
    assert len(clone.latest().data_dirs) == 2
    assert source.deep_clone(workdir + "/clone").latest().version == 1  # nothing new: no new version
    source.commit(source.read().where("id > 2"), "DELETE")
    clone = source.deep_clone(workdir + "/clone")
    assert clone.read().count() == 4 and len(clone.latest().data_dirs) == 1
