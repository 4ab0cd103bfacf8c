import os
import time

import pytest

from lakeforge.functions.nested import parse_json
from lakeforge.operators.versioned import VersionedTable
from lakeforge.plans.employees import age_views
from lakeforge.sources.copy_into import copy_into
from lakeforge.streaming.ingest import ingest_files


def test_old_files_landed_late_are_loaded(spark, tmp_path):
    landing, args = str(tmp_path / "in"), [str(tmp_path / "out"), str(tmp_path / "checkpoint"), "id LONG"]
    spark.range(3).coalesce(1).write.parquet(landing)
    ingest_files(spark, landing, *args)
    spark.range(3, 6).coalesce(1).write.mode("append").parquet(landing)
    old = time.time() - 30 * 86400
    seen = {x for x in os.listdir(landing) if x.endswith(".parquet")}
    newest = max(seen, key=lambda x: os.stat(f"{landing}/{x}").st_mtime_ns)
    os.utime(f"{landing}/{newest}", (old, old))
    ingest_files(spark, landing, *args)
    assert spark.read.parquet(args[0]).count() == 6


def test_failed_load_is_repeated_after_another_commit(spark, tmp_path, monkeypatch):
    source, table = str(tmp_path / "in"), VersionedTable(spark, str(tmp_path / "table"))
    table.commit(spark.range(2).selectExpr("id", "'first' AS source_file"), "CREATE")
    spark.range(3).coalesce(1).write.parquet(source)
    commit = VersionedTable.commit
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            copy_into(spark, source, table, "id LONG")
    commit(table, spark.range(2).selectExpr("id", "'other' AS source_file"), "WRITE")
    assert copy_into(spark, source, table, "id LONG") == 1
    assert copy_into(spark, source, table, "id LONG") == 0
    assert table.read().count() == 5


def test_global_view_is_readable_from_a_new_session(spark, data_dir):
    name = age_views(spark, data_dir)["global"]
    assert spark.newSession().table(name).count() == spark.table(name).count()


def test_text_beside_a_json_value_gives_null(spark):
    rows = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} {"a": 2}',), ('{"a": 3} x}',)], "t STRING")
    assert [r[0] for r in rows.select(parse_json("t", "STRUCT<a: INT>").getField("a")).collect()] == [1, None, None]
