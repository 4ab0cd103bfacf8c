import pytest
from pyspark.sql import functions as F

from lakeforge.operators.versioned import VersionedTable
from lakeforge.sources.copy_into import copy_into
from lakeforge.streaming.aggregates import run_complete_aggregate
from lakeforge.streaming.ingest import autoload, ingest_files, read_appended
from tests.conftest import rows

SCHEMA = "id BIGINT, grp STRING"


def _land(spark, landing, name, data):
    # Write one made-up landed file per call, into its own folder under the landing area.
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_ingest_loads_each_file_once_across_restarts(spark, workdir):
    landing, target, ckpt = f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ckpt"
    _land(spark, landing + "/a", "f1", [(1, "x"), (1, "x")])
    ingest_files(spark, landing + "/a", target, ckpt, SCHEMA, options={"recursiveFileLookup": "true"})
    _land(spark, landing + "/a", "f2", [(2, None)])
    ingest_files(spark, landing + "/a", target, ckpt, SCHEMA, options={"recursiveFileLookup": "true"})
    ingest_files(spark, landing + "/a", target, ckpt, SCHEMA, options={"recursiveFileLookup": "true"})
    out = read_appended(spark, target)
    assert rows(out.select("id", "grp")) == [(1, "x"), (1, "x"), (2, None)]
    assert out.where("ingestion_time IS NULL OR source_file IS NULL").count() == 0


def test_autoload_saves_schema_once(spark, workdir):
    landing = f"{workdir}/landing"
    _land(spark, landing, "f1", [(1, "x")])
    opts = {"recursiveFileLookup": "true"}
    autoload(spark, landing, f"{workdir}/t", f"{workdir}/ckpt", f"{workdir}/schema", options=opts)
    _land(spark, landing, "f2", [(2, "y")])
    autoload(spark, landing, f"{workdir}/t", f"{workdir}/ckpt", f"{workdir}/schema", options=opts)
    assert rows(read_appended(spark, f"{workdir}/t").select("id", "grp")) == [(1, "x"), (2, "y")]


def test_complete_aggregate_equals_batch_and_rerun_is_noop(spark, workdir):
    src, out = f"{workdir}/src", VersionedTable(spark, f"{workdir}/out")
    data = [(1, "a"), (2, None), (3, "a"), (4, "b")]
    for part in (data[:2], data[2:]):
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(src)
        stream = spark.readStream.schema(SCHEMA).parquet(src)
        run_complete_aggregate(stream, ["grp"], [F.count("grp").alias("n")], out, f"{workdir}/ckpt")
    version = out.latest().version
    stream = spark.readStream.schema(SCHEMA).parquet(src)
    run_complete_aggregate(stream, ["grp"], [F.count("grp").alias("n")], out, f"{workdir}/ckpt")
    assert out.latest().version == version
    assert rows(out.read()) == [(None, 0), ("a", 2), ("b", 1)]


def test_copy_into_skips_loaded_files_and_keeps_duplicates(spark, workdir):
    landing, target = f"{workdir}/landing", VersionedTable(spark, f"{workdir}/target")
    _land(spark, landing, "f1", [(1, "x"), (1, "x")])
    assert copy_into(spark, landing, target, SCHEMA, glob="*.parquet", options={"recursiveFileLookup": "true"}) == 1
    _land(spark, landing, "f2", [(2, "y")])
    assert copy_into(spark, landing, target, SCHEMA, glob="*.parquet", options={"recursiveFileLookup": "true"}) == 1
    assert copy_into(spark, landing, target, SCHEMA, glob="*.parquet", options={"recursiveFileLookup": "true"}) == 0
    assert rows(target.read().select("id", "grp")) == [(1, "x"), (1, "x"), (2, "y")]


def _write_changes(path, changes):
    # A made-up landed change file, written directly as one Parquet file.
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq
    base = datetime.datetime(2023, 1, 1)
    table = pa.table({
        "artist_id": pa.array([c[0] for c in changes], pa.int64()),
        "artist_name": pa.array([c[1] for c in changes], pa.string()),
        "artist_surname": pa.array(["s"] * len(changes), pa.string()),
        "repertoire": pa.array(["r"] * len(changes), pa.string()),
        "operation_date": pa.array([None if c[3] is None else base + datetime.timedelta(seconds=c[3])
                                    for c in changes], pa.timestamp("us", tz="UTC")),
        "operation": pa.array([c[2] for c in changes], pa.string()),
        "change_id": pa.array([c[4] for c in changes], pa.int64()),
    })
    pq.write_table(table, path)


def test_cdc_stream_equals_batch_for_late_files(spark, workdir):
    from lakeforge.plans import opera
    from lakeforge.streaming import cdc as cdc_stream
    files = [
        [(1, "a", "INSERT", 10, 1), (2, "b", "INSERT", 10, 2)],
        [(1, None, "DELETE", 30, 3), (3, "c", None, 5, 4), (None, "x", "INSERT", 1, 5)],
        [(1, "old", "UPDATE", 20, 6), (2, "b2", "UPDATE", 40, 7), (3, "c0", "UPDATE", None, 8)],  # late file
        [(1, "back", "INSERT", 50, 9), (2, "b2", "UPDATE", 40, 7)],  # revive 1; repeat of change 7
    ]
    landing, root = f"{workdir}/landing", f"{workdir}/cdc"
    import os
    os.makedirs(landing, exist_ok=True)
    for i, changes in enumerate(files):
        _write_changes(f"{landing}/changes_{i}.parquet", changes)
        cdc_stream.refresh(spark, landing, root, opera.CHANGE_FILE_SCHEMA, opera.apply_artist_changes, opera.KEYS)
    version = cdc_stream.stored_state(spark, root).latest().version
    cdc_stream.refresh(spark, landing, root, opera.CHANGE_FILE_SCHEMA, opera.apply_artist_changes, opera.KEYS)
    state = cdc_stream.stored_state(spark, root)
    assert state.latest().version == version
    current = state.read().where("operation IS NULL OR operation <> 'DELETE'")
    batch = spark.read.parquet(landing)
    expected, _, _ = opera.apply_artist_changes(batch)
    assert rows(current.select(*opera.CURRENT_COLUMNS)) == rows(expected)
    assert rows(expected.select("artist_id", "artist_name")) == [(1, "back"), (2, "b2"), (3, "c")]
    assert spark.read.parquet(f"{root}/quarantine").count() == 2


def test_silver_counts_dropped_rows_over_all_refreshes(spark, workdir):
    from lakeforge.streaming import medallion
    albums = spark.createDataFrame([], "album_id BIGINT, album_name STRING, album_genre STRING, release_date DATE, album_sales_in_million INT")
    producers = spark.createDataFrame([], "producer_id BIGINT, producer_name STRING, producer_country STRING, producer_type STRING, "
                                          "first_project_date DATE, last_project_date DATE")
    layout = medallion.MedallionLayout(workdir)
    for ids, dropped in (([1, None, None], 2), ([2, None], 1)):
        spark.createDataFrame([(i,) for i in ids], "artist_id BIGINT").coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        stream = spark.readStream.schema(medallion.bronze_schema(spark)).parquet(f"{workdir}/in")
        assert medallion.append_silver(stream, albums, producers, layout) == {"valid_artist_id": dropped}
    counts = medallion.VersionedTable(spark, layout.rule_counts).read()
    assert rows(counts) == [("valid_artist_id", "drop", 2, 3)]
    assert rows(spark.read.parquet(layout.silver).select("artist_id")) == [(1,), (2,)]


def test_ingest_runs_until_stopped(spark, workdir):
    import time

    from lakeforge.streaming.ingest import ingest_files
    spark.range(3).write.parquet(f"{workdir}/in")
    query = ingest_files(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/checkpoint", "id BIGINT", every="1 second")
    try:
        query.processAllAvailable()
        spark.range(3, 5).write.mode("append").parquet(f"{workdir}/in")
        until = time.time() + 30
        while spark.read.schema("id BIGINT").parquet(f"{workdir}/out").count() < 5 and time.time() < until:
            time.sleep(0.5)
        assert query.isActive
    finally:
        query.stop()
    assert rows(spark.read.parquet(f"{workdir}/out").select("id")) == [(i,) for i in range(5)]
