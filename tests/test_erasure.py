"""Erased artists leave no trace in any table, version or file."""

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.versioned import VersionedTable, VersionError, by_key
from lakeforge.plans.opera import apply_artist_changes, erase_deleted_artists

SCHEMA = ("artist_id BIGINT, artist_name STRING, artist_surname STRING, repertoire STRING, operation_date TIMESTAMP, operation STRING, "
          "change_id BIGINT, source_file STRING, landed_at TIMESTAMP")


@pytest.fixture(params=[None, by_key(["artist_id"], 4)], ids=["whole", "in parts"])
def tables(spark, workdir, request):
    """Made-up artists: 1 is deleted, 2 came back, 3 is known only from a change without a time, and one has no id."""
    told = [(1, "Gone", 1, "INSERT"), (1, "Gone", 5, "DELETE"), (1, "Gone", None, "UPDATE"), (2, "Back", 2, "DELETE"), (2, "Back", 4, "INSERT"),
            (3, "Odd", None, "DELETE"), (None, "None", 3, "DELETE"), (1, "Gone", 1, "INSERT")]
    rows = [(i, name, "X", "Opera", day and f"2024-01-0{day} 00:00:00", op, 10 * (i or 0) + (day or 0), "f", "2024-02-01 00:00:00") for i, name, day, op in told]
    changes = spark.createDataFrame(rows, SCHEMA.replace("TIMESTAMP", "STRING")).withColumns(
        {c: F.col(c).cast("timestamp") for c in ("operation_date", "landed_at")})
    published, _, quarantine = apply_artist_changes(changes)
    early, _, _ = apply_artist_changes(changes.filter("operation_date < '2024-01-05'"))
    bronze, current, held_back = [VersionedTable(spark, f"{workdir}/{name}") for name in ("bronze", "current", "quarantine")]
    bronze.commit(changes, "WRITE", parts=request.param)
    current.commit(early, "WRITE", parts=request.param)
    current.commit(published, "WRITE")
    held_back.commit(quarantine, "WRITE", parts=request.param)
    return bronze, current, held_back


def test_no_file_holds_an_erased_artist(spark, workdir, tables):
    bronze, current, quarantine = tables
    assert current.read(0).filter("artist_id = 1").count() == 1
    erase_deleted_artists(*tables, f"{workdir}/erasures")
    assert sorted((r.artist_id or 0, r.artist_name) for r in bronze.read().collect()) == [(0, "None"), (2, "Back"), (2, "Back"), (3, "Odd")]
    assert {r.artist_name for r in quarantine.read().collect()} == {"None", "Odd"}
    assert [r.artist_id for r in current.read().collect()] == [2]
    with pytest.raises(VersionError):
        current.read(0)
    for table in tables:
        files = spark.read.option("recursiveFileLookup", "true").schema(SCHEMA).parquet(f"{table.root}/data")
        assert files.filter("artist_name = 'Gone' OR artist_id = 1").count() == 0
    record = {r["table"]: (r["keys"], r["rows"], r["left_paths"]) for r in spark.read.parquet(f"{workdir}/erasures").collect()}
    assert record == {"current": (1, 0, []), "quarantine": (1, 1, []), "bronze": (1, 4, [])}


def test_erasing_again_changes_nothing(spark, workdir, tables):
    erase_deleted_artists(*tables, f"{workdir}/erasures")
    versions = [t.latest().version for t in tables]
    erase_deleted_artists(*tables, f"{workdir}/erasures")
    assert [t.latest().version for t in tables] == versions and spark.read.parquet(f"{workdir}/erasures").count() == 3
