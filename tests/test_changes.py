import pytest

from lakeforge.operators.changes import (WhenMatched, WhenNotMatched, WhenNotMatchedBySource, delete_where,
                                         insert_new_rows, merge, update_where, upsert)
from tests.conftest import rows

SCHEMA = "id BIGINT, name STRING, age INT, salary DOUBLE"


def test_update_reads_old_row_and_skips_null_condition(spark):
    df = spark.createDataFrame([(1, "a", 65, 100.0), (2, "b", None, 50.0), (3, "c", 30, None), (4, "d", 70, None)],
                               SCHEMA)
    out = update_where(df, "age >= 60", {"salary": "salary * 2", "age": "age + salary"})
    assert rows(out) == [(1, "a", 165, 200.0), (2, "b", None, 50.0), (3, "c", 30, None), (4, "d", None, None)]


def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, "a", 10, 1.0), (2, "b", None, 1.0), (3, "c", 40, 1.0)], SCHEMA)
    assert [r[0] for r in rows(delete_where(df, "age < 20"))] == [2, 3]
    assert delete_where(df).count() == 0
    assert delete_where(df).schema == df.schema


def test_upsert_null_keys_never_match_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 1, 1.0), (None, "t-null", 2, 2.0), (3, "c", 3, 3.0)], SCHEMA)
    source = spark.createDataFrame([(1, "A", None, None), (None, "s-null", 9, 9.0), (4, "D", 4, 4.0)], SCHEMA)
    once = upsert(target, source, ["id"])
    expected = [(None, "s-null", 9, 9.0), (None, "t-null", 2, 2.0), (1, "A", None, None), (3, "c", 3, 3.0),
                (4, "D", 4, 4.0)]
    assert rows(once) == expected
    # A NULL key is never a match, so only non-NULL keys are idempotent.
    twice = upsert(once.where("id IS NOT NULL"), source.where("id IS NOT NULL"), ["id"])
    assert rows(twice) == [r for r in expected if r[0] is not None]


def test_duplicate_source_match_fails(spark):
    target = spark.createDataFrame([(1, "a", 1, 1.0)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 1, 1.0), (1, "y", 2, 2.0)], SCHEMA)
    with pytest.raises(Exception, match="several source rows matched"):
        upsert(target, source, ["id"]).collect()


def test_insert_only_keeps_source_duplicates(spark):
    target = spark.createDataFrame([(1, "a", 1, 1.0)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 1, 1.0), (2, "y", 2, 2.0), (2, "y", 2, 2.0)], SCHEMA)
    new = insert_new_rows(target, source, ["id"])
    assert rows(new) == [(2, "y", 2, 2.0), (2, "y", 2, 2.0)]
    merged = target.unionByName(new)
    assert insert_new_rows(merged, source, ["id"]).count() == 0


def test_first_true_clause_wins(spark):
    target = spark.createDataFrame([(1, "a", 10, 1.0), (2, "b", 20, 2.0), (3, "c", 30, 3.0)], SCHEMA)
    source = spark.createDataFrame([(1, "A", 11, None), (2, "B", 21, 5.0), (5, "E", None, 5.0),
                                    (6, "F", 60, 6.0)], SCHEMA)
    clauses = [WhenMatched("delete", "s.salary IS NULL"), WhenMatched("update"),
               WhenNotMatched("s.age IS NOT NULL"), WhenNotMatchedBySource("update", "t.age > 25",
                                                                          {"salary": "t.salary + 100"})]
    assert rows(merge(target, source, ["id"], clauses)) == [(2, "B", 21, 5.0), (3, "c", 30, 103.0),
                                                            (6, "F", 60, 6.0)]


def test_conditional_update_leaves_null_comparisons(spark):
    schema = "id BIGINT, category STRING, product STRING"
    target = spark.createDataFrame([(1, "x", "p"), (2, None, "q"), (3, "y", "r")], schema)
    source = spark.createDataFrame([(1, "z", "P"), (2, "z", "Q"), (3, "y", "R")], schema)
    clauses = [WhenMatched("update", "t.category <> s.category", {"category": "s.category", "product": "s.product"})]
    assert rows(merge(target, source, ["id"], clauses)) == [(1, "z", "P"), (2, None, "q"), (3, "y", "r")]


def test_schema_evolution_adds_columns_and_keeps_missing(spark):
    target = spark.createDataFrame([(1, "a", 10, 1.0), (2, "b", 20, 2.0)], SCHEMA)
    source = spark.createDataFrame([(1, "A", 11, 1), (3, "C", 33, 3)], "id BIGINT, name STRING, age INT, grade INT")
    out = merge(target, source, ["id"], [WhenMatched("update"), WhenNotMatched()], schema_evolution=True)
    assert out.columns == ["id", "name", "age", "salary", "grade"]
    assert rows(out) == [(1, "A", 11, 1.0, 1), (2, "b", 20, 2.0, None), (3, "C", 33, None, 3)]


def test_unmatched_only_merge_keeps_target_rows_once(spark):
    target = spark.createDataFrame([(1, "a", 1, 1.0), (2, "b", 2, 2.0)], SCHEMA)
    source = spark.createDataFrame([(1, "x", 1, 1.0), (1, "y", 2, 2.0), (3, "z", 3, 3.0)], SCHEMA)
    clauses = [WhenNotMatched(), WhenNotMatchedBySource("delete")]
    assert rows(merge(target, source, ["id"], clauses)) == [(1, "a", 1, 1.0), (3, "z", 3, 3.0)]


def test_lookup_join_paths_agree(spark, workdir):
    from lakeforge.operators.joins import join_lookup
    # Made-up facts with a hot key, a NULL key and a key with no lookup row.
    facts = spark.createDataFrame([(1, 7)] * 5 + [(2, None), (3, 8), (4, 99)], "fid BIGINT, k BIGINT")
    spark.createDataFrame([(7, "seven"), (8, "eight")], "k BIGINT, name STRING").write.parquet(f"{workdir}/lk")
    lookup = spark.read.parquet(f"{workdir}/lk")
    broadcast = join_lookup(facts, lookup, "k", "k")
    shuffled = join_lookup(facts, lookup, "k", "k", byte_limit=0)
    assert rows(broadcast) == rows(shuffled)
    assert rows(shuffled.where("fid > 1")) == [(2, None, None), (3, 8, "eight"), (4, 99, None)]
    assert rows(join_lookup(facts, lookup, "k", "k", how="inner", byte_limit=0)) == sorted(
        [(1, 7, "seven")] * 5 + [(3, 8, "eight")])


def test_salted_stream_lookup_join(spark, workdir):
    from lakeforge.operators.joins import join_lookup
    facts = spark.createDataFrame([(1, 7)] * 5 + [(2, None), (3, 8), (4, 99)], "fid BIGINT, k BIGINT")
    facts.write.parquet(f"{workdir}/facts")
    spark.createDataFrame([(7, "seven"), (8, "eight")], "k BIGINT, name STRING").write.parquet(f"{workdir}/lk")
    stream = spark.readStream.schema("fid BIGINT, k BIGINT").parquet(f"{workdir}/facts")
    joined = join_lookup(stream, spark.read.parquet(f"{workdir}/lk"), "k", "k", byte_limit=0, salt_buckets=4)
    q = (joined.writeStream.format("parquet").option("checkpointLocation", f"{workdir}/ck")
         .trigger(availableNow=True).start(f"{workdir}/out"))
    q.awaitTermination()
    got = rows(spark.read.parquet(f"{workdir}/out"))
    assert got == sorted([(1, 7, "seven")] * 5 + [(2, None, None), (3, 8, "eight"), (4, 99, None)],
                         key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))


def test_broadcast_size_checks(spark, workdir):
    from lakeforge.operators.joins import fits_broadcast, input_bytes
    spark.range(100).write.parquet(f"{workdir}/small")
    files = spark.read.parquet(f"{workdir}/small")
    assert input_bytes(files) > 0
    assert fits_broadcast(files) and not fits_broadcast(files, byte_limit=1)
    derived = spark.range(50)  # reads no files: checked by a bounded row count
    assert input_bytes(derived) is None
    assert fits_broadcast(derived, row_limit=50) and not fits_broadcast(derived, row_limit=49)
