from pyspark.sql import functions as F

from lakeforge.operators.maintenance import compact_files, file_ranges, zorder_cluster
from lakeforge.operators.versioned import VersionedTable
from lakeforge.sources.filesystem import file_inventory, total_bytes

# Made-up text with delimiters, quotes, spaces and empty values.
ODD_TEXT = [(1, "a,b", ' "q" '), (2, "  lead", "trail  "), (3, "", None), (4, "x|y", "back\\slash")]


def _small_files_table(spark, workdir):
    table = VersionedTable(spark, workdir)
    df = spark.range(0, 20000).select(
        (F.col("id") % 97).alias("a"), F.timestamp_seconds(F.col("id") * 37 % 100000).alias("t"),
        F.col("id").cast("string").alias("payload"))
    table.commit(df.repartition(24), "WRITE")
    return table, df


def test_compaction_makes_fewer_files_with_same_rows(spark, workdir):
    table, df = _small_files_table(spark, workdir)
    before = total_bytes(file_inventory(spark, table.latest().data_dirs, "*.parquet"))
    compact_files(table, target_file_bytes=before[1] // 3)
    after = total_bytes(file_inventory(spark, table.latest().data_dirs, "*.parquet"))
    assert after[0] < before[0] and after[0] <= 4
    assert table.read().exceptAll(df).count() == 0 and df.exceptAll(table.read()).count() == 0
    assert table.read(version=0).count() == 20000


def test_zorder_narrows_each_column_despite_an_outlier(spark, workdir):
    table = VersionedTable(spark, workdir)
    df = spark.range(20000).select(
        F.when(F.col("id") == 5, 10**9).otherwise(F.col("id") % 97).alias("a"),
        F.timestamp_seconds(F.col("id") * 37 % 100000).alias("t"),
        F.concat(F.char(F.lit(97) + F.col("id") * 7 % 26), F.lit("é")).alias("name"))
    table.commit(df.repartition(8), "WRITE")
    size = total_bytes(file_inventory(spark, table.latest().data_dirs, "*.parquet"))[1]
    for columns in (["a", "t"], ["name", "t"]):
        zorder_cluster(table, columns, target_file_bytes=size // 16)
        assert table.read().exceptAll(df).count() == 0 and df.exceptAll(table.read()).count() == 0
        widest = {"a": 97, "name": 26, "t": 100000}
        span = {"a": F.col("max_a") - F.col("min_a"), "name": F.ascii("max_name") - F.ascii("min_name"),
                "t": F.unix_timestamp("max_t") - F.unix_timestamp("min_t")}
        ranges = file_ranges(table, columns)
        for c in columns:
            assert ranges.agg(F.median(span[c])).first()[0] < 0.6 * widest[c], c
