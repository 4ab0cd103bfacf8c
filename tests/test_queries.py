"""Queries whose output is not fixed by one SQL statement, checked by their properties."""

from pyspark.sql import functions as F

from lakeforge.plans import employees, geographies, sales
from lakeforge.sources.tables import read_table


def test_version_history_rows(spark, data_dir):
    hist = employees.employees_version_history(spark, data_dir).orderBy("version").collect()
    assert [r["operation"] for r in hist] == ["CREATE TABLE AS SELECT", "UPDATE", "DELETE", "MERGE", "RESTORE"]
    n = read_table(spark, data_dir, "employees").count()
    assert hist[0]["num_rows"] == n and hist[4]["num_rows"] == n and hist[1]["num_rows"] == n
    assert all(a["commit_time"] < b["commit_time"] for a, b in zip(hist, hist[1:]))


def test_table_detail(spark, data_dir):
    row = employees.table_file_detail(spark, data_dir).first()
    assert row["num_rows"] == read_table(spark, data_dir, "employees").count()
    assert row["num_files"] >= 1 and row["size_in_bytes"] > 0 and row["version"] == 4


def test_binary_scan_holds_every_line(spark, data_dir):
    files = geographies.binary_file_scan(spark, data_dir)
    lines = read_table(spark, data_dir, "geo_lines")
    per_file = {r["source_file"]: r["n"] for r in lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {}
    for r in files.collect():
        got[r["source_file"]] = got.get(r["source_file"], 0) + bytes(r["content"]).decode("utf-8").count("\n")
        assert r["length"] == len(r["content"])
    assert got == per_file


def test_csv_reads(spark, data_dir):
    source = read_table(spark, data_dir, "product_sales")
    raw = sales.sales_csv_raw_read(spark, data_dir).first()
    assert raw["n_columns"] == 7 and raw["n_rows"] > source.count()
    header = sales.sales_csv_header_read(spark, data_dir)
    assert header.columns == ["sale_id", "sale_date", "product", "category", "price", "quantity", "sales"]
    assert all(t == "string" for _, t in header.dtypes)
    expected = source.select(F.col("sale_id").cast("string").alias("sale_id"), "product", "category")
    got = header.select("sale_id", "product", "category")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_partitioned_table_puts_date_last(spark, data_dir):
    out = sales.sales_partitioned_with_metadata(spark, data_dir)
    assert out.columns[-1] == "sale_date"
    assert out.where("insert_timestamp IS NULL OR source_file IS NULL").count() == 0
    assert out.count() == read_table(spark, data_dir, "product_sales").count()
