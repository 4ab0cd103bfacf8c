"""Clustered files have narrow ranges on texts and dates alike."""

from pyspark.sql import functions as F

from lakeforge.plans.sales import sales_cluster_by_product
from lakeforge.sources.tables import read_table


def shares(df, column):
    """The share of rows that each file's range of ``column`` covers, on average."""
    rows = df.select("data_file", column).filter(F.col(column).isNotNull())
    ranges = rows.groupBy("data_file").agg(F.min(column).alias("low"), F.max(column).alias("high"))
    covered = ranges.join(rows.groupBy(column).count(), F.col(column).between(F.col("low"), F.col("high"))).groupBy("low", "high", ranges["data_file"]).agg(F.sum("count").alias("n"))
    return covered.agg(F.avg("n")).first()[0] / rows.count()


def test_sales_files_are_narrow_on_both_columns(spark, data_dir):
    found = sales_cluster_by_product(spark, data_dir).cache()
    source = read_table(spark, data_dir, "product_sales")
    assert found.select("data_file").distinct().count() >= 16
    assert found.drop("data_file").exceptAll(source).count() == 0 and found.count() == source.count()
    assert shares(found, "product") <= 2 / 3 and shares(found, "sale_date") <= 2 / 3


def test_late_differences_of_texts_count(spark, workdir):
    prefix = "the same long beginning of every name "
    spark.range(4000).selectExpr("id AS sale_id", "date_add(DATE '2022-01-01', CAST(id % 700 AS INT)) AS sale_date",
                                 f"concat('{prefix}', lpad(CAST(id * 7919 % 1000 AS STRING), 4, '0')) AS product", "'c' AS category",
                                 "1.0D AS price", "1 AS quantity", "1.0D AS sales").write.parquet(f"{workdir}/product_sales.parquet")
    found = sales_cluster_by_product(spark, workdir).cache()
    assert shares(found, "product") <= 0.5 and shares(found, "sale_date") <= 0.5
