"""Product sales table: create-table-as-select, inserts, overwrites, replaces,
generated columns, constraints, partitioned tables and CSV round trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.changes import WhenMatched, WhenNotMatched
from lakeforge.operators.table_changes import merge_into_table
from lakeforge.operators.constraints import (ConstraintViolation, add_check_constraint, check_violations,
                                             null_counts)
from lakeforge.operators.maintenance import zorder_cluster
from lakeforge.operators.versioned import Parts, VersionedTable
from lakeforge.session import fresh_dir, unique_name
from lakeforge.sources.files import read_csv, read_csv_raw, write_csv
from lakeforge.sources.tables import read_table

SALES_DDL = ("sale_id BIGINT, sale_date DATE, product STRING, category STRING, price DOUBLE, "
             "quantity INT, sales DOUBLE")

# Generated column: sales adjusted by the 1.14 factor, truncated toward zero.
ADJUSTED_SALES = {"adjusted_sales": {"expr": "CAST(sales / 1.14 AS INT)", "type": "int",
                                     "comment": "sales divided by 1.14, truncated toward zero"}}
VALID_DATE = ("valid_date", "sale_date >= DATE '2022-01-01'")
NOT_NULL_COLUMNS = ["sale_date", "product"]

CONDITIONAL_MERGE_CLAUSES = [
    WhenMatched("update", condition="t.category <> s.category",
                assignments={"product": "s.product", "category": "s.category"}),
    WhenNotMatched(),
]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def sales_table(spark: SparkSession, data_dir: str, parts: Parts | None = None) -> VersionedTable:
    """Version 0 of a sales table, created from the product_sales rows."""
    table = VersionedTable(spark, fresh_dir(spark, "sales"))
    table.commit(sales(spark, data_dir), "CREATE TABLE AS SELECT", parts=parts)
    return table


def sales_ctas_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table created by CTAS, schema taken from the query."""
    return sales_table(spark, data_dir).read()


def sales_insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all sales rows again (no deduplication); the append adds one data folder."""
    table = sales_table(spark, data_dir)
    table.commit(sales(spark, data_dir), "WRITE", mode="append")
    return table.read()


def monthly_units_forecast(sales_rows: DataFrame, first: str, until: str, half_life: int = 24) -> DataFrame:
    """Units that each product may sell in any month from ``until`` on, judged by the months from ``first`` to then.

    This is the average month, in which a month counts half as much as one ``half_life`` months later. Both dates are first
    days of months. Products are told apart without case and outer spaces. Those sold only before ``first`` get 0.
    """
    start, end = date.fromisoformat(first), date.fromisoformat(until)
    months = (end.year - start.year) * 12 + end.month - start.month
    total = sum(0.5 ** (age / half_life) for age in range(1, months + 1))
    age = (F.lit(end.year) - F.year("sale_date")) * 12 + end.month - F.month("sale_date")
    units = F.when(F.col("sale_date") >= F.lit(start), F.col("quantity") * F.pow(F.lit(0.5), age / half_life))
    rows = sales_rows.filter(F.col("product").isNotNull() & (F.col("sale_date") < F.lit(end)))
    return rows.groupBy(F.lower(F.trim("product")).alias("product")).agg((F.coalesce(F.sum(units), F.lit(0.0)) / total).alias("forecast_units"))


def for_months(forecast: DataFrame, first: str, last: str) -> DataFrame:
    """One row per product and month."""
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    return forecast.select("product", F.explode(months).alias("month"), "forecast_units")


def sales_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would have been forecast for the last three months of 2024, beside the units sold in them.

    Also writes the forecast for the three months after, from all sales.
    """
    rows = sales(spark, data_dir)
    ahead = monthly_units_forecast(rows, "2022-01-01", "2025-01-01")
    VersionedTable(spark, fresh_dir(spark, "units_forecast")).commit(for_months(ahead, "2025-01-01", "2025-03-01"), "CREATE OR REPLACE TABLE AS SELECT")
    past = for_months(monthly_units_forecast(rows, "2022-01-01", "2024-10-01"), "2024-10-01", "2024-12-01")
    sold = rows.filter("sale_date >= '2024-10-01'").groupBy(F.lower(F.trim("product")).alias("product"), F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("quantity").alias("actual_units"))
    return past.join(sold, ["product", "month"], "left").fillna(0, ["actual_units"])


def write_days(sales_rows: DataFrame, folder: str) -> None:
    """Write sales into ``folder``, which keeps the files of each sale date apart. Dates that occur replace all that was there.

    Files of other dates stay as they are, and an empty delivery changes nothing. Spark puts the new files in place once all are
    written, so a load that fails before leaves the old rows readable.
    """
    (sales_rows.hint("rebalance", "sale_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sale_date").parquet(folder))


def reload_days(delivery: DataFrame, folder: str) -> None:
    """Replace the days in ``delivery`` whole; one with rows without a date fails, as they name no day."""
    dated = F.coalesce("sale_date", F.raise_error(F.lit("the delivery has rows without a sale date")).cast("date"))
    write_days(delivery.withColumn("sale_date", dated), folder)


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """The sales in a folder divided by day."""
    return spark.read.schema(SALES_DDL).parquet(folder).select(*[c.split()[0] for c in SALES_DDL.split(", ")])


def sales_cluster_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with its files laid out by product and date; ``data_file`` names each row's file."""
    table = sales_table(spark, data_dir)
    zorder_cluster(table, ["product", "sale_date"])
    return table.read().select("*", F.col("_metadata.file_name").alias("data_file"))


def monthly_report(rows: DataFrame) -> DataFrame:
    """Units and sales per calendar month and category, with share of the month, month before and year to date.

    The windows run over one row per month and category, after the rows have been added up. Months without
    sales have no row, so the month before is looked up by date and not by position.
    """
    sums = (rows.filter("sale_date IS NOT NULL").groupBy(F.trunc("sale_date", "month").alias("month"), "category")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales")))
    of_month, of_category = Window.partitionBy("month"), Window.partitionBy("category").orderBy("month")
    of_year = Window.partitionBy("category", F.year("month")).orderBy("month")
    all_sales = F.sum("total_sales").over(of_month)
    is_before = F.lag("month").over(of_category) == F.add_months("month", -1)
    return sums.select("month", "category", "units", "total_sales", F.when(all_sales != 0, F.col("total_sales") / all_sales).alias("share_of_month"),
                       F.when(is_before, F.lag("total_sales").over(of_category)).alias("previous_month_sales"),
                       F.sum("total_sales").over(of_year).alias("year_to_date_sales"))


def refresh_monthly_report(report: VersionedTable, rows: DataFrame) -> DataFrame:
    """Replace the whole report by one over ``rows``."""
    report.commit(monthly_report(rows), "CREATE OR REPLACE TABLE AS SELECT")
    return report.read()


def sales_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales report over all sales."""
    return refresh_monthly_report(VersionedTable(spark, fresh_dir(spark, "sales_report")), sales(spark, data_dir))


def sales_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows of the doubled sales table removed."""
    return sales_insert_append(spark, data_dir).distinct()


def sales_insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with a same-schema query; a different schema is rejected."""
    table = sales_table(spark, data_dir)
    table.commit(sales(spark, data_dir), "WRITE", mode="overwrite", check_schema=True)
    return table.read()


def revenue_band(df: DataFrame) -> DataFrame:
    """Add revenue_band: 'high' when sales >= 1000, 'low' below, NULL for NULL sales."""
    return df.withColumn("revenue_band", F.when(F.col("sales") >= 1000, "high")
                         .when(F.col("sales") < 1000, "low"))


def sales_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace rows and schema (CREATE OR REPLACE TABLE AS SELECT); the old version stays readable."""
    table = sales_table(spark, data_dir)
    table.commit(revenue_band(sales(spark, data_dir)), "CREATE OR REPLACE TABLE AS SELECT")
    return table.read()


def conditional_merge(table: VersionedTable, corrections: DataFrame) -> int:
    """Merge corrected sales: update product and category only when the category
    differs (a NULL target category is left alone); insert unseen sales."""
    return merge_into_table(table, corrections, ["sale_id"], CONDITIONAL_MERGE_CLAUSES)


def sales_generated_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sales table whose adjusted_sales column is computed on write from sales."""
    table = VersionedTable(spark, fresh_dir(spark, "sales_generated"))
    source = sales(spark, data_dir)
    table.commit(source.limit(0), "CREATE TABLE", properties={"generated": ADJUSTED_SALES})
    table.commit(source, "WRITE", mode="append")
    return table.read()


def sales_date_check_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows violating the sale-date CHECK constraint; adding it is refused while they exist."""
    table = sales_table(spark, data_dir)
    name, predicate = VALID_DATE
    try:
        add_check_constraint(table, name, predicate)
    except ConstraintViolation:
        pass
    return check_violations(table.read(), predicate).select("sale_id", "sale_date")


def sales_not_null_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the NOT NULL columns and whether a guarded write of all rows is accepted.

    The guard fails the whole write on the first NULL; nothing is committed.
    """
    source = sales(spark, data_dir)
    counts = null_counts(source, NOT_NULL_COLUMNS).collect()
    table = VersionedTable(spark, fresh_dir(spark, "sales_not_null"))
    table.commit(source.limit(0), "CREATE TABLE", properties={"not_null": NOT_NULL_COLUMNS})
    try:
        table.commit(source, "WRITE", mode="append")
        accepted = True
    except Exception as exc:
        if "NOT NULL constraint violated" not in str(exc):
            raise
        accepted = False
    return spark.createDataFrame([(r["column_name"], int(r["null_rows"]), accepted) for r in counts],
                                 "column_name STRING, null_rows BIGINT, write_accepted BOOLEAN")


def sales_partitioned_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """A commented external table partitioned by sale date, stamped with insert time and source file.

    The rebalance hint lets adaptive execution cluster rows by sale date
    before the write (few files per folder) while splitting large dates
    across tasks.
    """
    db = unique_name("lakeforge_sales")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_dir(spark, db)}'")
    name, location = f"{db}.sales_by_date", fresh_dir(spark, "sales_by_date")
    spark.sql(f"""CREATE TABLE {name} (sale_id BIGINT, product STRING, category STRING, price DOUBLE,
                  quantity INT, sales DOUBLE, insert_timestamp TIMESTAMP, source_file STRING, sale_date DATE)
                  USING parquet PARTITIONED BY (sale_date) LOCATION '{location}'
                  COMMENT 'Product sales by sale date, with load metadata'""")
    stamped = sales(spark, data_dir).select(
        "sale_id", "product", "category", "price", "quantity", "sales",
        F.current_timestamp().alias("insert_timestamp"), F.col("_metadata.file_name").alias("source_file"),
        "sale_date")
    stamped.hint("rebalance", "sale_date").write.insertInto(name)
    return spark.table(name)


def sales_csv_typed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales exported as pipe-delimited CSV with a header, read back with the declared schema."""
    path = fresh_dir(spark, "sales_pipe_csv")
    write_csv(sales(spark, data_dir), path, header=True, sep="|")
    return read_csv(spark, path, schema=SALES_DDL, header=True, sep="|")


def _comma_export(spark: SparkSession, data_dir: str) -> str:
    path = fresh_dir(spark, "sales_csv")
    write_csv(sales(spark, data_dir), path, header=True, sep=",")
    return path


def sales_csv_raw_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of a comma CSV export read with no options (header lines are rows)."""
    raw = read_csv_raw(spark, _comma_export(spark, data_dir))
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(raw.columns)).alias("n_columns"))


def sales_csv_header_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """A comma CSV export read with its header: names from the header, all values strings."""
    return read_csv(spark, _comma_export(spark, data_dir), header=True)


def product_counts_sql(stream: DataFrame) -> DataFrame:
    """Rows per product of a (streaming) sales frame, written in SQL over a temp view.

    ``count(product)`` skips NULL, so the NULL product group counts 0.
    """
    view = unique_name("sales_stream")
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(
        f"SELECT product, count(product) AS count_of_product FROM {view} GROUP BY product")


# Reference SQL (DuckDB dialect) for the queries above.
PRODUCT_SALES_SQL = "SELECT * FROM product_sales"
SALES_CTAS_SNAPSHOT_SQL = PRODUCT_SALES_SQL
SALES_INSERT_APPEND_SQL = PRODUCT_SALES_SQL + " UNION ALL " + PRODUCT_SALES_SQL
SALES_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM product_sales"
SALES_INSERT_OVERWRITE_SQL = PRODUCT_SALES_SQL
SALES_REPLACE_TABLE_SQL = """
    SELECT *, CASE WHEN sales >= 1000 THEN 'high' WHEN sales < 1000 THEN 'low' END AS revenue_band
    FROM product_sales"""
SALES_GENERATED_COLUMN_SQL = "SELECT *, CAST(trunc(sales / 1.14) AS INT) AS adjusted_sales FROM product_sales"
SALES_DATE_CHECK_CONSTRAINT_SQL = "SELECT sale_id, sale_date FROM product_sales WHERE sale_date < DATE '2022-01-01'"
SALES_NOT_NULL_GUARD_SQL = """
    SELECT 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL) AS null_rows,
           (SELECT count(*) FROM product_sales WHERE sale_date IS NULL OR product IS NULL) = 0 AS write_accepted
    FROM product_sales
    UNION ALL
    SELECT 'product', count(*) FILTER (WHERE product IS NULL),
           (SELECT count(*) FROM product_sales WHERE sale_date IS NULL OR product IS NULL) = 0
    FROM product_sales"""
SALES_CSV_TYPED_ROUND_TRIP_SQL = PRODUCT_SALES_SQL
SALES_MONTHLY_REPORT_SQL = """
    WITH m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
                      coalesce(sum(sales), 0) AS total_sales
               FROM product_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
    SELECT month, category, units, total_sales,
           total_sales / nullif((SELECT sum(o.total_sales) FROM m o WHERE o.month = m.month), 0) AS share_of_month,
           (SELECT o.total_sales FROM m o WHERE o.month = m.month - INTERVAL 1 MONTH AND o.category IS NOT DISTINCT FROM m.category) AS previous_month_sales,
           (SELECT sum(o.total_sales) FROM m o WHERE year(o.month) = year(m.month) AND o.month <= m.month
            AND o.category IS NOT DISTINCT FROM m.category) AS year_to_date_sales
    FROM m"""
