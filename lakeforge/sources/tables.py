"""Reading the raw input tables of the lakehouse.

Each raw table is one Parquet file or folder named ``<name>.parquet`` in a data
folder. The lakehouse's own tables are read with their declared schemas, which
skips the schema-inference job over file footers; other tables are inferred.
Reads are plain ``spark.read.parquet``, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw lakehouse tables.
RAW_SCHEMAS = {
    "artist_loads": ("artist_id BIGINT, artist_name STRING, artist_genre STRING, artist_country STRING, "
                     "album_id BIGINT, producer_id BIGINT, source_file STRING, landed_at TIMESTAMP"),
    "albums": ("album_id BIGINT, album_name STRING, album_genre STRING, release_date DATE, "
               "album_sales_in_million INT"),
    "producers": ("producer_id BIGINT, producer_name STRING, producer_country STRING, producer_type STRING, "
                  "first_project_date DATE, last_project_date DATE"),
    "artist_changes": ("artist_id BIGINT, artist_name STRING, artist_surname STRING, repertoire STRING, "
                       "operation_date TIMESTAMP, operation STRING, change_id BIGINT, source_file STRING, "
                       "landed_at TIMESTAMP"),
    "purchases": ("order_id BIGINT, supplier STRING, country STRING, quantity INT, purchase_price DOUBLE, "
                  "total_cost DOUBLE, source_file STRING, landed_at TIMESTAMP"),
    "product_sales": ("sale_id BIGINT, sale_date DATE, product STRING, category STRING, price DOUBLE, "
                      "quantity INT, sales DOUBLE"),
    "planets": "planet_id BIGINT, planet_age STRING, planet_name STRING, atmosphere STRING, discovered STRING",
    "employees": "id BIGINT, name STRING, surname STRING, age INT, salary DOUBLE",
    "employee_updates": "id BIGINT, name STRING, surname STRING, age INT, salary DOUBLE",
    "geo_lines": "line_id BIGINT, source_file STRING, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, infer: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` (declared schema unless ``infer``)."""
    reader = spark.read
    if not infer and name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
