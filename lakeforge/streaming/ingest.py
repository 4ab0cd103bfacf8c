"""Incremental file ingestion into append-only tables.

The file stream source records every file it has read in its checkpoint, so
each landed file is loaded exactly once across runs, stops and restarts. The
Parquet file sink commits each micro-batch through its own log
(``_spark_metadata``), which readers of the target honour, so a failed batch
is never visible and a retried one is not duplicated.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.sources.filesystem import path_exists


#: Files count as new whatever their modification time; the default skips those a week older than the newest.
ANY_AGE = {"maxFileAge": "36500d"}


def stamped_stream(spark: SparkSession, landing_dir: str, schema: str | T.StructType, fmt: str = "parquet",
                   options: dict | None = None, source_col: str = "source_file",
                   time_col: str = "ingestion_time") -> DataFrame:
    """A stream of the files landing in ``landing_dir``, each row stamped with its
    file name and the time of the micro-batch that loaded it."""
    reader = spark.readStream.format(fmt).schema(schema).options(**ANY_AGE | (options or {}))
    stream = reader.load(landing_dir)
    return stream.select("*", F.col("_metadata.file_name").alias(source_col),
                         F.current_timestamp().alias(time_col))


def run_to_table(stream: DataFrame, target_dir: str, checkpoint_dir: str, query_name: str | None = None,
                 every: str | None = None):
    """Append ``stream`` to the Parquet folder ``target_dir``: process all available input, then stop.

    Returns the finished query (its ``recentProgress`` holds per-batch metrics). With ``every``
    (such as ``"10 seconds"``) the query looks for new input that often until it is stopped, and
    is returned while it runs.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .trigger(**({"processingTime": every} if every else {"availableNow": True})))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start(target_dir)
    if not every:
        query.awaitTermination()
    return query


def ingest_files(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                 schema: str | T.StructType, fmt: str = "parquet", options: dict | None = None,
                 every: str | None = None):
    """Load files not loaded before from ``landing_dir`` into the bronze folder ``target_dir``; ``every``: see :func:`run_to_table`."""
    stream = stamped_stream(spark, landing_dir, schema, fmt, options)
    return run_to_table(stream, target_dir, checkpoint_dir, every=every)


def read_appended(spark: SparkSession, target_dir: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Batch read of a streaming sink folder (only committed files)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target_dir)


def saved_schema(spark: SparkSession, landing_dir: str, schema_dir: str, fmt: str = "parquet",
                 options: dict | None = None) -> T.StructType:
    """The schema stored in ``schema_dir``, inferred from the landed files on first use.

    Later runs reuse the stored schema, so files landing afterwards cannot
    change it.
    """
    if path_exists(spark, schema_dir):
        return T.StructType.fromJson(json.loads(spark.read.text(schema_dir).first()[0]))
    schema = spark.read.format(fmt).options(**(options or {})).load(landing_dir).schema
    spark.createDataFrame([(schema.json(),)], "value STRING").coalesce(1).write.text(schema_dir)
    return schema


def autoload(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, schema_dir: str,
             fmt: str = "parquet", options: dict | None = None):
    """Continuously load landed files with a schema inferred once and saved.

    The schema location (read side) and the stream checkpoint (write side) are
    separate folders.
    """
    schema = saved_schema(spark, landing_dir, schema_dir, fmt, options)
    stream = stamped_stream(spark, landing_dir, schema, fmt, options)
    return run_to_table(stream, target_dir, checkpoint_dir)


def load_history(bronze: DataFrame, landing_log: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Rows each landed file brought into bronze, with the file's landing time.

    ``landing_log`` has one or more rows per file with ``landed_at``.
    """
    counts = bronze.groupBy(source_col).agg(F.count(F.lit(1)).alias("rows_loaded"))
    landed = landing_log.groupBy(source_col).agg(F.min("landed_at").alias("landed_at"))
    return counts.join(landed, source_col, "left").select(source_col, "landed_at", "rows_loaded")
