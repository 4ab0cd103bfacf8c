"""Incremental loading of Parquet files whose columns change over time.

A stream keeps track of the files; each of its batches first looks at the columns of its own files, so
that no file is read with columns that were settled before it landed. The saved schema, and with it
the table, grows by new columns and wider number types. Files already loaded are not written again: columns
that they lack read as NULL, and their narrower numbers are widened on reading.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.sources.filesystem import path_exists
from lakeforge.streaming.aggregates import query_id
from lakeforge.streaming.ingest import ANY_AGE

LISTING = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
SAVED = "version LONG, schema_json STRING"
#: Number types, each of which Parquet readers can read as any later one of its row.
WIDENING = [["tinyint", "smallint", "int", "bigint"], ["tinyint", "smallint", "int", "double"], ["float", "double"]]


def wider_type(name: str, a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both; ``ValueError`` if there is none."""
    if a == b:
        return a
    for row in WIDENING:
        if a.simpleString() in row and b.simpleString() in row:
            return max(a, b, key=lambda t: row.index(t.simpleString()))
    raise ValueError(f"column {name} changed from {a.simpleString()} to {b.simpleString()}, which no type holds without loss")


def widened(known: T.StructType, new: T.StructType) -> T.StructType:
    """``known`` with the new columns of ``new`` at its end, and wider types where they differ; names match in any case."""
    arrived = {f.name.lower(): f for f in new.fields}
    fields = [T.StructField(f.name, wider_type(f.name, f.dataType, arrived[f.name.lower()].dataType) if f.name.lower() in arrived else f.dataType) for f in known.fields]
    names = {f.name.lower() for f in known.fields}
    return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in new.fields if f.name.lower() not in names])


def schema_of(spark: SparkSession, files: list[str]) -> T.StructType:
    """The columns of all ``files`` together, read from their footers by Spark.

    Spark merges all of them at once unless a type changed among them; then each half is merged on its own.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(*files).schema
    except (PySparkException, Py4JJavaError):
        if len(files) == 1:
            raise
        half = len(files) // 2
        return widened(schema_of(spark, files[:half]), schema_of(spark, files[half:]))


def saved_versions(spark: SparkSession, schema_dir: str) -> list[T.StructType]:
    """The schemas saved so far, oldest first."""
    if not path_exists(spark, schema_dir):
        return []
    rows = spark.read.schema(SAVED).parquet(schema_dir).orderBy("version").collect()
    return [T.StructType.fromJson(json.loads(r["schema_json"])) for r in rows]


def load_drifting_files(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int = 1000, source_col: str = "source_file") -> None:
    """Load the files of ``landing_dir`` not loaded before into the table under ``root``, then stop.

    The table has the columns of all files loaded so far, and each row's file name in ``source_col``. Each batch writes a
    folder of its own, which it replaces if it is run again after a stop. A column whose type changed in a way
    that would lose values stops the load before anything of that batch is written.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files = sorted(r["path"] for r in batch.select("path").collect())
        if not files:
            return
        saved = saved_versions(session, f"{root}/_schema")
        found = schema_of(session, files)
        schema = widened(saved[-1], found) if saved else widened(T.StructType(), found)
        if not saved or schema != saved[-1]:
            session.createDataFrame([(len(saved), schema.json())], SAVED).coalesce(1).write.mode("append").parquet(f"{root}/_schema")
        rows = session.read.schema(schema).parquet(*files).withColumn(source_col, F.col("_metadata.file_name"))
        rows.write.mode("overwrite").parquet(f"{root}/data/query_id={query_id(session)}/batch_id={batch_id}")

    listing = spark.readStream.format("binaryFile").schema(LISTING).options(**ANY_AGE, maxFilesPerTrigger=files_per_batch).load(landing_dir)
    query = listing.select("path").writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(load).trigger(availableNow=True).start()
    query.awaitTermination()


def read_drifted(spark: SparkSession, root: str, source_col: str = "source_file") -> DataFrame:
    """The whole table with its latest columns."""
    schema = T.StructType([*saved_versions(spark, f"{root}/_schema")[-1].fields, T.StructField(source_col, T.StringType())])
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/data")
