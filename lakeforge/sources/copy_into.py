"""Batch loading of files not loaded before (``COPY INTO``).

Files are tracked, not rows: duplicate rows within or across files are kept.
The record of loaded files belongs to the job and is separate from any stream
checkpoint. Listing uses the ``binaryFile`` source without reading contents.

Order of a load: choose the new files; record them against a new load id; commit
a version that carries this id (data, then audit row). Files count as loaded only
if a version with their load's id exists, so a retry after a failure loads them,
whatever else was committed in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.versioned import VersionedTable
from lakeforge.sources.filesystem import file_inventory, path_exists

LOADED_SCHEMA = "path STRING, load_id STRING"


def copy_into(spark: SparkSession, source_dir: str, target: VersionedTable, schema: str | T.StructType,
              fmt: str = "parquet", glob: str | None = None, options: dict | None = None,
              source_col: str = "source_file") -> int:
    """Append rows of files in ``source_dir`` that no earlier run loaded; return the file count."""
    log_dir = f"{target.root}/_copy_into"
    committed = target.history().select(F.get_json_object("operation_parameters", "$.load_id").alias("load_id"))
    listing = file_inventory(spark, [source_dir], glob).select("path")
    if path_exists(spark, log_dir):
        loaded = spark.read.schema(LOADED_SCHEMA).parquet(log_dir).join(committed, "load_id", "left_semi")
        listing = listing.join(loaded.select("path").distinct(), "path", "left_anti")
    new_files = sorted(r["path"] for r in listing.collect())
    if not new_files:
        return 0
    load_id = uuid.uuid4().hex
    spark.createDataFrame([(p, load_id) for p in new_files], LOADED_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(log_dir)
    rows = (spark.read.format(fmt).schema(schema).options(**(options or {})).load(new_files)
            .withColumn(source_col, F.col("_metadata.file_name")))
    target.commit(rows, "COPY INTO", mode="append" if target.exists() else "overwrite",
                  parameters={"files": len(new_files), "load_id": load_id})
    return len(new_files)
