"""Erasure of all that a set of tables holds about given keys, older versions included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.joins import distinct_keys
from lakeforge.operators.table_changes import delete_keys
from lakeforge.operators.versioned import VersionedTable
from lakeforge.session import fresh_dir
from lakeforge.sources.filesystem import delete_path


def erase_keys(tables: dict[str, VersionedTable], keys: DataFrame, key: str, record_dir: str) -> None:
    """Remove every row with one of ``keys`` from the named ``tables``, and with it all their older versions.

    The keys are worked out once, before any table changes, and kept in a folder that is gone at the end. Tables are
    cleaned in the given order: one that ``keys`` is read from comes last, so that an erasure that was stopped finds the
    same keys when it is run again. Without keys nothing changes.

    Appends a row per table to ``record_dir``: time, number of keys and of erased rows, and in ``left_paths`` the
    unused folders that other processes wrote, which have to be deleted by hand.
    """
    spark, folder = keys.sparkSession, fresh_dir(keys.sparkSession, "erased_keys")
    try:
        distinct_keys(keys, key).write.parquet(folder)
        erased = spark.read.schema(keys.select(key).schema).parquet(folder)
        n = erased.count()
        for name, table in tables.items() if n else ():
            rows = delete_keys(table, erased, key)
            versions = table.expire(0, enforce_retention=False, now=table.latest().commit_time)
            left = versions.agg(F.array_distinct(F.flatten(F.collect_list("left_paths"))).alias("left_paths"))
            (left.select(F.current_timestamp().alias("erased_at"), F.lit(name).alias("table"), F.lit(n).cast("bigint").alias("keys"),
                         F.lit(rows).cast("bigint").alias("rows"), "left_paths").write.mode("append").parquet(record_dir))
    finally:
        delete_path(spark, folder)
