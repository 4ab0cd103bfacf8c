"""Small file-system helpers over the Hadoop FileSystem API of the session.

They act on folder metadata only (exists, delete, rename, list); data always
moves through Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``. Callers pass only folders they created."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.delete(hpath, True))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents; an existing folder stays as it is."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(str(x.getPath().getName()) for x in fs.listStatus(hpath) if x.isDirectory())


def file_inventory(spark: SparkSession, paths: list[str], glob: str | None = None) -> DataFrame:
    """One row per data file under ``paths``: path, modificationTime, length.

    Uses the ``binaryFile`` source without selecting ``content``, so file bytes
    are never read; listing is done by Spark's file index (parallel for large
    folders).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(paths).select("path", "modificationTime", "length")


def total_bytes(inventory: DataFrame) -> tuple[int, int]:
    """(file count, total bytes) of an inventory; a one-row aggregate."""
    row = inventory.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])
