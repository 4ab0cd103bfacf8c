"""Table maintenance jobs over versioned tables: file detail, compaction and
multi-column clustering. Each rewrite is committed as a new version, so readers
see the old or the new files, never a mix, and the old version stays readable
until it is expired.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.versioned import VersionedTable
from lakeforge.session import shared_root
from lakeforge.sources.filesystem import file_inventory, total_bytes

#: Target size of files written by compaction and clustering.
TARGET_FILE_BYTES = 128 * 1024 * 1024
#: Files that clustering writes at least.
LEAST_FILES = 16
#: Rows, at most about, from which clustering takes the values that part its buckets.
CUT_SAMPLE = 20_000


def table_detail(table: VersionedTable) -> DataFrame:
    """One row describing the current version: format, location, version, files, bytes, rows."""
    spark = table.spark
    e = table.latest()
    inventory = file_inventory(spark, e.data_dirs, "*.parquet")
    files, size = total_bytes(inventory)
    root = shared_root(spark)
    location = table.root[len(root):].lstrip("/") if table.root.startswith(root) else table.root
    comment = e.properties.get("comment")
    return spark.createDataFrame(
        [("parquet", location, e.version, e.operation, files, size, e.num_rows, e.partition_columns,
          comment, sorted(e.properties.get("constraints", {})))],
        "format STRING, location STRING, version BIGINT, last_operation STRING, num_files BIGINT, "
        "size_in_bytes BIGINT, num_rows BIGINT, partition_columns ARRAY<STRING>, comment STRING, "
        "constraints ARRAY<STRING>")


def files_for(size_bytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(size_bytes / max(1, target_bytes)))


def compact_files(table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite the current version's files as files near ``target_file_bytes``.

    The number of output files is the table's bytes over the target. Input
    splits already pack small files together, so ``coalesce`` merges them into
    that many tasks without a shuffle; each task writes one file.
    """
    e = table.latest()
    files, size = total_bytes(file_inventory(table.spark, e.data_dirs, "*.parquet"))
    n = files_for(size, target_file_bytes)
    df = table.read()
    return table.commit(df.coalesce(n), "OPTIMIZE",
                        parameters={"files_before": files, "target_file_bytes": target_file_bytes})


def _bucket(name: str, cuts: list) -> Column:
    """How many of ``cuts`` lie below the column's value; 0 for NULL."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(name))) if cuts else F.lit(0)


def _cuts(df: DataFrame, columns: list[str], rows: int, buckets: int) -> list[list]:
    """Values that part each column into about ``buckets`` groups of equal row counts, from a sample.

    They are values of the column itself, so texts that differ only late are told apart.
    """
    sample = df.filter(F.rand(7) < CUT_SAMPLE / rows) if rows > CUT_SAMPLE else df
    step = max(1, math.ceil(min(rows, CUT_SAMPLE) / buckets))
    found = sample.agg(*[F.filter(F.array_sort(F.collect_list(c)), lambda _, i: i % step == 0).alias(f"cuts{n}") for n, c in enumerate(columns)]).first()
    return [values[1:buckets] for values in found]


def z_value(buckets: list[Column], bits: int) -> Column:
    """Interleave the bits of each column's bucket number (a Z-order curve key)."""
    n = len(buckets)
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for i, bucket in enumerate(buckets):
            piece = F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)).cast("long"), bit * n + (n - 1 - i))
            z = z.bitwiseOR(piece)
    return z


def zorder_cluster(table: VersionedTable, columns: list[str], target_file_bytes: int = TARGET_FILE_BYTES,
                   bits: int = 6, least_files: int = LEAST_FILES) -> int:
    """Cluster the table's files on several columns (numbers, times or texts) with a Z-order curve.

    A sample gives values that cut each column into ``2 ** bits`` buckets of about equal row counts, so outlying
    values don't squeeze the others together. Each row's Z value interleaves the bits of its buckets;
    ``repartitionByRange`` on it, then on the columns, gives each file a narrow range of every clustered column, which
    lets filtered reads skip files. A hot value of one column is spread over files by the others, and equal rows
    by a hash. There are at least ``least_files`` files, since a single one leaves nothing to skip.
    """
    df = table.read()
    e = table.latest()
    buckets = [_bucket(c, cuts) for c, cuts in zip(columns, _cuts(df, columns, e.num_rows, 1 << bits))]
    _, size = total_bytes(file_inventory(table.spark, e.data_dirs, "*.parquet"))
    n = max(files_for(size, target_file_bytes), least_files)
    clustered = (df.withColumn("__z", z_value(buckets, bits))
                 .repartitionByRange(n, "__z", *columns, F.xxhash64(*df.columns)).sortWithinPartitions("__z", *columns).drop("__z"))
    return table.commit(clustered, "OPTIMIZE", parameters={"zorder_by": columns, "files": n})


def file_ranges(table: VersionedTable, columns: list[str], version: int | None = None) -> DataFrame:
    """Per data file of a version, the min and max of ``columns`` (for checking clustering)."""
    df = table.read(version=version)
    path = F.col("_metadata.file_path")
    return df.groupBy(path.alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.min(c).alias(f"min_{c}") for c in columns], *[F.max(c).alias(f"max_{c}") for c in columns])
