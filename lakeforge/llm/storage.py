"""Written intermediate results: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeforge.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_rows(df: DataFrame, key, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``."""
    from pyspark.sql import functions as F

    share = min(1.0, most / max(1, df.count()))
    return df if share == 1.0 else df.filter(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30)))
