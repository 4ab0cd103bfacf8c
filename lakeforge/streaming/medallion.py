"""The bronze, silver and gold artist pipeline, refreshed incrementally.

* bronze: landed artist files appended once each, stamped with file name and load time;
* silver: new bronze rows checked by ``valid_artist_id`` (violations dropped and
  counted), then left-joined to the album and producer lookups as they are at
  refresh time (stream-static joins);
* gold: album count, total and average sales per artist genre and per producer,
  kept by complete-mode streaming aggregates whose state holds one row per group.

Each streaming write has its own checkpoint and each stage finishes before the
next starts, so a refresh can stop at any point and the next one resumes
without loss or double counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.operators.versioned import VersionedTable
from lakeforge.plans.artists import ARTIST_FILE_SCHEMA, VALID_ARTIST_ID, enrich_artists, silver_from, with_average
from lakeforge.session import fresh_dir
from lakeforge.sources.filesystem import make_folder
from lakeforge.sources.tables import read_table
from lakeforge.streaming.aggregates import run_complete_aggregate, start_complete_aggregate
from lakeforge.streaming.ingest import ANY_AGE, ingest_files, read_appended, run_to_table

GOLD_KEYS = {"genre": "artist_genre", "producer": "producer_name"}


@dataclass
class MedallionLayout:
    """Folders of one pipeline instance under ``root``."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def rule_counts(self) -> str:
        return self.path("rule_counts")

    def gold(self, name: str) -> str:
        return self.path(f"gold_{name}")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def bronze_schema(spark: SparkSession):
    return spark.createDataFrame([], ARTIST_FILE_SCHEMA + ", source_file STRING, ingestion_time TIMESTAMP").schema


def silver_schema(spark: SparkSession, albums: DataFrame, producers: DataFrame):
    empty = spark.createDataFrame([], bronze_schema(spark))
    return silver_from(empty, albums, producers)[0].schema


def append_silver(bronze: DataFrame, albums: DataFrame, producers: DataFrame, layout: MedallionLayout) -> dict:
    """Append what is new in the stream ``bronze`` to the silver table, and count its rows by rule.

    The counts are a table of their own over all rows read so far, kept by a stream with its own
    checkpoint, so a stop between the two loses nothing. Returns the rows newly dropped by rule.
    """
    rule = VALID_ARTIST_ID

    def dropped() -> int:
        counts = VersionedTable(bronze.sparkSession, layout.rule_counts)
        return counts.read().first()["failed_records"] if counts.exists() else 0

    before = dropped()
    run_to_table(silver_from(bronze, albums, producers)[0], layout.silver, layout.checkpoint("silver"))

    def by_rule(batch: DataFrame) -> DataFrame:
        return batch.agg(*[F.coalesce(F.sum(F.when(F.col("passed") == passed, F.col("n"))), F.lit(0)).alias(name)
                           for name, passed in (("passed_records", True), ("failed_records", False))]
                         ).select(F.lit(rule.name).alias("rule"), F.lit(rule.action).alias("action"), "*")

    run_complete_aggregate(bronze.select(rule.passes().alias("passed")), ["passed"], [F.count(F.lit(1)).alias("n")],
                           VersionedTable(bronze.sparkSession, layout.rule_counts), layout.checkpoint("rule_counts"), transform=by_rule, state_partitions=1)
    return {rule.name: dropped() - before}


def append_quarantine(spark: SparkSession, layout: MedallionLayout) -> None:
    """Append new bronze rows that the silver rule drops to the quarantine table, as they are.

    The stream has its own checkpoint, so it can be run at any time and again without loss or repeats.
    """
    bronze = spark.readStream.schema(bronze_schema(spark)).options(**ANY_AGE).parquet(layout.bronze)
    run_to_table(bronze.filter(~VALID_ARTIST_ID.passes()), layout.quarantine, layout.checkpoint("quarantine"))


def artist_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver artist table, appended from the bronze rows by a stream with its own checkpoint."""
    albums, producers = read_table(spark, data_dir, "albums"), read_table(spark, data_dir, "producers")
    loads = read_table(spark, data_dir, "artist_loads")
    # Streams take a single file only by a pattern; this one matches the table's name alone.
    bronze = spark.readStream.schema(loads.schema).options(**ANY_AGE).parquet(f"{data_dir}/artist_loads.parque[t]")
    layout = MedallionLayout(fresh_dir(spark, "artist_silver"))
    append_silver(bronze, albums, producers, layout)
    return read_appended(spark, layout.silver, silver_schema(spark, albums, producers))


def refresh(spark: SparkSession, landing_dir: str, albums: DataFrame, producers: DataFrame,
            layout: MedallionLayout) -> dict:
    """Run bronze, then silver, then both gold aggregates over what is new.

    Returns the rows dropped by ``valid_artist_id`` in this refresh.
    """
    ingest_files(spark, landing_dir, layout.bronze, layout.checkpoint("bronze"), ARTIST_FILE_SCHEMA)

    bronze_stream = spark.readStream.schema(bronze_schema(spark)).options(**ANY_AGE).parquet(layout.bronze)
    dropped = append_silver(bronze_stream, albums, producers, layout)

    # The two gold aggregates read silver independently, so they run side by side.
    silver_stream = spark.readStream.schema(silver_schema(spark, albums, producers)).options(**ANY_AGE).parquet(layout.silver)
    queries = [
        start_complete_aggregate(
            silver_stream, [key],
            [F.count("album_name").alias("count_of_albums"),
             F.sum("album_sales_in_million").cast("bigint").alias("total_sales_in_million")],
            VersionedTable(spark, layout.gold(name)), layout.checkpoint(f"gold_{name}"),
            transform=lambda b, k=key: with_average(b, k))
        for name, key in GOLD_KEYS.items()]
    for query in queries:
        query.awaitTermination()
    return dropped


def gold_table(spark: SparkSession, layout: MedallionLayout, name: str) -> DataFrame:
    return VersionedTable(spark, layout.gold(name)).read()


def start_continuous(spark: SparkSession, landing_dir: str, albums: DataFrame, producers: DataFrame, layout: MedallionLayout,
                     every: str = "1 second") -> list[StreamingQuery]:
    """Start two streams that run side by side until stopped: files into bronze, and bronze into silver.

    Each looks for new input ``every`` so often and has its own checkpoint, so both can stop and start again at any
    moment, together or alone. Silver rows also carry their file and whether the lookups knew them.
    """
    make_folder(spark, layout.bronze)
    ingest = ingest_files(spark, landing_dir, layout.bronze, layout.checkpoint("bronze"), ARTIST_FILE_SCHEMA, every=every)
    bronze = spark.readStream.schema(bronze_schema(spark)).options(**ANY_AGE).parquet(layout.bronze)
    silver = enrich_artists(bronze.filter(VALID_ARTIST_ID.passes()), albums, producers, traced=True)
    return [ingest, run_to_table(silver, layout.silver, layout.checkpoint("silver"), every=every)]


def finish(queries: list[StreamingQuery]) -> None:
    """Let everything landed so far pass through the chained streams, then stop them all."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def reconcile_files(spark: SparkSession, layout: MedallionLayout) -> DataFrame:
    """What became of each file's rows: how many reached bronze and silver, were dropped, or lack an album or producer.

    Counts rows as they stand in the two tables; repeated rows count each time.
    """
    bronze = read_appended(spark, layout.bronze, bronze_schema(spark)).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(~VALID_ARTIST_ID.passes()).alias("dropped_rows"))
    silver = read_appended(spark, layout.silver).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(~F.col("has_album")).alias("rows_without_album"),
        F.count_if(~F.col("has_producer")).alias("rows_without_producer"))
    return bronze.join(silver, "source_file", "left").fillna(0).select(
        "source_file", "bronze_rows", "silver_rows", "dropped_rows", "rows_without_album", "rows_without_producer")
