"""Artist lakehouse: silver enrichment, gold sales metrics, quality rules and
lookup joins between artist rows, albums and producers.

The silver step drops rows without an artist id (rule ``valid_artist_id``) and
left-joins album and producer lookups; gold groups silver rows by artist genre
or producer name. The same transformations serve the batch queries here and the
incremental pipeline in :mod:`lakeforge.streaming.medallion`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.metrics import rounded_ratio
from lakeforge.operators.change_feed import row_changes
from lakeforge.operators.joins import distinct_keys, join_lookup, sized_broadcast, unmatched_rows
from lakeforge.operators.quality import Expectation, apply_expectations, flag_violations, quality_metrics, record_counts
from lakeforge.operators.ranking import with_rank
from lakeforge.operators.versioned import VersionedTable, by_key
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table

#: Declared schema of landed artist files.
ARTIST_FILE_SCHEMA = ("artist_id BIGINT, artist_name STRING, artist_genre STRING, artist_country STRING, "
                      "album_id BIGINT, producer_id BIGINT")

VALID_ARTIST_ID = Expectation("valid_artist_id", "artist_id IS NOT NULL", "drop")
VALID_ALBUM_ID_WARN = Expectation("valid_album_id", "album_id IS NOT NULL", "warn")

SILVER_COLUMNS = ["artist_id", "artist_name", "artist_genre", "artist_country", "album_name", "album_genre",
                  "album_release_date", "album_sales_in_million", "producer_name", "producer_country",
                  "producer_type", "first_project_date", "last_project_date"]


#: Columns of a silver row that tell which file and album it came from and which lookups knew it.
TRACE_COLUMNS = ["source_file", "album_id", "has_album", "has_producer"]


def album_lookup(albums: DataFrame, traced: bool = False) -> DataFrame:
    """The album columns of silver rows, by ``album_id``."""
    found = albums.select("album_id", "album_name", "album_genre", F.col("release_date").alias("album_release_date"), "album_sales_in_million")
    return found.withColumn("has_album", F.lit(True)) if traced else found


def enrich_artists(artists: DataFrame, albums: DataFrame, producers: DataFrame, traced: bool = False) -> DataFrame:
    """Silver rows: artist rows left-joined to album and producer lookups; ``traced`` adds ``TRACE_COLUMNS``.

    Works on batch and streaming ``artists`` (stream-static joins). Lookup
    columns are NULL where the id is NULL or has no match; nothing is trimmed
    or case-folded.
    """
    album_cols = album_lookup(albums, traced)
    producer_cols = producers.select("producer_id", "producer_name", "producer_country", "producer_type",
                                     "first_project_date", "last_project_date")
    if traced:
        producer_cols = producer_cols.withColumn("has_producer", F.lit(True))
    joined = join_lookup(artists, album_cols, "album_id", "album_id")
    joined = join_lookup(joined, producer_cols, "producer_id", "producer_id")
    if traced:
        joined = joined.fillna(False, ["has_album", "has_producer"])
    return joined.select(*SILVER_COLUMNS, *(TRACE_COLUMNS if traced else []))


def silver_from(artists: DataFrame, albums: DataFrame, producers: DataFrame, metrics_name: str | None = None):
    """Apply the silver quality rule, then enrich; returns (silver, observation).

    For a streaming input the violation counts appear in the query progress
    under ``metrics_name``.
    """
    kept, obs = apply_expectations(artists, [VALID_ARTIST_ID], metrics_name)
    return enrich_artists(kept, albums, producers), obs


def sales_metrics(silver: DataFrame, key: str) -> DataFrame:
    """Gold metrics per ``key``: album count, total and average album sales.

    ``count_of_albums`` counts rows with an album name; the total skips NULL
    sales; the average is total / count rounded half away from zero. The
    grouping is a hash aggregate with a map-side partial step, so a hot key
    does not concentrate rows before the shuffle.
    """
    agg = silver.groupBy(key).agg(
        F.count("album_name").alias("count_of_albums"),
        F.sum("album_sales_in_million").cast("bigint").alias("total_sales_in_million"))
    return with_average(agg, key)


def with_average(agg: DataFrame, key: str) -> DataFrame:
    return agg.select(key, "count_of_albums", "total_sales_in_million",
                      rounded_ratio("total_sales_in_million", "count_of_albums")
                      .alias("average_sales_per_album_in_million"))


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "artist_loads"), read_table(spark, data_dir, "albums"),
            read_table(spark, data_dir, "producers"))


def artist_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver artist table in one batch over all landed artist rows."""
    silver, _ = silver_from(*_inputs(spark, data_dir))
    return silver


def _replace_gold(spark: SparkSession, name: str, metrics: DataFrame) -> DataFrame:
    """Write ``metrics`` as the whole gold table and read it back."""
    table = VersionedTable(spark, fresh_dir(spark, f"gold_{name}"))
    table.commit(metrics, "CREATE OR REPLACE TABLE AS SELECT")
    return table.read()


def gold_artist_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album count, total and average album sales per artist genre (exact text)."""
    return _replace_gold(spark, "genre", sales_metrics(artist_silver_enrich(spark, data_dir), "artist_genre"))


def gold_artist_producer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album count, total and average album sales per producer name (exact text)."""
    return _replace_gold(spark, "producer", sales_metrics(artist_silver_enrich(spark, data_dir), "producer_name"))


@dataclass
class RestatedSilver:
    """A silver table that follows changes of its album lookup, with the gold tables over it.

    ``albums`` keeps the lookup that the silver rows were made with.
    """
    silver: VersionedTable
    albums: VersionedTable
    gold_genre: VersionedTable
    gold_producer: VersionedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> RestatedSilver:
        return cls(*[VersionedTable(spark, f"{root}/{name}") for name in ("silver", "albums", "gold_genre", "gold_producer")])

    def build(self, artists: DataFrame, albums: DataFrame, producers: DataFrame) -> None:
        """Write all tables from the artist rows; silver is divided by album."""
        self.albums.commit(albums, "CREATE TABLE AS SELECT")
        rows = enrich_artists(artists.filter(VALID_ARTIST_ID.passes()), albums, producers, traced=True)
        self.silver.commit(rows, "CREATE TABLE AS SELECT", parts=by_key(["album_id"], 16))
        self._refresh_gold()

    def restate(self, albums: DataFrame) -> bool:
        """Bring silver and gold up to date with a new lookup; returns whether anything changed.

        Albums that changed, appeared or left are found by comparing the lookups. Only parts of silver with
        such albums get their album columns anew; the version before stays readable. The new lookup is recorded last, so a
        restatement that was stopped is done again.
        """
        changed = row_changes(self.albums.read(), albums, ["album_id"])
        touched = {r[0] for r in changed.select(F.expr(self.silver.parts.number)).distinct().collect()}
        if not touched:
            return False
        rows = self.silver.read_parts(touched.__contains__)
        lookup = album_lookup(albums, traced=True)
        restated = join_lookup(rows.drop(*[c for c in lookup.columns if c != "album_id"]), lookup, "album_id", "album_id")
        self.silver.replace_parts(restated.fillna(False, ["has_album"]).select(*rows.columns), touched.__contains__, "RESTATE")
        self._refresh_gold()
        self.albums.commit(albums, "REPLACE")
        return True

    def _refresh_gold(self) -> None:
        silver = self.silver.read()
        self.gold_genre.commit(sales_metrics(silver, "artist_genre"), "CREATE OR REPLACE TABLE AS SELECT")
        self.gold_producer.commit(sales_metrics(silver, "producer_name"), "CREATE OR REPLACE TABLE AS SELECT")


def artist_sales(artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Latest name, albums and album sales of every artist; an album counts once for each artist that it was loaded with.

    The best album has the greatest sales, then the smallest id. Albums missing from the lookup don't count.
    """
    rows = artists.filter(VALID_ARTIST_ID.passes())
    # The latest landing is the smallest negated time; of its names, the smallest wins.
    named = F.when(F.col("artist_name").isNotNull(), F.struct((-F.unix_micros("landed_at")).alias("t"), "artist_name"))
    names = rows.groupBy("artist_id").agg(F.min(named)["artist_name"].alias("artist_name"))
    sold = F.col("album_sales_in_million").cast("bigint")
    best = F.min(F.struct(sold.isNull().alias("unknown"), (-sold).alias("sold"), "album_id", "album_name"))
    lookup = albums.select(F.col("album_id").alias("__album"), "album_name", "album_sales_in_million")
    pairs = join_lookup(rows.select("artist_id", "album_id").distinct(), lookup, "album_id", "__album", how="inner")
    totals = pairs.groupBy("artist_id").agg(F.count(F.lit(1)).alias("albums"), F.coalesce(F.sum(sold), F.lit(0)).alias("total_sales_in_million"), best.alias("best"))
    return names.join(totals, "artist_id", "left").select(
        "artist_id", "artist_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("albums", "total_sales_in_million")],
        F.col("best.album_id").alias("best_album_id"), F.col("best.album_name").alias("best_album_name"))


def gold_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists ranked by the sales of their albums; equal sales share a rank."""
    artists, albums, _ = _inputs(spark, data_dir)
    sales, target = artist_sales(artists, albums), fresh_dir(spark, "artist_sales")
    sales.write.parquet(target)
    return _replace_gold(spark, "chart", with_rank(spark.read.schema(sales.schema).parquet(target), "total_sales_in_million", "sales_rank"))


def gold_artist_clean_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold metrics per cleaned genre: genre text trimmed and lower-cased, so
    variants such as ``'rock '`` and ``'ROCK'`` form one group."""
    silver = artist_silver_enrich(spark, data_dir).withColumn("genre_key", F.lower(F.trim("artist_genre")))
    return sales_metrics(silver, "genre_key")


def artist_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing and failing artist rows per silver quality rule, one aggregate pass."""
    return quality_metrics(read_table(spark, data_dir, "artist_loads"), [VALID_ARTIST_ID])


def artist_expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist row plus a violation flag for the warn-only album rule.

    The rows are written, and the violation count that the same job observes is
    stored beside them in ``rule_counts``.
    """
    artists = read_table(spark, data_dir, "artist_loads")
    kept, observation = apply_expectations(artists, [VALID_ALBUM_ID_WARN])
    flagged, target = flag_violations(kept, [VALID_ALBUM_ID_WARN]), fresh_dir(spark, "artist_expect_warn")
    flagged.write.parquet(f"{target}/artists")
    record_counts(observation, [VALID_ALBUM_ID_WARN], f"{target}/rule_counts")
    return spark.read.schema(flagged.schema).parquet(f"{target}/artists")


def artist_expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fail-on-violation rule guarding an append to a table with a good version.

    The table's first version holds the artist rows that pass the rule. The
    update appends all artist rows under a fail rule: one violating row aborts
    the write, nothing is committed and the earlier version stays current.
    Returns the rule, its failing row count and whether the update applied.
    """
    artists = read_table(spark, data_dir, "artist_loads")
    rule = Expectation("valid_artist_id", "artist_id IS NOT NULL", "fail")
    table = VersionedTable(spark, fresh_dir(spark, "artist_expect_fail"))
    table.commit(artists.filter(rule.passes()), "WRITE")
    failing = quality_metrics(artists, [rule]).first()["failed_records"]
    guarded, _ = apply_expectations(artists, [rule])
    try:
        table.commit(guarded, "WRITE", mode="append")
        applied = True
    except Exception as exc:  # the guard raises inside the write job
        if rule.name not in str(exc):
            raise
        applied = False
    if not applied and table.latest().version != 0:
        raise RuntimeError("a failed update must leave the earlier version current")
    return spark.createDataFrame([(rule.name, int(failing), applied)],
                                 "rule STRING, failing_records BIGINT, applied BOOLEAN")


def artist_rows_missing_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist rows whose album id matches no album (NULL ids included)."""
    artists = read_table(spark, data_dir, "artist_loads")
    albums = read_table(spark, data_dir, "albums")
    return unmatched_rows(artists, albums, "album_id", "album_id")


def albums_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums referred to by at least one artist row (semi join on distinct keys)."""
    artists = read_table(spark, data_dir, "artist_loads")
    albums = read_table(spark, data_dir, "albums")
    keys = distinct_keys(artists, "album_id", "__k")
    return albums.join(keys, albums["album_id"] == keys["__k"], "left_semi")


def artist_album_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of artist rows and albums on album id.

    Written as artist rows LEFT JOIN albums, plus albums no artist row refers
    to; both halves keep hot and NULL keys splittable by adaptive execution.
    """
    artists = read_table(spark, data_dir, "artist_loads").select("artist_id", "artist_name", "album_id")
    albums = read_table(spark, data_dir, "albums").select("album_id", "album_name")
    left = join_lookup(artists, albums, "album_id", "album_id").select(
        "artist_id", "artist_name", "album_id", "album_name")
    albums_only = unmatched_rows(albums, artists, "album_id", "album_id").select(
        F.lit(None).cast("bigint").alias("artist_id"), F.lit(None).cast("string").alias("artist_name"),
        "album_id", "album_name")
    return left.unionByName(albums_only)


def albums_right_join_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every album with the artist rows that refer to it (artist RIGHT JOIN albums)."""
    artists = read_table(spark, data_dir, "artist_loads").select("artist_id", "artist_name", "album_id")
    albums = read_table(spark, data_dir, "albums").select("album_id", "album_name")
    matched = join_lookup(artists, albums, "album_id", "album_id", how="inner").select(
        "album_id", "album_name", "artist_id", "artist_name")
    albums_only = unmatched_rows(albums, artists, "album_id", "album_id").select(
        "album_id", "album_name", F.lit(None).cast("bigint").alias("artist_id"),
        F.lit(None).cast("string").alias("artist_name"))
    return matched.unionByName(albums_only)


def producer_genre_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every producer paired with every distinct album genre (exact text).

    The output is the full cross product by definition; the genre list is
    reduced by a distinct aggregate first and the producer list is broadcast
    only after its size is checked.
    """
    producers = read_table(spark, data_dir, "producers").select("producer_id", "producer_name")
    genres = (read_table(spark, data_dir, "albums").select("album_genre")
              .where(F.col("album_genre").isNotNull()).distinct())
    return genres.crossJoin(sized_broadcast(producers)).select("producer_id", "producer_name", "album_genre")


def top_albums_by_sales(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling albums, ranked by sales then album id.

    ``orderBy().limit()`` plans as a per-task top-n followed by a final merge;
    the rank is numbered over the ``n`` surviving rows only.
    """
    albums = read_table(spark, data_dir, "albums").where(F.col("album_sales_in_million").isNotNull())
    order = [F.col("album_sales_in_million").desc(), F.col("album_id").asc()]
    top = albums.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "album_id", "album_name", "album_sales_in_million")


def albums_name_pattern(spark: SparkSession, data_dir: str, pattern: str = "%ka") -> DataFrame:
    """Albums whose name matches a LIKE pattern (case-sensitive), with an upper-cased name."""
    albums = read_table(spark, data_dir, "albums")
    return albums.where(F.col("album_name").like(pattern)).select(
        "album_id", "album_name", F.upper("album_name").alias("album_name_upper"))


# Reference SQL (DuckDB dialect, raw tables registered as views) stating what
# the queries above return; tests compare each query with its statement.

_SILVER_SQL = """
    SELECT a.artist_id, a.artist_name, a.artist_genre, a.artist_country, al.album_name, al.album_genre,
           al.release_date AS album_release_date, al.album_sales_in_million, p.producer_name,
           p.producer_country, p.producer_type, p.first_project_date, p.last_project_date
    FROM artist_loads a
    LEFT JOIN albums al ON a.album_id = al.album_id
    LEFT JOIN producers p ON a.producer_id = p.producer_id
    WHERE a.artist_id IS NOT NULL"""

ARTIST_SILVER_ENRICH_SQL = _SILVER_SQL

_METRICS_SQL = """
    SELECT {key}, count(album_name) AS count_of_albums,
           CAST(sum(album_sales_in_million) AS BIGINT) AS total_sales_in_million,
           CAST(CASE WHEN count(album_name) > 0 THEN round(sum(album_sales_in_million)::DOUBLE / count(album_name))
                END AS DECIMAL(10,0)) AS average_sales_per_album_in_million
    FROM (""" + _SILVER_SQL + """) GROUP BY {key}"""

GOLD_ARTIST_GENRE_METRICS_SQL = _METRICS_SQL.format(key="artist_genre")
GOLD_ARTIST_PRODUCER_METRICS_SQL = _METRICS_SQL.format(key="producer_name")

GOLD_ARTIST_CLEAN_GENRE_METRICS_SQL = _METRICS_SQL.replace(
    "FROM (" + _SILVER_SQL + ") GROUP BY {key}",
    "FROM (SELECT *, lower(trim(artist_genre)) AS genre_key FROM (" + _SILVER_SQL + ")) GROUP BY {key}").format(
    key="genre_key")

GOLD_ARTIST_CHART_SQL = """
    WITH pairs AS (SELECT DISTINCT artist_id, b.* FROM artist_loads a JOIN albums b USING (album_id) WHERE artist_id IS NOT NULL),
    best AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY album_sales_in_million DESC NULLS LAST, album_id) AS place FROM pairs),
    names AS (SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name IS NULL, landed_at DESC, artist_name) AS place
              FROM artist_loads WHERE artist_id IS NOT NULL),
    sales AS (SELECT n.artist_id, any_value(n.artist_name) AS artist_name, count(b.album_id) AS albums,
                     CAST(coalesce(sum(b.album_sales_in_million), 0) AS BIGINT) AS total_sales_in_million,
                     min(b.album_id) FILTER (WHERE b.place = 1) AS best_album_id, min(b.album_name) FILTER (WHERE b.place = 1) AS best_album_name
              FROM names n LEFT JOIN best b ON b.artist_id = n.artist_id WHERE n.place = 1 GROUP BY n.artist_id)
    SELECT *, rank() OVER (ORDER BY total_sales_in_million DESC) AS sales_rank FROM sales"""

ARTIST_QUALITY_METRICS_SQL = """
    SELECT 'valid_artist_id' AS rule, 'drop' AS action,
           count(*) FILTER (WHERE artist_id IS NOT NULL) AS passed_records,
           count(*) FILTER (WHERE artist_id IS NULL) AS failed_records
    FROM artist_loads"""

ARTIST_EXPECT_WARN_SQL = "SELECT *, album_id IS NULL AS violates_valid_album_id FROM artist_loads"

ARTIST_EXPECT_FAIL_SQL = """
    SELECT 'valid_artist_id' AS rule, count(*) FILTER (WHERE artist_id IS NULL) AS failing_records,
           count(*) FILTER (WHERE artist_id IS NULL) = 0 AS applied
    FROM artist_loads"""

ARTIST_ROWS_MISSING_ALBUM_SQL = """
    SELECT * FROM artist_loads a WHERE NOT EXISTS (SELECT 1 FROM albums b WHERE b.album_id = a.album_id)"""

ALBUMS_WITH_ARTISTS_SQL = """
    SELECT * FROM albums b WHERE EXISTS (SELECT 1 FROM artist_loads a WHERE a.album_id = b.album_id)"""

ARTIST_ALBUM_FULL_JOIN_SQL = """
    SELECT a.artist_id, a.artist_name, coalesce(a.album_id, b.album_id) AS album_id, b.album_name
    FROM artist_loads a FULL OUTER JOIN albums b ON a.album_id = b.album_id"""

ALBUMS_RIGHT_JOIN_ARTISTS_SQL = """
    SELECT b.album_id, b.album_name, a.artist_id, a.artist_name
    FROM artist_loads a RIGHT JOIN albums b ON a.album_id = b.album_id"""

PRODUCER_GENRE_GRID_SQL = """
    SELECT p.producer_id, p.producer_name, g.album_genre
    FROM producers p CROSS JOIN (SELECT DISTINCT album_genre FROM albums WHERE album_genre IS NOT NULL) g"""

TOP_ALBUMS_BY_SALES_SQL = """
    SELECT CAST(row_number() OVER (ORDER BY album_sales_in_million DESC, album_id) AS INT) AS rank,
           album_id, album_name, album_sales_in_million
    FROM albums WHERE album_sales_in_million IS NOT NULL
    ORDER BY album_sales_in_million DESC, album_id LIMIT 10"""

ALBUMS_NAME_PATTERN_SQL = """
    SELECT album_id, album_name, upper(album_name) AS album_name_upper FROM albums WHERE album_name LIKE '%ka'"""
