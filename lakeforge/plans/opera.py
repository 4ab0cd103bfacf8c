"""Opera-artist change feed: change data capture into a current-state table,
late-arrival reporting, and maintenance (compaction, clustering) of the raw
change table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.cdc import apply_changes, is_delete, latest_per_key, split_unappliable
from lakeforge.operators.erasure import erase_keys
from lakeforge.operators.maintenance import compact_files, zorder_cluster
from lakeforge.operators.near_names import near_names
from lakeforge.operators.versioned import VersionedTable, by_key
from lakeforge.session import fresh_dir
from lakeforge.sources.tables import read_table

#: Declared schema of landed change files.
CHANGE_FILE_SCHEMA = ("artist_id BIGINT, artist_name STRING, artist_surname STRING, repertoire STRING, "
                      "operation_date TIMESTAMP, operation STRING, change_id BIGINT")
KEYS = ["artist_id"]
SEQUENCE = ["operation_date", "change_id"]
CONTROL_COLUMNS = ["operation", "operation_date", "source_file", "landed_at"]
CURRENT_COLUMNS = ["artist_id", "artist_name", "artist_surname", "repertoire", "change_id"]


def apply_artist_changes(changes: DataFrame, state: DataFrame | None = None):
    """(published, stored state, quarantine) for a batch of artist changes."""
    published, stored, quarantine = apply_changes(
        changes, KEYS, SEQUENCE, is_delete("operation"),
        except_columns=[c for c in CONTROL_COLUMNS if c in changes.columns], state=state)
    return published.select(*CURRENT_COLUMNS), stored, quarantine


def cdc_opera_artists_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current opera artists after applying the whole change feed in batch.

    Writes the quarantine (NULL key or sequence) and the current-state table
    as versioned tables and returns the current state as written.
    """
    changes = read_table(spark, data_dir, "artist_changes")
    published, _, quarantine = apply_artist_changes(changes)
    root = fresh_dir(spark, "opera_artists")
    VersionedTable(spark, f"{root}/quarantine").commit(quarantine, "WRITE")
    current = VersionedTable(spark, f"{root}/current")
    current.commit(published, "APPLY CHANGES", parameters={"keys": KEYS, "sequence_by": SEQUENCE})
    return current.read()


def erase_deleted_artists(bronze: VersionedTable, current: VersionedTable, quarantine: VersionedTable, record_dir: str) -> None:
    """Erase the artists whose latest change is a delete from all three tables, older versions included.

    Artists known only from changes that cannot be applied stay, and so do changes without an artist id.
    """
    applicable, _ = split_unappliable(bronze.read().select(*KEYS, *SEQUENCE, "operation"), KEYS, SEQUENCE)
    deleted = latest_per_key(applicable, KEYS, SEQUENCE).filter(is_delete("operation"))
    erase_keys({"current": current, "quarantine": quarantine, "bronze": bronze}, deleted, "artist_id", record_dir)


def opera_artists_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw change table after deleted artists were erased from it, from the current artists and from the quarantine."""
    changes = read_table(spark, data_dir, "artist_changes")
    published, _, unappliable = apply_artist_changes(changes)
    root = fresh_dir(spark, "opera_erase")
    bronze, current, quarantine = [VersionedTable(spark, f"{root}/{name}") for name in ("bronze", "current", "quarantine")]
    for table, rows in ((bronze, changes), (current, published), (quarantine, unappliable)):
        table.commit(rows, "CREATE TABLE AS SELECT", parts=by_key(KEYS))
    erase_deleted_artists(bronze, current, quarantine, f"{root}/erasures")
    return bronze.read()


def duplicate_artists(current: DataFrame) -> DataFrame:
    """Artists whose full name equals another's, or differs from it by one character, with the closest of them.

    Case and extra spaces don't count. Artists without a name or surname are left out.
    """
    spaced = F.regexp_replace(F.concat_ws(" ", "artist_name", "artist_surname"), " +", " ")
    artists = current.filter("artist_name IS NOT NULL AND artist_surname IS NOT NULL").select("artist_id", F.lower(F.trim(spaced)).alias("full_name"))
    names = artists.groupBy("full_name").agg(F.count(F.lit(1)).alias("n"), F.min("artist_id").alias("first"))
    pairs = near_names(names.select("full_name"), "full_name")
    others = names.select(F.col("full_name").alias("other"), F.col("n").alias("near_name"), F.col("first").alias("near_id"))
    near = pairs.join(others, "other").groupBy("full_name").agg(F.sum("near_name").alias("near_name"), F.min("near_id").alias("near_id"))
    named = artists.join(names, "full_name")
    second = named.filter("artist_id != first").groupBy("full_name").agg(F.min("artist_id").alias("second"))
    found = named.join(near, "full_name", "left").join(second, "full_name", "left")
    return found.filter("n > 1 OR near_id IS NOT NULL").select(
        "artist_id", "full_name", (F.col("n") - 1).alias("same_name"), F.coalesce("near_name", F.lit(0)).alias("near_name"),
        F.expr("CASE WHEN artist_id != first THEN first ELSE coalesce(second, near_id) END").alias("closest_id"))


def opera_duplicate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current opera artists who may be registered twice."""
    return duplicate_artists(cdc_opera_artists_apply(spark, data_dir))


def artist_periods(history: DataFrame) -> DataFrame:
    """The values of every artist with the period in which they held; deletes only end periods."""
    return history.filter(~is_delete("operation")).select(*CURRENT_COLUMNS, "valid_from", "valid_to")


def repertoire_counts(current: DataFrame) -> DataFrame:
    """Gold: number of current artists per repertoire (exact text, NULL its own group)."""
    return current.groupBy("repertoire").agg(F.count(F.lit(1)).alias("count_of_opera_artists"))


def cdc_repertoire_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current artists per repertoire, rebuilt in batch from the applied change feed."""
    changes = read_table(spark, data_dir, "artist_changes")
    published, _, _ = apply_artist_changes(changes)
    gold = VersionedTable(spark, fresh_dir(spark, "opera_repertoire"))
    gold.commit(repertoire_counts(published), "CREATE OR REPLACE TABLE AS SELECT")
    return gold.read()


def repertoire_by_month(changes: DataFrame, first: str, last: str) -> DataFrame:
    """Artists per repertoire at each month's end (UTC), with those who joined and left it in the month.

    An artist's latest change in a month gives the state at its end, whenever it landed. Only months with a change can
    alter a state, so each artist's months are compared with the one before, and the numbers of artists follow by
    adding up joins and leaves. ``first`` and ``last`` are the first days of the months reported; what came
    before counts as one month ahead of them.
    """
    applicable, _ = split_unappliable(changes, KEYS, SEQUENCE)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("operation_date") / 86_400).cast("int"))
    month = F.greatest(F.trunc(day, "month"), F.add_months(F.lit(first).cast("date"), -1))
    state = F.struct(*SEQUENCE, "repertoire", (~is_delete("operation")).alias("present"))
    ends = (applicable.select(*KEYS, month.alias("month"), state.alias("state")).filter(F.col("month") <= F.lit(last).cast("date"))
            .groupBy(*KEYS, "month").agg(F.max("state").alias("now")))
    ends = ends.withColumn("before", F.lag("now").over(Window.partitionBy(*KEYS).orderBy("month")))
    now, before = F.col("now.present"), F.coalesce("before.present", F.lit(False))
    same = now & before & F.col("now.repertoire").eqNullSafe(F.col("before.repertoire"))
    moves = F.array(F.struct(F.col("now.repertoire").alias("repertoire"), F.when(now & ~same, 1).otherwise(0).alias("joined"), F.lit(0).alias("left_artists")),
                    F.struct(F.col("before.repertoire").alias("repertoire"), F.lit(0).alias("joined"), F.when(before & ~same, 1).otherwise(0).alias("left_artists")))
    moves = ends.select("month", F.explode(moves).alias("m")).select("month", "m.*").filter("joined + left_artists > 0")
    counts = moves.groupBy("repertoire", "month").agg(F.sum("joined").alias("joined"), F.sum("left_artists").alias("left_artists"))
    # From here on there is a row per repertoire and month. A month without moves keeps the number of the last one with some.
    by_repertoire = Window.partitionBy("repertoire").orderBy("month")
    counts = counts.select("*", F.sum(F.col("joined") - F.col("left_artists")).over(by_repertoire).alias("artists"),
                           F.coalesce(F.add_months(F.lead("month").over(by_repertoire), -1), F.lit(last).cast("date")).alias("until"))
    months = counts.withColumn("moved", F.col("month")).withColumn("month", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    has_moves = F.col("month") == F.col("moved")
    return (months.select("month", "repertoire", "artists", *[F.when(has_moves, F.col(c)).otherwise(0).alias(c) for c in ("joined", "left_artists")])
            .filter((F.col("month") >= F.lit(first).cast("date")) & (F.col("artists") + F.col("joined") + F.col("left_artists") > 0)))


def opera_repertoire_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly numbers of opera artists per repertoire from 2022 to 2024, written as a whole table."""
    gold = VersionedTable(spark, fresh_dir(spark, "opera_repertoire_by_month"))
    gold.commit(repertoire_by_month(read_table(spark, data_dir, "artist_changes"), "2022-01-01", "2024-12-01"), "CREATE OR REPLACE TABLE AS SELECT")
    return gold.read()


def late_changes(changes: DataFrame) -> DataFrame:
    """Applicable changes flagged ``late``: a newer change of the same artist landed earlier.

    A change is late when some change of the same artist has a greater
    operation date and a strictly smaller landing time. The minimum landing
    time over strictly newer changes is computed in two levels so that a hot
    artist never lands in one task: per (artist, day) buckets give the
    minimum over later days (a window over the bucket table, at most one row
    per artist and day), and a window partitioned by (artist, day) gives the
    minimum over newer changes of the same day. Days balance the two levels:
    a hot artist has at most a few thousand buckets, each with a small share
    of its rows.
    """
    c = (changes.where(F.col("artist_id").isNotNull() & F.col("operation_date").isNotNull())
         .select("artist_id", "operation_date", "landed_at", "change_id", "source_file",
                 F.to_date("operation_date").alias("__bucket"),
                 F.unix_micros("operation_date").alias("__t")))
    buckets = c.groupBy("artist_id", "__bucket").agg(F.min("landed_at").alias("__bucket_min"))
    later_buckets = Window.partitionBy("artist_id").orderBy("__bucket").rowsBetween(1, Window.unboundedFollowing)
    buckets = buckets.select("artist_id", "__bucket", F.min("__bucket_min").over(later_buckets).alias("__later_buckets_min"))
    same_bucket = Window.partitionBy("artist_id", "__bucket").orderBy("__t").rangeBetween(1, Window.unboundedFollowing)
    flagged = (c.withColumn("__same_bucket_min", F.min("landed_at").over(same_bucket))
               .join(buckets, ["artist_id", "__bucket"], "left"))
    newer_min = F.least(F.col("__same_bucket_min"), F.col("__later_buckets_min"))
    return flagged.select("source_file", "landed_at", "change_id",
                          F.coalesce(newer_min < F.col("landed_at"), F.lit(False)).alias("late"))


def artist_changes_per_file_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed change file: its landing time, distinct changes and distinct late changes."""
    flagged = late_changes(read_table(spark, data_dir, "artist_changes"))
    # Repeated deliveries of a change collapse first; the per-file totals are then plain counts.
    per_change = flagged.groupBy("source_file", "change_id").agg(
        F.min("landed_at").alias("landed_at"), F.max("late").alias("late"))
    return per_change.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if("late").alias("late_changes"))


def bronze_change_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Raw change rows stored as one file per landed source file (version 0)."""
    changes = read_table(spark, data_dir, "artist_changes")
    names = changes.select("source_file").distinct()
    numbered = names.select(F.col("source_file").alias("__name"),
                            (F.row_number().over(Window.orderBy("source_file")) - 1).alias("__number"))
    landed = changes.join(numbered, F.col("source_file").eqNullSafe(F.col("__name")))
    table = VersionedTable(spark, fresh_dir(spark, "artist_changes_bronze"))
    table.commit(landed.repartitionById(max(1, names.count()), "__number").drop("__name", "__number"), "WRITE")
    return table


def changes_compact_files(spark: SparkSession, data_dir: str,
                          target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The bronze change table after compaction into fewer, larger files."""
    table = bronze_change_table(spark, data_dir)
    compact_files(table, target_file_bytes)
    return table.read()


def changes_zorder_cluster(spark: SparkSession, data_dir: str,
                           target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The change table after Z-order clustering on artist_id and operation_date."""
    table = bronze_change_table(spark, data_dir)
    zorder_cluster(table, ["artist_id", "operation_date"], target_file_bytes)
    return table.read()


# Reference SQL (DuckDB dialect) for the queries above.
_CURRENT_SQL = """
    SELECT artist_id, artist_name, artist_surname, repertoire, change_id FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY operation_date DESC, change_id DESC) AS rn
        FROM artist_changes WHERE artist_id IS NOT NULL AND operation_date IS NOT NULL)
    WHERE rn = 1 AND operation IS DISTINCT FROM 'DELETE'"""
CDC_OPERA_ARTISTS_APPLY_SQL = _CURRENT_SQL
OPERA_ARTISTS_ERASE_SQL = """
    SELECT * FROM artist_changes WHERE artist_id IS NULL OR artist_id NOT IN (
        SELECT artist_id FROM artist_changes WHERE artist_id IS NOT NULL AND operation_date IS NOT NULL GROUP BY artist_id
        HAVING arg_max(coalesce(operation, ''), (operation_date, change_id)) = 'DELETE')"""
OPERA_DUPLICATE_ARTISTS_SQL = """
    WITH a AS (SELECT artist_id, lower(trim(regexp_replace(artist_name || ' ' || artist_surname, ' +', ' ', 'g'), ' ')) AS full_name
               FROM (""" + _CURRENT_SQL + """) WHERE artist_name IS NOT NULL AND artist_surname IS NOT NULL),
    n AS (SELECT full_name, count(*) AS n, min(artist_id) AS first FROM a GROUP BY full_name),
    cuts AS (SELECT full_name, n, first, i, CASE WHEN i = 0 THEN full_name ELSE left(full_name, i - 1) || substr(full_name, i + 1) END AS cut
             FROM (SELECT *, CAST(unnest(range(0, length(full_name) + 1)) AS INT) AS i FROM n)),
    p AS (SELECT DISTINCT x.full_name, y.full_name AS other, y.n, y.first FROM cuts x JOIN cuts y ON x.cut = y.cut AND x.full_name != y.full_name
          AND (x.i = y.i OR x.i = 0 OR y.i = 0)),
    near AS (SELECT full_name, sum(n) AS near_name, min(first) AS near_id FROM p GROUP BY full_name)
    SELECT a.artist_id, a.full_name, (SELECT count(*) FROM a b WHERE b.full_name = a.full_name) - 1 AS same_name,
           CAST(coalesce(near_name, 0) AS BIGINT) AS near_name,
           coalesce((SELECT min(b.artist_id) FROM a b WHERE b.full_name = a.full_name AND b.artist_id != a.artist_id), near_id) AS closest_id
    FROM a LEFT JOIN near USING (full_name) WHERE closest_id IS NOT NULL"""
OPERA_ARTIST_HISTORY_SQL = """
    WITH counting AS (
        SELECT * FROM artist_changes WHERE artist_id IS NOT NULL AND operation_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY artist_id, operation_date ORDER BY change_id DESC) = 1)
    SELECT artist_id, artist_name, artist_surname, repertoire, change_id, operation_date AS valid_from, valid_to
    FROM (SELECT *, lead(operation_date) OVER (PARTITION BY artist_id ORDER BY operation_date) AS valid_to FROM counting)
    WHERE operation IS DISTINCT FROM 'DELETE'"""
CDC_REPERTOIRE_COUNT_SQL = ("SELECT repertoire, count(*) AS count_of_opera_artists FROM (" + _CURRENT_SQL
                            + ") GROUP BY repertoire")
ARTIST_CHANGES_PER_FILE_LATE_SQL = """
    WITH c AS (SELECT DISTINCT artist_id, operation_date, landed_at, change_id, source_file FROM artist_changes
               WHERE artist_id IS NOT NULL AND operation_date IS NOT NULL),
    flagged AS (
        SELECT c.*, EXISTS (SELECT 1 FROM c n WHERE n.artist_id = c.artist_id
                            AND n.operation_date > c.operation_date AND n.landed_at < c.landed_at) AS late
        FROM c)
    SELECT source_file, min(landed_at) AS landed_at, count(DISTINCT change_id) AS changes,
           count(DISTINCT change_id) FILTER (WHERE late) AS late_changes
    FROM flagged GROUP BY source_file"""
CHANGES_COMPACT_FILES_SQL = "SELECT * FROM artist_changes"
CHANGES_ZORDER_CLUSTER_SQL = "SELECT * FROM artist_changes"
OPERA_REPERTOIRE_BY_MONTH_SQL = """
    WITH months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2021-12-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
    states AS (
        SELECT month, artist_id, repertoire FROM (
            SELECT month, artist_id, repertoire, operation,
                   row_number() OVER (PARTITION BY month, artist_id ORDER BY operation_date DESC, change_id DESC) AS rn
            FROM months JOIN artist_changes ON operation_date < month + INTERVAL 1 MONTH WHERE artist_id IS NOT NULL)
        WHERE rn = 1 AND operation IS DISTINCT FROM 'DELETE'),
    facts AS (
        SELECT n.month, n.repertoire, 1 AS artist, CAST(p.artist_id IS NULL OR p.repertoire IS DISTINCT FROM n.repertoire AS INT) AS joined, 0 AS gone
        FROM states n LEFT JOIN states p ON p.artist_id = n.artist_id AND p.month = n.month - INTERVAL 1 MONTH
        UNION ALL
        SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE), p.repertoire, 0, 0, 1
        FROM states p LEFT JOIN states n ON p.artist_id = n.artist_id AND n.month = p.month + INTERVAL 1 MONTH
        WHERE n.artist_id IS NULL OR p.repertoire IS DISTINCT FROM n.repertoire)
    SELECT month, repertoire, sum(artist)::BIGINT AS artists, sum(joined)::BIGINT AS joined, sum(gone)::BIGINT AS left_artists
    FROM facts WHERE month BETWEEN '2022-01-01' AND '2024-12-01' GROUP BY ALL"""
