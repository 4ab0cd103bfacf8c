"""Geography files: JSON-lines text parsed into rows, per-region city lists,
and a binary listing of exported text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.nested import GEOGRAPHY_SCHEMA
from lakeforge.operators.versioned import VersionedTable
from lakeforge.session import fresh_dir
from lakeforge.sources.files import export_text_by, parse_json_lines, scan_binary
from lakeforge.sources.tables import read_table


def geographies(lines: DataFrame) -> DataFrame:
    """Rows of JSON-lines geography text that carry an id, with their source file."""
    parsed = parse_json_lines(lines, "line", GEOGRAPHY_SCHEMA, required="id")
    return parsed.select("__j.id", "__j.region", "__j.country", "__j.city", "source_file")


def geographies_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A folder of JSON-lines geography files as one table, rows without an id dropped."""
    return geographies(read_table(spark, data_dir, "geo_lines"))


def merge_geographies(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """Merge a load of raw lines into the lookup table under ``root``: one row per geography id; returns the table.

    Each field is the latest one known: that of the line with the greatest ``line_id`` in which it is not NULL. What is kept
    per id and file is those lines' numbers beside the values. Such rows merge in any order, and merging one again changes
    nothing, so neither the split into loads nor a repeated load matters. Lines that give no row go to the
    table ``rejects``, once each.
    """
    fields = ["region", "country", "city"]
    parsed = parse_json_lines(lines, "line", GEOGRAPHY_SCHEMA).select("line_id", "source_file", "__j.*")
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("line_id", c))).alias(c) for c in fields]
    load = parsed.filter("id IS NOT NULL").groupBy("id", "source_file").agg(*latest)
    known, lookup, rejects = (VersionedTable(spark, f"{root}/{name}") for name in ("known", "lookup", "rejects"))
    rejected = parsed.filter("id IS NULL").select("line_id", "source_file")
    if rejects.exists():
        rejected = rejected.join(rejects.read(), "line_id", "left_anti")
    rejects.commit(rejected, "MERGE", mode="append")
    if known.exists():
        load = load.unionByName(known.read()).groupBy("id", "source_file").agg(*[F.max(c).alias(c) for c in fields])
    known.commit(load, "MERGE")
    rows = known.read().groupBy("id").agg(*[F.max(c).alias(c) for c in fields], F.count(F.lit(1)).alias("source_files"))
    lookup.commit(rows.select("id", *[F.col(f"{c}.{c}").alias(c) for c in fields], "source_files"), "MERGE")
    return lookup.read()


def cities_per_region(geo: DataFrame) -> DataFrame:
    """Per (region, country): sorted distinct non-NULL cities and the number of distinct ids.

    One grouping reads the lines once; the collected sets hold distinct cities only,
    and are merged before the shuffle.
    """
    return geo.groupBy("region", "country").agg(
        F.array_sort(F.collect_set("city")).alias("cities"), F.count_distinct("id").alias("n_ids"))


def geographies_cities_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities and id counts per region and country of the scanned geography files."""
    return cities_per_region(geographies_directory_scan(spark, data_dir))


def binary_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each geography source file as a text file, then list the files with their bytes.

    Returns one row per file: source_file (from the folder name), file name,
    modification time, length and content.
    """
    path = fresh_dir(spark, "geo_text")
    export_text_by(read_table(spark, data_dir, "geo_lines"), path, "line", "source_file", "line_id")
    files = scan_binary(spark, path, glob="*.txt")
    return files.select("source_file", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        "modificationTime", "length", "content")


# Reference SQL (DuckDB dialect) for the queries above.
_GEO_SQL = """
    SELECT TRY_CAST(j ->> 'id' AS BIGINT) AS id, j ->> 'region' AS region, j ->> 'country' AS country,
           j ->> 'city' AS city, source_file
    FROM (SELECT CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j, source_file
          FROM (SELECT regexp_replace(line, '\\s*,?\\s*$', '') AS s, source_file FROM geo_lines))
    WHERE j ->> 'id' IS NOT NULL"""
GEOGRAPHIES_DIRECTORY_SCAN_SQL = _GEO_SQL
GEOGRAPHIES_MERGE_LOADS_SQL = ("""
    SELECT id, arg_max(region, line_id) FILTER (WHERE region IS NOT NULL) AS region, arg_max(country, line_id) FILTER (WHERE country IS NOT NULL) AS country,
           arg_max(city, line_id) FILTER (WHERE city IS NOT NULL) AS city, count(DISTINCT source_file) AS source_files
    FROM (""" + _GEO_SQL.replace("source_file", "source_file, line_id") + ") GROUP BY id")
GEOGRAPHIES_CITIES_PER_REGION_SQL = """
    SELECT region, country, list_sort(coalesce(list(DISTINCT city) FILTER (WHERE city IS NOT NULL), []))
           AS cities, count(DISTINCT id) AS n_ids
    FROM (""" + _GEO_SQL + ") GROUP BY region, country"


def geographies_json_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the geography lines as text files, then read the folder with the JSON reader.

    The reader infers the schema from the files; lines that are not JSON
    objects land in ``_corrupt_record`` and, like lines without an id, are
    dropped. ``source_file`` comes from the export's folder names.
    """
    path = fresh_dir(spark, "geo_json")
    export_text_by(read_table(spark, data_dir, "geo_lines"), path, "line", "source_file", "line_id")
    scanned = spark.read.option("pathGlobFilter", "*.txt").json(path)
    text = {c: F.col(c).cast("string") if c in scanned.columns else F.lit(None).cast("string")
            for c in ("region", "country", "city")}
    ident = F.expr("try_cast(id AS BIGINT)") if "id" in scanned.columns else F.lit(None).cast("bigint")
    return (scanned.select(ident.alias("id"), *[v.alias(k) for k, v in text.items()], "source_file")
            .where(F.col("id").isNotNull()))


def geographies_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the geography lines as text files and read them back one string per line.

    The text reader gives a single ``value`` column for custom extraction;
    the source file comes from the export's folder names.
    """
    path = fresh_dir(spark, "geo_text_lines")
    export_text_by(read_table(spark, data_dir, "geo_lines"), path, "line", "source_file", "line_id")
    return spark.read.option("pathGlobFilter", "*.txt").text(path).select("source_file", "value")


GEOGRAPHIES_JSON_FOLDER_SCAN_SQL = _GEO_SQL
GEOGRAPHIES_TEXT_SCAN_SQL = "SELECT source_file, line AS value FROM geo_lines"
