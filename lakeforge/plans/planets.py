"""Planet catalogue: nested JSON text parsed into structs and arrays, array
functions, stored SQL functions, pivots and set operations.

``atmosphere`` holds a JSON object of five flags; ``discovered`` a JSON array
of explorers. Both are parsed with fixed schemas by ``from_json`` (malformed
text gives NULL fields, or a NULL array). Planet ids are unique, so per-planet
work (institute lists, filters, transforms) is row-local and needs no shuffle;
only the pivot and the set operations group rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.nested import (ATMOSPHERE_SCHEMA, DISCOVERED_SCHEMA, distinct_field_values,
                                        parse_json)
from lakeforge.operators.sets import except_distinct, intersect_distinct
from lakeforge.functions.sql_udfs import CONVERT_AGE_SQL, SUITABILITY_SQL, create_function
from lakeforge.sources.tables import read_table

FLAGS = ["exist", "pure", "polluted", "acid", "volcanic"]
SET_COLUMNS = ["planet_id", "planet_name", "acid", "exist", "polluted", "volcanic", "explorer_institute"]

# Institutes that get their own column in the pivot, with the column names.
PIVOT_INSTITUTES = {
    "Orbital Survey Lab": "orbital_survey_lab",
    "Kestrel Observatory": "kestrel_observatory",
    "NA": "na",
    "Meridian Academy": "meridian_academy",
}


def parsed_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planets with ``atm`` (struct) and ``explorers`` (array of structs) parsed."""
    planets = read_table(spark, data_dir, "planets")
    return planets.select("planet_id", "planet_name", "planet_age",
                          parse_json("atmosphere", ATMOSPHERE_SCHEMA).alias("atm"),
                          parse_json("discovered", DISCOVERED_SCHEMA).alias("explorers"))


def institutes_per_planet(parsed: DataFrame) -> DataFrame:
    """One row per (planet, distinct non-NULL institute) of its explorer array."""
    return parsed.select("planet_id", "planet_name", F.explode(
        distinct_field_values(F.col("explorers"), "explorer_institute")).alias("explorer_institute"))


def all_planets(parsed: DataFrame) -> DataFrame:
    """Every planet with its flags, one row per institute or one NULL-institute row.

    Equal to the planets LEFT JOIN institutes-per-planet on the unique planet
    id, computed row-locally with ``explode_outer``.
    """
    return parsed.select("planet_id", "planet_name", *[F.col(f"atm.{f}").alias(f) for f in ("acid", "exist", "polluted", "volcanic")],
                         F.explode_outer(distinct_field_values(F.col("explorers"), "explorer_institute"))
                         .alias("explorer_institute"))


def acid_planets(parsed: DataFrame) -> DataFrame:
    """Acid planets that have institutes (the inner-join form of :func:`all_planets`)."""
    return (parsed.where(F.col("atm.acid") == "Yes")
            .select("planet_id", "planet_name", *[F.col(f"atm.{f}").alias(f) for f in ("acid", "exist", "polluted", "volcanic")],
                    F.explode(distinct_field_values(F.col("explorers"), "explorer_institute"))
                    .alias("explorer_institute")))


def planets_parse_atmosphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atmosphere JSON flattened into five text columns."""
    parsed = parsed_planets(spark, data_dir)
    return parsed.select("planet_id", "planet_name", *[F.col(f"atm.{f}").alias(f) for f in FLAGS])


def planets_acid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planets whose parsed atmosphere has ``acid = 'Yes'`` (filter on a nested field)."""
    parsed = parsed_planets(spark, data_dir)
    return parsed.where(F.col("atm.acid") == "Yes").select(
        "planet_id", "planet_name", *[F.col(f"atm.{f}").alias(f) for f in ("acid", "exist", "polluted", "volcanic")])


def planets_explode_explorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per explorer in each planet's discovered array."""
    parsed = parsed_planets(spark, data_dir)
    return parsed.select("planet_id", "planet_name", F.inline("explorers")).select(
        "planet_id", "planet_name", "explorer_name", "explorer_surname", "explorer_institute")


def planets_institutes_per_planet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct explorer institutes per planet, one row per planet and institute."""
    return institutes_per_planet(parsed_planets(spark, data_dir))


def planets_all_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All planets with atmosphere flags and institutes, planets without institutes kept."""
    return all_planets(parsed_planets(spark, data_dir))


def planets_acid_inner_cte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acid planets that have institutes."""
    return acid_planets(parsed_planets(spark, data_dir))


def planets_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acid planets followed by all planets, by position, duplicates kept."""
    parsed = parsed_planets(spark, data_dir)
    return acid_planets(parsed).union(all_planets(parsed))


def planets_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of acid planets and all planets together."""
    parsed = parsed_planets(spark, data_dir)
    return acid_planets(parsed).union(all_planets(parsed)).distinct()


def planets_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows present in both acid planets and all planets."""
    parsed = parsed_planets(spark, data_dir)
    return intersect_distinct(acid_planets(parsed), all_planets(parsed))


def planets_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct all-planet rows absent from acid planets (``EXCEPT DISTINCT``)."""
    parsed = parsed_planets(spark, data_dir)
    return except_distinct(all_planets(parsed), acid_planets(parsed))


def planets_institute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per planet, a count column for each listed institute (NULL when none).

    A grouped pivot with the values listed up front, so Spark needs no extra
    job to discover them; the partial aggregate runs before the shuffle.
    """
    rows = all_planets(parsed_planets(spark, data_dir))
    pivoted = rows.groupBy("planet_id", "planet_name").pivot(
        "explorer_institute", list(PIVOT_INSTITUTES)).agg(F.count(F.lit(1)))
    return pivoted.select("planet_id", "planet_name", *[
        F.when(F.col(f"`{value}`") > 0, F.col(f"`{value}`")).cast("bigint").alias(name)
        for value, name in PIVOT_INSTITUTES.items()])


def planets_array_filter(spark: SparkSession, data_dir: str, institute: str = "Kestrel Observatory") -> DataFrame:
    """Planets with explorers from ``institute``: their count and surnames, in array order."""
    parsed = parsed_planets(spark, data_dir)
    selected = F.filter("explorers", lambda x: x["explorer_institute"] == F.lit(institute))
    return (parsed.select("planet_id", "planet_name", selected.alias("selected"))
            .where(F.size("selected") > 0)
            .select("planet_id", "planet_name", F.size("selected").alias("selected_count"),
                    F.transform("selected", lambda x: x["explorer_surname"]).alias("selected_surnames")))


def planets_transform_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer names and surnames upper-cased inside each planet's array."""
    parsed = parsed_planets(spark, data_dir)
    return parsed.select(
        "planet_id", "planet_name",
        F.transform("explorers", lambda x: F.upper(x["explorer_name"])).alias("uppercase_explorer_name"),
        F.transform("explorers", lambda x: F.upper(x["explorer_surname"])).alias("uppercase_explorer_surname"))


def planets_age_udf(spark: SparkSession, data_dir: str, function_name: str = "convert_age") -> DataFrame:
    """Planet ages as whole numbers, converted by the stored ``convert_age`` SQL function.

    Age text is read as DECIMAL(10,0) (rounded half away from zero); text that
    is not a number ('NA', empty) reads as NULL.
    """
    create_function(spark, CONVERT_AGE_SQL, function_name)
    planets = read_table(spark, data_dir, "planets").select(
        "planet_id", F.expr("try_cast(trim(planet_age) AS DECIMAL(10,0))").alias("planet_age"))
    return planets.select("planet_id", "planet_age",
                          F.expr(f"{function_name}(planet_age)").cast("int").alias("converted_age"))


def planets_suitability_udf(spark: SparkSession, data_dir: str,
                            function_name: str = "planet_suitability_check") -> DataFrame:
    """Each planet labelled by a stored SQL function of its atmosphere flags."""
    create_function(spark, SUITABILITY_SQL, function_name)
    parsed = parsed_planets(spark, data_dir)
    return parsed.select("planet_id", "planet_name", F.expr(
        f"{function_name}(atm.exist, atm.acid, atm.polluted)").alias("planet_suitability_check"))


# Reference SQL (DuckDB dialect) for the queries above.
_PARSED_SQL = """
    SELECT planet_id, planet_name,
           CASE WHEN json_valid(atmosphere) THEN atmosphere END AS atm,
           CASE WHEN json_valid(discovered) AND json_type(discovered) = 'ARRAY' THEN discovered END AS disc
    FROM planets"""
_INSTITUTES_SQL = """
    SELECT DISTINCT p.planet_id, p.planet_name, e ->> 'explorer_institute' AS explorer_institute
    FROM (""" + _PARSED_SQL + """) p, unnest(CAST(p.disc AS JSON[])) AS u(e)
    WHERE e ->> 'explorer_institute' IS NOT NULL"""
_FLAGS_SQL = """
    SELECT planet_id, planet_name, atm ->> 'acid' AS acid, atm ->> 'exist' AS exist,
           atm ->> 'polluted' AS polluted, atm ->> 'volcanic' AS volcanic FROM (""" + _PARSED_SQL + ")"
_ALL_SQL = ("SELECT f.*, i.explorer_institute FROM (" + _FLAGS_SQL + ") f LEFT JOIN (" + _INSTITUTES_SQL
            + ") i ON f.planet_id = i.planet_id")
_ACID_SQL = ("SELECT f.*, i.explorer_institute FROM (" + _FLAGS_SQL + ") f JOIN (" + _INSTITUTES_SQL
             + ") i ON f.planet_id = i.planet_id WHERE f.acid = 'Yes'")

PLANETS_PARSE_ATMOSPHERE_SQL = """
    SELECT planet_id, planet_name, atm ->> 'exist' AS exist, atm ->> 'pure' AS pure,
           atm ->> 'polluted' AS polluted, atm ->> 'acid' AS acid, atm ->> 'volcanic' AS volcanic
    FROM (""" + _PARSED_SQL + ")"
PLANETS_ACID_FILTER_SQL = "SELECT * FROM (" + _FLAGS_SQL + ") WHERE acid = 'Yes'"
PLANETS_EXPLODE_EXPLORERS_SQL = """
    SELECT p.planet_id, p.planet_name, e ->> 'explorer_name' AS explorer_name,
           e ->> 'explorer_surname' AS explorer_surname, e ->> 'explorer_institute' AS explorer_institute
    FROM (""" + _PARSED_SQL + """) p, unnest(CAST(p.disc AS JSON[])) AS u(e)"""
PLANETS_INSTITUTES_PER_PLANET_SQL = _INSTITUTES_SQL
PLANETS_ALL_LEFT_JOIN_SQL = _ALL_SQL
PLANETS_ACID_INNER_CTE_SQL = _ACID_SQL
PLANETS_UNION_ALL_SQL = _ACID_SQL + " UNION ALL " + _ALL_SQL
PLANETS_UNION_DISTINCT_SQL = _ACID_SQL + " UNION " + _ALL_SQL
PLANETS_INTERSECT_SQL = _ACID_SQL + " INTERSECT " + _ALL_SQL
PLANETS_MINUS_SQL = "(" + _ALL_SQL + ") EXCEPT (" + _ACID_SQL + ")"
PLANETS_INSTITUTE_PIVOT_SQL = """
    SELECT planet_id, planet_name,
           NULLIF(count(*) FILTER (WHERE explorer_institute = 'Orbital Survey Lab'), 0) AS orbital_survey_lab,
           NULLIF(count(*) FILTER (WHERE explorer_institute = 'Kestrel Observatory'), 0) AS kestrel_observatory,
           NULLIF(count(*) FILTER (WHERE explorer_institute = 'NA'), 0) AS na,
           NULLIF(count(*) FILTER (WHERE explorer_institute = 'Meridian Academy'), 0) AS meridian_academy
    FROM (""" + _ALL_SQL + ") GROUP BY planet_id, planet_name"
PLANETS_ARRAY_FILTER_SQL = """
    SELECT planet_id, planet_name, CAST(len(s) AS INT) AS selected_count,
           [e ->> 'explorer_surname' FOR e IN s] AS selected_surnames
    FROM (SELECT planet_id, planet_name,
                 [e FOR e IN CAST(disc AS JSON[]) IF e ->> 'explorer_institute' = 'Kestrel Observatory'] AS s
          FROM (""" + _PARSED_SQL + """))
    WHERE len(s) > 0"""
PLANETS_TRANSFORM_UPPER_SQL = """
    SELECT planet_id, planet_name,
           [upper(e ->> 'explorer_name') FOR e IN CAST(disc AS JSON[])] AS uppercase_explorer_name,
           [upper(e ->> 'explorer_surname') FOR e IN CAST(disc AS JSON[])] AS uppercase_explorer_surname
    FROM (""" + _PARSED_SQL + ")"
PLANETS_AGE_UDF_SQL = """
    SELECT planet_id, CAST(round(TRY_CAST(trim(planet_age) AS DOUBLE)) AS DECIMAL(10,0)) AS planet_age,
           CAST(trunc(CAST(round(TRY_CAST(trim(planet_age) AS DOUBLE)) AS INT) / 1.14) AS INT) AS converted_age
    FROM planets"""
PLANETS_SUITABILITY_UDF_SQL = """
    SELECT planet_id, planet_name,
           CASE WHEN atm ->> 'exist' = 'Yes' AND atm ->> 'acid' = 'No' AND atm ->> 'polluted' = 'No'
                THEN 'Life can thrive here' ELSE 'Life cannot thrive here' END AS planet_suitability_check
    FROM (""" + _PARSED_SQL + ")"


def planets_institutes_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct explorer institutes per planet name, across planets sharing the name.

    The per-planet institute arrays are exploded and then made distinct per
    (name, institute) by an aggregate, which merges the arrays of a name
    without collecting them into one row.
    """
    return institutes_per_planet(parsed_planets(spark, data_dir)).select(
        "planet_name", "explorer_institute").distinct()


PLANETS_INSTITUTES_PER_NAME_SQL = "SELECT DISTINCT planet_name, explorer_institute FROM (" + _INSTITUTES_SQL + ")"
