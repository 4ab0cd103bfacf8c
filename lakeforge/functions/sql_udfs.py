"""Stored SQL functions.

SQL-bodied functions are saved in the catalog, inlined by the analyzer into
the calling query and evaluated in generated code, unlike Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Ages in the planet data are stored in a 1.14-year unit.
CONVERT_AGE_SQL = ("CREATE OR REPLACE FUNCTION {name}(age INT) RETURNS INT "
                   "COMMENT 'Convert an age by dividing it by 1.14, truncated toward zero' "
                   "RETURN CAST(age / 1.14 AS INT)")

SUITABILITY_SQL = ("CREATE OR REPLACE FUNCTION {name}(exist STRING, acid STRING, polluted STRING) "
                   "RETURNS STRING "
                   "COMMENT 'Whether a planet atmosphere can support life' "
                   "RETURN CASE WHEN exist = 'Yes' AND acid = 'No' AND polluted = 'No' "
                   "THEN 'Life can thrive here' ELSE 'Life cannot thrive here' END")


def create_function(spark: SparkSession, template: str, name: str) -> str:
    spark.sql(template.format(name=name))
    return name


def describe_function(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}")


def drop_function(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP FUNCTION IF EXISTS {name}")
