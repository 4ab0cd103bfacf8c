"""Parsing nested JSON text columns into structs and arrays.

``from_json`` runs inside whole-stage code generation and Catalyst prunes the
fields that a query does not use. Malformed text parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Planet atmosphere object: five Yes/No/NA string flags.
ATMOSPHERE_SCHEMA = "STRUCT<exist: STRING, pure: STRING, polluted: STRING, acid: STRING, volcanic: STRING>"
# Planet discovery list: an array of explorer objects.
DISCOVERED_SCHEMA = ("ARRAY<STRUCT<explorer_name: STRING, explorer_surname: STRING, "
                     "explorer_institute: STRING>>")
# A geography line object.
GEOGRAPHY_SCHEMA = "STRUCT<id: BIGINT, region: STRING, country: STRING, city: STRING>"


def parse_json(column: str | Column, schema: str) -> Column:
    """Parse a text that holds exactly one JSON value; NULL if anything else stands beside it."""
    col = F.col(column) if isinstance(column, str) else column
    alone = F.from_json(F.concat(F.lit("["), col, F.lit("]")), f"ARRAY<{schema}>")
    return F.when(F.size(alone) == 1, F.get(alone, F.lit(0)))


def parse_with_sample(column: str | Column, sample_json: str) -> Column:
    """Parse with the schema inferred from one sample document (fields sorted by name)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.from_json(col, F.schema_of_json(F.lit(sample_json)))


def distinct_field_values(array_col: Column, field: str) -> Column:
    """Distinct non-NULL values of ``field`` across the elements of an array of structs."""
    return F.array_distinct(F.filter(F.transform(array_col, lambda x: x[field]), lambda v: v.isNotNull()))


def strip_trailing_comma(column: str | Column) -> Column:
    """Remove one trailing comma (and surrounding trailing white space) from a JSON line."""
    col = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(col, r"\s*,?\s*$", "")
