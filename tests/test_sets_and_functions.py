from decimal import Decimal

from pyspark.sql import functions as F

from lakeforge.functions.metrics import rounded_ratio
from lakeforge.functions.nested import ATMOSPHERE_SCHEMA, DISCOVERED_SCHEMA, distinct_field_values, parse_json
from lakeforge.operators.sets import except_distinct, intersect_distinct
from tests.conftest import rows


def test_set_operations_treat_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a INT, b STRING")
    b = spark.createDataFrame([(1, None), (3, "y"), (4, "z")], "c INT, d STRING")
    assert rows(intersect_distinct(a, b)) == rows(a.intersect(b))
    assert rows(except_distinct(a, b)) == rows(a.subtract(b))
    assert rows(intersect_distinct(a, b)) == [(1, None), (3, "y")]


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (8, 3), (1, 0), (None, 3), (0, 4)], "t BIGINT, c BIGINT")
    got = [r[0] for r in df.select(rounded_ratio("t", "c")).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(2), Decimal(3), None, None, Decimal(0)]


def test_json_shapes(spark):
    # Made-up atmosphere and explorer texts, some deliberately malformed.
    df = spark.createDataFrame([
        ('{"exist":"Yes","acid":"NA"}', '[{"explorer_institute":"A"},{"explorer_institute":"A"},{}]'),
        ("not json", "[{broken"), (None, None), ('{"acid": "Yes"}', "[]"),
    ], "atm STRING, disc STRING")
    out = df.select(parse_json("atm", ATMOSPHERE_SCHEMA).alias("a"), parse_json("disc", DISCOVERED_SCHEMA).alias("d"))
    got = out.select("a.exist", "a.acid", distinct_field_values(F.col("d"), "explorer_institute").alias("i")).collect()
    assert [tuple(r) for r in got] == [("Yes", "NA", ["A"]), (None, None, None), (None, None, None),
                                       (None, "Yes", [])]


def test_parse_with_sample_schema(spark):
    from lakeforge.functions.nested import parse_with_sample
    df = spark.createDataFrame([('{"b": "x", "a": 1}',), ("bad",)], "j STRING")
    out = df.select(parse_with_sample("j", '{"a": 0, "b": "s"}').alias("p")).select("p.a", "p.b").collect()
    assert [tuple(r) for r in out] == [(1, "x"), (None, None)]


def test_stored_function_describe_and_drop(spark):
    from lakeforge.functions.sql_udfs import CONVERT_AGE_SQL, create_function, describe_function, drop_function
    name = create_function(spark, CONVERT_AGE_SQL, "lakeforge_test_convert_age")
    assert spark.sql(f"SELECT {name}(5), {name}(9), {name}(NULL)").first() == (4, 7, None)
    text = " ".join(r[0] for r in describe_function(spark, name).collect())
    assert "1.14" in text
    drop_function(spark, name)
    drop_function(spark, name)
    assert not spark.catalog.functionExists(name)
