"""Loading files whose columns change. The rows are made up."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from lakeforge.streaming.drift import load_drifting_files, read_drifted, saved_versions, widened


def test_table_widens_and_keeps_what_it_has(spark, workdir):
    def land(rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")

    def load():
        load_drifting_files(spark, f"{workdir}/landing", workdir, files_per_batch=2)
        return {tuple(r)[:-1] for r in read_drifted(spark, workdir).collect()}

    land([(1, 5)], "id LONG, n INT")
    assert load() == {(1, 5)}
    # Old and new files of one batch, with other types, another order and another spelling of a name.
    land([("x", 1 << 40, 2)], "extra STRING, N LONG, id LONG")
    land([(3, 7)], "id LONG, n INT")
    land([(4, 7.5)], "id LONG, rate DOUBLE")
    expected = {(1, 5, None, None), (2, 1 << 40, "x", None), (3, 7, None, None), (4, None, None, 7.5)}
    names = {f.name for f in saved_versions(spark, f"{workdir}/_schema")[0].fields}
    found = load()
    order = [f.name for f in saved_versions(spark, f"{workdir}/_schema")[-1].fields]
    assert names == {"id", "n"} and order[:2] == ["id", "n"] and set(order[2:]) == {"extra", "rate"}
    assert found == (expected if order[2] == "extra" else {(a, b, d, c) for a, b, c, d in expected})
    saved = len(saved_versions(spark, f"{workdir}/_schema"))
    assert load() == found and len(saved_versions(spark, f"{workdir}/_schema")) == saved

    land([("not a number",)], "id STRING")
    with pytest.raises(PySparkException, match="column id changed"):
        load()
    assert read_drifted(spark, workdir).count() == 4


def test_types_widen_without_loss():
    def one(kind):
        return T.StructType([T.StructField("x", kind)])

    assert widened(one(T.IntegerType()), one(T.DoubleType())) == one(T.DoubleType())
    assert widened(one(T.LongType()), one(T.IntegerType())) == one(T.LongType())
    with pytest.raises(ValueError, match="without loss"):
        widened(one(T.LongType()), one(T.DoubleType()))
