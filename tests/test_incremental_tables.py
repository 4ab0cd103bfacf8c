"""Tables that later loads extend or replace in part, and a forecast held against what was sold."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.versioned import VersionedTable
from lakeforge.plans.sales import SALES_DDL, read_days, reload_days, sales_units_forecast, write_days
from lakeforge.sources.filesystem import file_inventory
from lakeforge.sources.tables import read_table


def test_reload_touches_only_delivered_days(spark, workdir):
    first, second = date(2023, 3, 1), date(2023, 3, 2)
    rows = [(1, first, "a", "A", 1.0, 1, 1.0), (2, first, "b", "A", 1.0, 1, 1.0), (3, second, None, "A", 1.0, 1, 1.0), (4, None, "d", "A", 1.0, 1, 1.0)]

    def sales(chosen):
        return spark.createDataFrame(chosen, SALES_DDL)

    def files():
        return {(r.path, r.modificationTime) for r in file_inventory(spark, [workdir], "*.parquet").collect() if "2023-03-01" not in r.path}

    write_days(sales(rows), workdir)
    kept = files()
    new = (2, first, "b", "X", 1.0, 1, 1.0)
    for _ in range(2):
        reload_days(sales([new]), workdir)
        assert {tuple(r) for r in read_days(spark, workdir).collect()} == {new, rows[2], rows[3]} and files() == kept
    reload_days(sales([]), workdir)
    with pytest.raises(Exception, match="without a sale date"):
        reload_days(sales([rows[0], rows[3]]), workdir)
    assert {tuple(r) for r in read_days(spark, workdir).collect()} == {new, rows[2], rows[3]} and files() == kept


def test_forecast_is_as_good_as_the_plain_average(spark, data_dir):
    rows = sales_units_forecast(spark, data_dir).collect()
    past = read_table(spark, data_dir, "product_sales").filter("sale_date >= '2022-01-01' AND sale_date < '2024-10-01' AND product IS NOT NULL")
    average = {r[0]: (r[1] or 0) / 33 for r in past.groupBy(F.lower(F.trim("product"))).agg(F.sum("quantity")).collect()}
    assert len(rows) == 3 * len({r["product"] for r in rows}) > 0
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in rows)
    assert error <= 1.25 * sum((average.get(r["product"], 0) - r.actual_units) ** 2 for r in rows)
