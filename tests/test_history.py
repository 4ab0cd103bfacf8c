"""Periods of keyed rows: any split and order of deliveries gives the same table. The changes are made up."""

import random
import re
from datetime import datetime, timedelta

import pytest

import lakeforge.operators.history
from lakeforge.operators.history import add_changes, periods
from lakeforge.operators.versioned import VersionedTable

SCHEMA = "id LONG, name STRING, operation STRING, at TIMESTAMP, change LONG"
START = datetime(2022, 1, 1)


def some_changes(rng, n):
    rows = [(rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["a", "b", None]), rng.choice(["INSERT", "UPDATE", "DELETE", None]),
             START + timedelta(hours=rng.randrange(0, 24 * 400)), i) for i in range(n)]
    rows += [(k, "tie", "UPDATE", at, 1000 + i) for i, (k, _, _, at, _) in enumerate(rows[:10])]
    return rows + rows[:15]


def expected(rows):
    last = {}
    for row in rows:
        last[row[0], row[3]] = max(last.get((row[0], row[3]), row), row, key=lambda r: r[4])
    out = []
    for (key, at), row in last.items():
        later = [t for k, t in last if k == key and t > at]
        out.append((key, row[4], row[1], row[2], at, min(later, default=None)))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select("id", "change", "name", "operation", "valid_from", "valid_to").collect()), key=str)


def test_periods_equal_plain_computation(spark):
    rows = some_changes(random.Random(1), 300)
    assert found(periods(spark.createDataFrame(rows, SCHEMA), ["id"], "at", "change")) == expected(rows)
    assert periods(spark.createDataFrame([], SCHEMA), ["id"], "at", "change").count() == 0


def test_keys_with_many_changes_give_the_same_periods(spark, monkeypatch):
    rows = some_changes(random.Random(4), 300)
    monkeypatch.setattr(lakeforge.operators.history, "BUSY", 60)
    assert found(periods(spark.createDataFrame(rows, SCHEMA), ["id"], "at", "change")) == expected(rows)


def test_whole_rows_are_shuffled_once(spark, capsys):
    periods(spark.createDataFrame(some_changes(random.Random(1), 10), SCHEMA), ["id"], "at", "change").explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("name#" in columns or "max#" in columns for columns in shuffled) == 1


@pytest.mark.parametrize("seed", [2, 3])
def test_any_split_and_order_gives_the_same_history(spark, workdir, seed):
    rng = random.Random(seed)
    rows = some_changes(rng, 120)
    rng.shuffle(rows)
    history = VersionedTable(spark, workdir)
    cuts = [0, *sorted(rng.sample(range(1, len(rows)), 2)), len(rows)]
    for a, b in zip(cuts, cuts[1:]):
        add_changes(history, spark.createDataFrame(rows[a:b], SCHEMA), ["id"], "at", "change")
    assert found(history.read()) == expected(rows) and history.latest().num_rows == len(expected(rows))
    add_changes(history, spark.createDataFrame(rows[: cuts[1]], SCHEMA), ["id"], "at", "change")
    assert found(history.read()) == expected(rows)


def test_periods_that_ended_earlier_keep_their_files(spark, workdir):
    rows = [(k, "v", "UPDATE", START + timedelta(days=d), 1000 * k + d) for k in range(5) for d in range(0, 300, 10)]
    history = VersionedTable(spark, workdir)
    add_changes(history, spark.createDataFrame(rows, SCHEMA), ["id"], "at", "change")
    before = set(history.latest().data_dirs)
    late = (3, "late", "UPDATE", START + timedelta(days=275), 9999)
    add_changes(history, spark.createDataFrame([late], SCHEMA), ["id"], "at", "change")
    kept = before & set(history.latest().data_dirs)
    assert len(kept) >= 0.7 * len(before) and found(history.read()) == expected([*rows, late])
