"""Row changes between versions, and copies that follow them. The rows are made up."""

from lakeforge.operators.change_feed import follow, publish_changes, row_changes
from lakeforge.operators.versioned import VersionedTable

SCHEMA = "id LONG, name STRING, pay DOUBLE"
STATES = [[(1, "a", 1.0), (2, None, None), (3, "c", 3.0), (4, "d", 4.0)],
          [(1, "a", 1.0), (2, None, None), (3, None, 3.0), (5, "e", None)],
          [(1, "A", 1.0), (2, None, 0.0), (4, "back", 4.0), (5, "e", None)],
          [(1, "A", 1.0), (2, None, 0.0), (4, "back", 4.0), (5, "e", None)]]


def test_differing_rows_only(spark):
    before, after = (spark.createDataFrame(x, SCHEMA) for x in STATES[:2])
    found = {(r.id, r.change_type, r.name) for r in row_changes(before, after, ["id"]).collect()}
    assert found == {(3, "update_preimage", "c"), (3, "update_postimage", None), (4, "delete", "d"), (5, "insert", "e")}
    assert row_changes(before, before, ["id"]).count() == 0


def test_copy_follows_at_its_own_pace(spark, workdir):
    table, copy = VersionedTable(spark, f"{workdir}/table"), VersionedTable(spark, f"{workdir}/copy")
    table.commit(spark.createDataFrame(STATES[0], SCHEMA), "CREATE")
    copy.commit(table.read(), "CREATE")
    table.commit(spark.createDataFrame(STATES[1], SCHEMA), "WRITE")
    assert follow(copy, publish_changes(table, f"{workdir}/feed", ["id"]), ["id"]) == 1
    assert {tuple(r) for r in copy.read().collect()} == set(STATES[1])
    for state in STATES[2:]:
        table.commit(spark.createDataFrame(state, SCHEMA), "WRITE")
    feed = publish_changes(table, f"{workdir}/feed", ["id"], first=2)
    assert follow(copy, feed, ["id"]) == 2 and {tuple(r) for r in copy.read().collect()} == set(STATES[3])
    version = copy.latest().version
    assert follow(copy, feed, ["id"]) == 2 and copy.latest().version == version
