import random

from lakeforge.operators.cdc import apply_changes, is_delete
from tests.conftest import rows

SCHEMA = "k BIGINT, v STRING, op STRING, seq BIGINT, cid BIGINT"
# Made-up change feed: key, value, operation, sequence, change id.
CHANGES = [
    (1, "a1", "INSERT", 1, 10), (1, "a2", "UPDATE", 2, 11), (1, None, "DELETE", 3, 12),
    (1, "late", "UPDATE", 2, 9),                 # older than the delete: must not revive
    (2, "b1", "INSERT", 5, 20), (2, "b0", "UPDATE", 4, 21),
    (3, "c1", "INSERT", 1, 30), (3, None, "DELETE", 2, 31), (3, "c3", "INSERT", 3, 32),  # revived
    (4, "d1", None, 7, 40), (4, "d1", None, 7, 40),   # NULL op upserts; a repeated delivery
    (5, "tie-a", "UPDATE", 9, 50), (5, "tie-b", "UPDATE", 9, 51),  # tie broken by change id
    (6, "e", "delete", 1, 60),                   # not exactly 'DELETE': an upsert
    (None, "x", "INSERT", 1, 70), (7, "y", "INSERT", None, 80),
]
EXPECTED = [(2, "b1", 20), (3, "c3", 32), (4, "d1", 40), (5, "tie-b", 51), (6, "e", 60)]


def _apply(spark, changes, state=None):
    df = spark.createDataFrame(changes, SCHEMA)
    return apply_changes(df, ["k"], ["seq", "cid"], is_delete("op"), except_columns=["op", "seq"], state=state)


def test_batch_apply(spark):
    published, stored, quarantine = _apply(spark, CHANGES)
    assert rows(published.select("k", "v", "cid")) == EXPECTED
    assert stored.where("op = 'DELETE'").count() == 1  # key 1 kept as a tombstone
    assert quarantine.count() == 2


def test_any_split_and_order_gives_the_same_state(spark):
    rnd = random.Random(7)
    for _ in range(3):
        shuffled = CHANGES[:]
        rnd.shuffle(shuffled)
        cut = sorted(rnd.sample(range(1, len(shuffled)), 2))
        parts = [shuffled[:cut[0]], shuffled[cut[0]:cut[1]], shuffled[cut[1]:]]
        state = None
        for part in parts:
            published, state, _ = _apply(spark, part, state)
            state = spark.createDataFrame(state.collect(), state.schema)  # small test state, kept in memory
        assert rows(published.select("k", "v", "cid")) == EXPECTED
        # Replaying the last batch changes nothing.
        again, _, _ = _apply(spark, parts[-1], state)
        assert rows(again.select("k", "v", "cid")) == EXPECTED
