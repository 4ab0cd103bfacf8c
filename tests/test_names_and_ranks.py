"""Near names and ranks against brute force."""

import random

from lakeforge.operators.near_names import near_names
from lakeforge.operators.ranking import with_rank
from lakeforge.plans.opera import duplicate_artists


def one_apart(a, b):
    """Whether one character inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_names_equal_brute_force(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choice("abéł ") for _ in range(rng.randrange(7))) for _ in range(150)} | {"", "x" * 400, "x" * 401})
    found = near_names(spark.createDataFrame([(n,) for n in names], "name STRING"), "name").collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in names for b in names if one_apart(a, b))


def test_duplicate_artists_ignore_case_and_spaces(spark):
    rows = [(5, "Ana ", "LUME"), (7, "ana", "  lume"), (9, "Anna", "Lume"), (11, "Bo", "Lind"), (12, None, "Lume"), (13, "Annas", "Lume")]
    found = duplicate_artists(spark.createDataFrame(rows, "artist_id LONG, artist_name STRING, artist_surname STRING")).collect()
    assert sorted(map(tuple, found)) == [(5, "ana lume", 1, 1, 7), (7, "ana lume", 1, 1, 5), (9, "anna lume", 0, 3, 5), (13, "annas lume", 0, 1, 9)]


def test_ranks_equal_brute_force(spark, workdir):
    rng = random.Random(5)
    values = [rng.choice([0, 0, -3, rng.randrange(-50, 5000), 10**12 + rng.randrange(3)]) for _ in range(300)]
    spark.createDataFrame(list(enumerate(values)), "id LONG, total LONG").write.parquet(workdir)
    found = with_rank(spark.read.parquet(workdir), "total", "place").collect()
    assert len(found) == len(values) and all(r.place == 1 + sum(v > r.total for v in values) for r in found)
