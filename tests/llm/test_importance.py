"""Importance resampling against a plain computation, one document after another. The texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from lakeforge.llm.importance import resample_by_importance, word_runs

SCHEMA = "doc_id LONG, text STRING, score STRING, part STRING"


def features(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(rows, target, percent=5):
    buckets = {i: features(text) for i, text in rows}
    source = Counter(crc32(f.encode()) % 10_000 for _, found in buckets.values() for f in found)
    wanted = Counter(crc32(f.encode()) % 10_000 for text in target for f in features(text)[1])
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    out, drawable = {}, []
    for i, (n, found) in buckets.items():
        at = [crc32(f.encode()) % 10_000 for f in found]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in at)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if n >= 20:
            drawable.append(i)
    for rank, i in enumerate(sorted(drawable, key=lambda i: (-out[i][2], i))[: percent * len(drawable) // 100], 1):
        out[i][3] = rank
    return out


def texts(rng, n):
    words = ["Über", "the", "CAT", "x1", "ſt", "ok", "漢字", "İn", "and"]
    return [rng.choice([" ", ", ", "\n", "_"]).join(rng.choice(words) for _ in range(rng.randrange(0, 60))) for _ in range(n)]


def test_draw_equals_plain_computation(spark):
    rng = random.Random(5)
    rows = list(enumerate([*texts(rng, 300), None, "", "word " * 5000, "\0\n"]))
    target = [*texts(rng, 20), None]
    docs = spark.createDataFrame([(i, t, "s", "p") for i, t in rows], SCHEMA).repartition(7)
    found = resample_by_importance(docs, spark.createDataFrame([(t,) for t in target], "text STRING"), percent=40)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found.collect()} == expected(rows, target, 40)


def test_runs_do_not_depend_on_the_size_of_lots():
    some = [*texts(random.Random(6), 30), None, "", "a b", "c"]
    wanted = [features(t)[1] for t in some]
    for words in (1, 2, 3, 7, 1000):
        found = [Counter() for _ in some]
        for _, rows, hashes in word_runs(some, 1 << 40, words):
            for row, code in zip(rows.tolist(), hashes.tolist()):
                found[row][code] += 1
        assert found == [Counter(crc32(f.encode()) for f in x) for x in wanted]


def test_repeated_null_and_missing_rows(spark):
    long = "one two three " * 10
    docs = spark.createDataFrame([(1, long, "s", "p")] * 4 + [(None, long, "s", "p"), (2, None, "s", "p")], SCHEMA)
    target = spark.createDataFrame([("one two",)], "text STRING")
    found = resample_by_importance(docs, target, percent=100).collect()
    assert len(found) == 6 and sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4, 5]
    assert resample_by_importance(docs.limit(0), target).count() == 0
    assert resample_by_importance(docs, target.limit(0)).count() == 6
