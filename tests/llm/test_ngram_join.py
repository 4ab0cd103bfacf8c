"""Near copies against a comparison of all pairs. All texts are made up for these tests."""

import random

import numpy as np

from lakeforge.llm.ngram_join import LONGEST, TREES, blocks_to_meet, ngram_jaccard_join, prefix_length, signatures


def shingle_set(text):
    words = (text or "").lower().split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(texts, least=0.8):
    """``(class_id, n_links)`` for each text, by comparing all pairs."""
    sets = [shingle_set(x) for x in texts]
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= least * len(a | b) - 1e-9] for i, a in enumerate(sets)]
    first, before = list(range(len(texts))), None
    while first != before:
        before, first = first, [min([first[i], *(first[j] for j in near[i])]) for i in range(len(texts))]
    return {i: (first[i], len(near[i])) for i in range(len(texts))}


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING").repartition(3)
    return {r.doc_id: (r.class_id, r.n_links) for r in ngram_jaccard_join(rows).collect()}


def edited(rng, words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


def test_links_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d e", "a b c d e f"]
    for cluster in range(60):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 120, 300]))]
        texts += [" ".join(words)] * (cluster % 3) + [edited(rng, words, rng.randrange(1, 1 + len(words) // 25)) for _ in range(5)]
    assert found(spark, texts) == expected(texts)


def test_large_group_spans_blocks(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [edited(rng, words, 1) for _ in range(1100)] + [edited(rng, words[:25], 0)] * 3
    result, plain = found(spark, texts), expected(texts)
    assert result.keys() == plain.keys() and {c for c, _ in result.values()} == {0, 1100}
    assert sum(n for _, n in result.values()) >= 0.995 * sum(n for _, n in plain.values())
    assert all(result[i][1] <= plain[i][1] for i in plain)


def test_blocks_reached_in_many_trees_are_met_once(spark):
    paths = [(node, node // 2, tree, 7) for node in range(6) for tree in range(TREES)] + [(5, 2, 0, 9), (6, 3, 0, 9)]
    rows = blocks_to_meet(spark.createDataFrame(paths, "node LONG, block LONG, tree INT, prefix LONG")).collect()
    assert sorted((r.node, r.block, sorted(r.others)) for r in rows) == [
        *((node, node // 2, [0, 1, 2]) for node in range(5)), (5, 2, [0, 1, 2, 3]), (6, 3, [2, 3])]


def test_signatures_share_prefixes_as_often_as_similarity_says():
    rng = np.random.default_rng(1)
    equal = np.zeros(LONGEST)
    for _ in range(200):
        values = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
        a, b = (signatures(x).astype(">u8").view(np.uint8).reshape(TREES, LONGEST) for x in (values[:4500], values[500:]))
        equal += (a == b).mean(axis=0) / 200
    assert np.abs(equal - 0.8).max() < 0.03
    assert [prefix_length(x, 0.995) for x in (0.8, 0.82, 0.9)] == [5, 6, 8]
