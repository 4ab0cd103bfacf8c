"""Each operator over small rows with nulls, empty and repeated texts, ties and clashing columns.

All texts are made up for these tests.
"""

import random
from collections import Counter
from re import _parser

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mix_to_weights
from lakeforge.llm.components import components
from lakeforge.llm.language import identify_language
from lakeforge.llm.lattice_dedup import embedding_near_duplicates
from lakeforge.llm.licenses import KEYWORDS, RULES, detect, scan_licenses
from lakeforge.llm.mixing import leaf_budgets, mix_sources
from lakeforge.llm.ngram_join import drop_near_duplicates, ngram_jaccard_join
from lakeforge.llm.packing import pack_documents, plan_bins
from lakeforge.llm.quality_votes import measure, quality_by_votes
from lakeforge.llm.queries import mixed_documents
from lakeforge.llm.repeated_bytes import remove_repeated_bytes
from lakeforge.llm.repeated_sentences import drop_repeated_sentences, runs, without_runs
from lakeforge.llm.toxicity import score_toxicity

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, score STRING, node STRING, block STRING"


def text_of(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    base = text_of(rng, 200)
    near = base.replace(base.split()[50], "changed", 1)
    texts = [base, base, near, text_of(rng, 200), None, "", "one", text_of(rng, 6000), "start here. " + base + " other end."]
    rows = [(i, t, "en", "s", "x", "y", "z") for i, t in enumerate(texts)] + [(None, None, None, None, None, None, None)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).cache()


def test_near_copies_share_a_class(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_jaccard_join(docs).collect()}
    assert found[0] == found[1] == (0, 4) and found[2][0] == found[8][0] == 0
    assert all(found[i] == (i, 0) for i in (3, 4, 5, 6, 7))
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {None, 0, 3, 4, 5, 6, 7}


def test_components_of_a_chain(spark):
    links = spark.range(1, 60).select(F.col("id"), (F.col("id") - 1).alias("before"))
    assert {(r.component) for r in components(links).collect()} == {0}


def test_row_operators_keep_every_row(docs):
    n = docs.count()
    for found in (quality_by_votes(docs), scan_licenses(docs), identify_language(docs, docs), remove_repeated_bytes(docs), drop_repeated_sentences(docs)):
        assert found.count() == n


def test_operators_take_empty_tables(docs):
    none = docs.limit(0)
    for f in (quality_by_votes, scan_licenses, remove_repeated_bytes, drop_repeated_sentences, ngram_jaccard_join, pack_documents):
        assert f(none).count() == 0
    assert identify_language(docs, none).filter("lang_pred != 'und'").count() == 0


def test_measures_of_a_repeating_text():
    assert measure("a b c d e f g h\na b c d e f g h\n#x")[:5] == (17, 18, 1, 1, 16)


def test_longer_license_matches_win():
    assert detect("Licensed under CC BY-NC 4.0. All rights reserved.")[1:6] == (2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved")


def examples(parsed):
    """Texts that a parsed pattern matches, one for each choice between its branches and optional parts."""
    found = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                more = [chr(value)]
            case "IN":
                more = [chr(value[0][1])] if str(value[0][0]) == "LITERAL" else ["1"]
            case "BRANCH":
                more = [x for branch in value[1] for x in examples(branch)]
            case "SUBPATTERN":
                more = examples(value[3])
            case "MAX_REPEAT":
                more = [""] * (value[0] == 0) + examples(value[2])
            case "ASSERT":
                more = [""]
        found = [a + b for a in found for b in more]
    return found


def test_every_license_rule_passes_the_keywords():
    assert detect("This page may not be copied.")[5] == detect("It must not be copied!")[5] == "no-redistribution"
    for name, _, pattern in RULES:
        for text in examples(_parser.parse(pattern.pattern)):
            joined = f" {text} ".encode()
            assert pattern.search(joined) and (KEYWORDS.search(joined) or b" cc by " in joined), (name, text)


def test_repeated_passage_stays_once(docs):
    found = {r.doc_id: r for r in drop_repeated_sentences(docs.filter("doc_id in (1, 3, 8)")).collect()}
    assert found[1].n_removed == found[3].n_removed == 0 and found[8].text.startswith("start here.") and len(found[8].text) < 100


def test_repeated_passage_inside_sentences_stays_once(spark):
    rng = random.Random(8)
    for _ in range(20):
        shared, *around = (text_of(rng, n).replace(".", "") for n in (50, 30, 20, 7, 40))
        texts = [f"{around[0]} {shared} {around[1]}.", f"{around[2]} {shared} {around[3]}."]
        first, second = (runs(x, 25)[2].tolist() for x in texts)
        left, n = without_runs(texts[1], 25, {h: -1 for h in set(first) & set(second)})
        assert 25 <= n <= 50 and left.startswith(around[2]) and left.endswith(f"{around[3]}.")
    rows = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (3, f"{shared}."), (4, f"Oh. {shared}."), (5, "well " * 200)], "doc_id LONG, text STRING")
    found = {r.doc_id: r for r in drop_repeated_sentences(rows).collect()}
    assert found[1].n_removed == 0 and found[2].n_removed >= 25 and found[3].n_removed >= 25 and found[4].text.startswith("Oh. ") and found[4].n_removed >= 49
    assert found[5].text.split() == ["well"] * 25


def test_toxic_words_decide(spark):
    rng = random.Random(6)
    rows = [(i, text_of(rng, 40) + (" badword" if i % 5 == 0 else ""), int(i % 5 == 0), "x") for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, None, "x"), (901, "", None, "x")], "doc_id LONG, text STRING, toxic INT, score STRING")
    found = {r.doc_id: r.predicted for r in score_toxicity(table, table).collect()}
    assert found == {i: int(i % 5 == 0 and i < 300) for i in [*range(300), 900, 901]}


def test_bins_hold_all_items_in_few_sequences():
    rng = np.random.default_rng(1)
    for top in (60, 100, 35):
        counts = np.bincount(rng.integers(1, top, 500), minlength=101)
        bins = plan_bins(counts, 100)
        used = Counter()
        for times, items in bins:
            assert times > 0 and sum(items) <= 100
            for x in items:
                used[x] += times
        assert used == {i: int(c) for i, c in enumerate(counts) if c}
        assert sum(t for t, _ in bins) <= 1.07 * (counts * np.arange(101)).sum() / 100 + 1


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 64))
    v = np.concatenate([base, base[:100] + 0.2 * rng.normal(size=(100, 64)), base[:5]])
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, None), (1001, [0.0] * 64), (1002, [float("nan")] * 64)]
    found = {r.vec_id: r.n_links for r in embedding_near_duplicates(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()}
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(found[i] == n for i, n in enumerate(expected)) >= 0.98 * len(expected) and found[1000] == found[1001] == found[1002] == 0


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 500)], "top STRING, low STRING, tokens LONG")
    found = {r.low: round(r.budget) for r in leaf_budgets(leaves, ["top", "low"], 200, {}, 1).collect()}
    assert found == {"x": 10, "y": 90, "z": 100}


def test_mixing_repeats_what_is_scarce(spark):
    rows = spark.range(2000).selectExpr("id AS doc_id", "'a b c d e' AS text", "if(id < 200, 'rare', 'common') AS source", "'x' AS epoch")
    found = {r.source: r["count"] for r in mix_sources(rows, {"source": F.col("source")}, {}, 0.1, 3).groupBy("source").count().collect()}
    assert abs(found["rare"] - 100) <= 1 and abs(found["common"] - 100) <= 1


def test_corpus_mix_meets_weights_without_cuts(spark, tmp_path):
    lang = "case when id % 100 < 60 then 'en' when id % 100 < 78 then 'de' when id % 100 < 94 then 'fr' else 'es' end"
    spark.range(8000).selectExpr("id AS doc_id", "'a b c d e' AS text", f"{lang} AS lang", "if(id div 100 % 4 = 0, 'src1', 'src9') AS source", "9 AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    mixed = mixed_documents(spark, str(tmp_path)).cache()
    n = mixed.count()
    found = {r.lang: r["count"] / n for r in mixed.groupBy("lang").count().collect()}
    assert found == pytest.approx({"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}, abs=0.002)
    assert mixed.select("doc_id").distinct().count() == 8000 and mixed.filter("epoch > 0 and lang = 'es'").count() > 0
    assert mix_to_weights(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).count() == n
