"""Toxicity scores from the nearest labelled examples, by TF-IDF cosine over terms typical of toxic texts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import sample_rows, written

WORD = re.compile(r"[^\W\d_]+")
BLOCK = 256


def terms(text: str | None) -> list[str]:
    """Words of a text in lower case, and their first four letters, marked with a star."""
    words = WORD.findall((text or "").lower())
    return words + [w[:4] + "*" for w in words if len(w) > 4]


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[int(toxic)].update(set(terms(text)))
        if len(seen[0]) > 500_000:
            yield pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()], columns=["term", "pos", "neg"])
            seen = (Counter(), Counter())
    yield pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()], columns=["term", "pos", "neg"])


class ExampleIndex:
    """Postings of the examples' unit vectors in blocks, with each term's largest weight in a block."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, int, dict[str, int]]]):
        self.idf, self.number = idf, {t: i for i, t in enumerate(idf)}
        with_terms = [x for x in examples if x[2]]
        without = [x[1] for x in examples if not x[2]]
        self.base = (sum(without) + 0.01) / (len(without) + 1)
        self.ids = np.array([x[0] for x in with_terms], np.int64)
        self.toxic = np.array([x[1] for x in with_terms], float)
        blocks = -(-len(with_terms) // BLOCK)
        self.most = np.zeros((len(idf), blocks))
        self.lists: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for k, (_, _, counts) in enumerate(with_terms):
            for t, w in self.unit(counts):
                places, weights = self.lists.setdefault((t, k // BLOCK), ([], []))
                places.append(k % BLOCK)
                weights.append(w)
                self.most[t, k // BLOCK] = max(self.most[t, k // BLOCK], w)
        self.lists = {key: (np.array(a), np.array(b)) for key, (a, b) in self.lists.items()}

    def unit(self, counts: dict[str, int]) -> list[tuple[int, float]]:
        weights = [(self.number[t], (1 + np.log(n)) * self.idf[t]) for t, n in sorted(counts.items())]
        length = sum(w * w for _, w in weights) ** 0.5
        return [(t, w / length) for t, w in weights]

    def nearest(self, counts: dict[str, int], k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of largest cosine above 0, exactly, as (cosine, place); of ties at the end, any."""
        query = self.unit(counts)
        bounds = sum((w * self.most[t] for t, w in query), np.zeros(self.most.shape[1]))
        top, places = np.empty(0), np.empty(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            least = top[-1] if len(top) == k else 0.0
            if bounds[block] <= least + 1e-12:
                break
            scores = np.zeros(BLOCK)
            for t, w in query:
                if (found := self.lists.get((t, block))) is not None:
                    scores[found[0]] += w * found[1]
            more = np.flatnonzero(scores > least + 1e-12)
            top, places = np.concatenate([top, scores[more]]), np.concatenate([places, more + block * BLOCK])
            order = np.argsort(-top.round(12), kind="stable")[:k]
            top, places = top[order], places[order]
        return list(zip(top.tolist(), places.tolist()))

    def score(self, counts: dict[str, int], k: int = 15, prior: float = 2.0) -> tuple[float, list[int]]:
        """Share of toxic labels among the nearest examples, weighted by cosine, and the examples' ids.

        ``prior`` is the weight of the rate without evidence, so that few or distant examples decide little.
        """
        near = self.nearest(counts, k) if counts else []
        weight = sum(s for s, _ in near)
        toxic = sum(s * self.toxic[i] for s, i in near)
        return min(1.0, (toxic + prior * self.base) / (weight + prior)), [int(self.ids[i]) for _, i in near[:3]]


def fit_examples(labelled: DataFrame, most_rows: int = 12_000, most_terms: int = 5_000) -> ExampleIndex:
    """An index of about ``most_rows`` labelled rows (``doc_id``, ``text``, ``toxic`` 0 or 1).

    Terms are those that stand in toxic rows at least three times as often as in others, and more
    often than chance allows (four to six standard deviations, by the number of rows). The driver receives ``most_terms`` of them
    at most, and for each sampled row its counts of these.
    """
    rows = sample_rows(labelled.filter("toxic in (0, 1)").select("doc_id", "text", "toxic"), "doc_id", most_rows)
    rows = written(rows.repartition(16), "examples")
    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    seen = rows.mapInPandas(_term_counts, "term string, pos long, neg long").groupBy("term").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    share = max(1, toxic or 0) / max(1, total)
    surprise = (3.2 * np.log(max(2, total))) ** 0.5
    chosen = (seen.filter(f"pos >= {share} * (pos + neg) + {surprise} * sqrt({share} * (pos + neg)) and pos >= {min(0.9, 3 * share)} * (pos + neg)")
              .orderBy(F.desc("pos"), "term").limit(most_terms).collect())
    idf = {t: float(np.log(1 + total / (pos + neg))) for t, pos, neg in sorted(chosen)}

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Counter(t for t in terms(x) if t in idf) for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [list(x) for x in found], "counts": [list(x.values()) for x in found]})

    examples = rows.mapInPandas(counted, "doc_id long, toxic int, terms array<string>, counts array<long>").collect()
    examples.sort(key=lambda r: (r[0] or 0, r[1]))
    return ExampleIndex(idf, [(r[0] or 0, r[1], dict(zip(r[2], r[3]))) for r in examples])


def score_toxicity(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Adds ``score``, ``predicted`` (1 from ``threshold`` on) and ``evidence`` to ``docs``.

    ``evidence`` holds ids of the nearest labelled examples. Only the whole text decides. Texts
    that are null, empty or share no term with the index get the rate of toxic labels among such
    examples. Columns of ``docs`` with the names of the new ones are replaced; without labelled
    rows, every score is near 0.
    """
    index = docs.sparkSession.sparkContext.broadcast(fit_examples(labelled))
    keep = [c for c in docs.columns if c not in ("score", "predicted", "evidence")]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf = index.value.idf
        for batch in batches:
            found = [index.value.score(Counter(t for t in terms(x) if t in idf)) for x in batch["__text"]]
            out = batch.drop(columns="__text")
            out["score"], out["evidence"] = [s for s, _ in found], [e for _, e in found]
            yield out

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes if c in keep), "score double, evidence array<long>"])
    return docs.select(*keep, F.col("text").alias("__text")).mapInPandas(scored, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
