"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import sample_rows

BUCKETS = 1 << 16


def ngrams(text: str, size: int = 1 << 20) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three characters of the lower-cased text, those of ``size`` characters at a time."""
    text = text.lower()
    for at in range(0, len(text), size):
        c = np.frombuffer(text[at : at + size + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        two = c[:-1] * np.uint32(2654435761) + c[1:] * np.uint32(40503)
        three = two[:-1] * np.uint32(2246822519) + c[2:] * np.uint32(97)
        yield np.concatenate([(x ^ (x >> np.uint32(15))) % BUCKETS for x in (c[:size], two[:size], three[:size])])


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for found in ngrams(text):
                sums[lang] = sums.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
            docs[lang] = docs.get(lang, 0) + 1
    if sums:
        yield pd.DataFrame({"lang": list(sums), "docs": list(docs.values()), "counts": [x.astype("<i8").tobytes() for x in sums.values()]})


def fit_languages(labelled: DataFrame, most_docs: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix of their log-probabilities, from columns ``lang`` and ``text``.

    Counts whole texts of a sample of about ``most_docs`` rows with both columns set. The driver
    receives one row of counts for each language and each of eight partitions.
    """
    rows = sample_rows(labelled.filter("lang is not null and text is not null").select("lang", "text"), "text", most_docs)
    sums: dict[str, np.ndarray] = {}
    for lang, _, counts in rows.repartition(8).mapInPandas(_counted, "lang string, docs long, counts binary").collect():
        sums[lang] = sums.get(lang, 0) + np.frombuffer(counts, "<i8")
    langs = sorted(sums)
    table = np.array([sums[x] for x in langs], float).reshape(len(langs), BUCKETS) + 0.5
    return langs, np.ascontiguousarray(np.log(table / table.sum(axis=1, keepdims=True)).T.astype(np.float32))


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the columns of ``docs``, except for ``text``.

    Only the whole text decides. Texts that are null or hold no letter get ``und`` and score 0,
    as do all if ``labelled`` has no usable row. Ties go to the first language by name. ``score``
    is the probability of the language by the mean evidence of a few hundred n-grams, so that
    it doesn't depend on the text's length.
    """
    spark = docs.sparkSession
    langs, table = fit_languages(labelled)
    model = spark.sparkContext.broadcast(table)
    keep = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                if not langs or not text or not any(map(str.isalpha, text)):
                    found.append(("und", 0.0))
                    continue
                sums, n = np.zeros(len(langs)), 0
                for grams in ngrams(text):
                    sums, n = sums + model.value[grams].sum(axis=0, dtype=np.float64), n + len(grams)
                each = sums / n
                chance = np.exp((each - each.max()) * 300)
                found.append((langs[int(each.argmax())], float(chance.max() / chance.sum())))
            out = batch[keep].copy()
            out["lang_pred"], out["score"] = [x for x, _ in found], [x for _, x in found]
            yield out

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes if c in keep), "lang_pred string, score double"])
    return docs.select(*keep, "text").mapInPandas(predict, schema)
