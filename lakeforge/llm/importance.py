"""Importance resampling: draw the documents that look most like a target collection."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.ordering import numbered
from lakeforge.llm.storage import written
from lakeforge.llm.text import utf8

#: Words are runs of digits, a to z and anything beyond ASCII, in UTF-8 after A to Z became lower case.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONGEST_RUN = 3


def word_runs(texts: list[str | None], buckets: int, words: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' runs of one to three words: (text number of each word, text number of each run, bucket of each run).

    All texts are joined with a line feed, which no word holds, and one pass of the pattern finds the
    words of all of them. The offsets of the texts tell which one a word is from; runs that would
    cross from one text to the next are left out. ``words`` are handled at a time, whatever the
    texts' lengths; the last two are handed on to the next lot.
    """
    parts = [utf8(text).lower() for text in texts]
    ends = np.cumsum([len(part) + 1 for part in parts])
    found = WORD.finditer(b"\n".join(parts))
    held: list[re.Match] = []
    while fresh := list(islice(found, words)):
        both = held + fresh
        text = np.searchsorted(ends, np.fromiter((m.start() for m in both), np.int64, len(both)), side="right")
        spaced = [b" " + m[0] for m in both]
        codes = [crc32(m[0]) for m in both]
        rows, hashes = [], []
        for n in range(1, LONGEST_RUN + 1):
            if n > 1:  # a run's checksum continues that of the run without its last word
                codes = list(map(crc32, spaced[n - 1 :], codes))
            inside = text[: len(codes)] == text[n - 1 :]
            inside[: max(0, len(held) - n + 1)] = False  # counted with the lot before
            rows.append(text[: len(codes)][inside])
            hashes.append(np.array(codes, np.int64)[inside] % buckets)
        yield text[len(held) :], np.concatenate(rows), np.concatenate(hashes)
        held = both[1 - LONGEST_RUN :]


def _lots(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    return (batch.iloc[at : at + rows] for batch in batches for at in range(0, len(batch), rows))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of words of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for lot in _lots(batches):
            for _, _, hashes in word_runs(lot["text"].tolist(), buckets):
                total += np.bincount(hashes, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a run of each bucket is in the target than in the source: thousandths of a natural logarithm, rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``; drawn rows have a rank, from 1.

    Features are the runs of one to three words of a text, hashed into buckets. A document's weight adds up how much
    likelier its features are in ``target`` (column ``text``) than in ``docs``. Noise from a hash of seed and id is added,
    so that taking the highest scores draws without replacement in proportion to the weights. Drawn are ``percent`` of
    the documents with ``least_words`` words or more, rounded down; equal scores go by the smaller id.

    A null text counts as empty: no features, weight 0, never drawn. Repeated rows count and compete each time. A row
    with a null id is scored and may be drawn. An empty target makes rare features count more; empty ``docs`` give no
    rows. Other columns are left out. Counts cover all texts; only the sums of the buckets reach Spark's driver.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lot in _lots(batches):
            words, features, weight = np.zeros((3, len(lot)), np.int64)
            for of_words, of_runs, hashes in word_runs(lot["text"].tolist(), buckets):
                words += np.bincount(of_words, minlength=len(lot))
                features += np.bincount(of_runs, minlength=len(lot))
                weight += np.bincount(of_runs, gains[hashes], len(lot)).astype(np.int64)
            yield pd.DataFrame({"doc_id": lot["doc_id"].astype("Int64"), "n_words": words, "n_features": features, "weight": weight})

    weighed = docs.select("doc_id", "text").mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")
    share = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((share + 0.5) / F.lit(4294967296.0))))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "scores")
    long_enough = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * long_enough.count() // 100
    ranked = numbered(long_enough, F.desc("score"), F.asc("doc_id")).withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")).select(*columns))
