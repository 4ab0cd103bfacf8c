"""Removal of passages that repeat across a corpus, whole sentences or parts of them."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import written
from lakeforge.llm.text import mixed, utf8

#: Any so many words in a row hold the end of a piece.
REACH = 12
#: Windows of one word grow to ``REACH`` words by these steps, none larger than the window before it.
STEPS = (1, 2, 4, 4)
#: An odd number, so it has an inverse modulo 2 to the 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WHITE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: How well a piece ends behind a word, by the word's last byte: 0 at a sentence's end, 1 at a comma or the like.
RANK = np.array([0 if c in b".!?" else 1 if c in b",;:" else 2 for c in range(256)], np.uint64)


def piece_ends(data: bytes, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each word, whether a piece ends behind it; ``starts`` are the words' places in ``data``.

    Pieces end with sentences and lines, and behind the best word of every ``REACH`` in a row: a comma
    if there is one, else the word of the least code. This depends on near words only, so copies of
    a passage are cut alike, whatever stands around them, but for up to ``REACH`` words at its ends.
    """
    letters = np.frombuffer(data, np.uint8)
    white = WHITE[letters]
    rank = RANK[letters[np.flatnonzero(~white & np.concatenate([white[1:], [True]]))]]
    behind = np.searchsorted(starts, np.flatnonzero(letters == 10))
    rank[behind[behind > 0] - 1] = 0
    keys = np.where(rank == 0, np.uint64(0), rank << np.uint64(62) | codes >> np.uint64(2))
    ends = rank == 0
    if len(keys) >= REACH:
        least, place = keys, np.arange(len(keys))
        for step in STEPS:  # the last of the least keys in windows that grow by each step
            later = least[step:] <= least[:-step]
            least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        ends[place] = True
    ends[-1] = True
    return ends


def runs(text: str | None, words: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, its words' places in them, and hash and ends (in words) of runs of pieces.

    For each piece, the shortest run of at least so many ``words`` that begins with it and the
    shortest that ends with it.
    """
    data = utf8(text)
    tokens = data.split()
    n = len(tokens)
    if n < max(1, words):
        return data, np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 2), np.int64)
    white = WHITE[np.frombuffer(data, np.uint8)]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    codes = mixed(np.fromiter(map(crc32, tokens), np.uint64, n) + np.uint64(1))
    bounds = np.append(0, np.flatnonzero(piece_ends(data, starts, codes)) + 1)
    to = np.searchsorted(bounds, bounds[:-1] + words)
    back = np.searchsorted(bounds, bounds[1:] - words, side="right") - 1
    begin, end = np.append(bounds[:-1][to < len(bounds)], bounds[back[back >= 0]]), np.append(bounds[to[to < len(bounds)]], bounds[1:][back >= 0])
    begin, end = np.divmod(np.unique(begin * (n + 1) + end), n + 1)
    # A running sum of word hashes, each times a power that marks its place, gives any run's hash.
    powers = np.cumprod(np.full(n, BASE, np.uint64))
    back_again = np.cumprod(np.full(n, INVERSE, np.uint64))
    totals = np.append(np.uint64(0), np.cumsum(codes * powers, dtype=np.uint64))
    return data, starts, mixed((totals[end] - totals[begin]) * back_again[begin]).view(np.int64), np.stack([begin, end], axis=1)


def without_runs(text: str, words: int, first: dict[int, int]) -> tuple[str, int]:
    """The text without the runs in ``first``, and the number of words removed.

    ``first`` maps a run's hash to the word where its first copy begins, if that is in this text, or to -1.
    The first copy stays whole, also where later ones overlap it.
    """
    data, starts, found, spans = runs(text, words)
    gone = np.zeros(len(starts), bool)
    for h, (a, b) in zip(found.tolist(), spans.tolist()):
        if (at := first.get(h, a)) != a:
            gone[a if at < 0 else max(a, at + b - a) : b] = True
    if not gone.any():
        return text, 0
    places = np.append(starts, len(data))
    places[0] = 0
    turns = places[np.flatnonzero(np.diff(gone, prepend=True, append=True))].tolist()
    return b"".join(data[a:b] for a, b in zip(turns[::2], turns[1::2])).decode("utf-8", "surrogatepass"), int(gone.sum())


def drop_repeated_sentences(docs: DataFrame, words: int = 25) -> DataFrame:
    """``docs`` without the sentences, or parts of them, of every repeated run but its first; adds ``n_removed``.

    A run is at least so many ``words``. A passage that repeats is found wherever it begins and ends
    if it has ``words`` + 2 * ``REACH`` words or more; up to ``REACH`` words at either end can stay. The first run is that of
    the smallest ``doc_id``, then the earliest in its text; of rows with one ``doc_id``, equal runs
    count as repeated only within a text. A null text stays null, and a text of fewer than ``words``
    stays as it is. A text can become empty. All columns of ``docs`` are kept; ``n_removed`` (words)
    is replaced.
    """
    keep = [c for c in docs.columns if c not in ("n_removed", "text")]

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, codes, places, size = [], [], [], 0

        def frame() -> pd.DataFrame:
            doc_id = pd.Series(ids, dtype="Int64").repeat([len(x) for x in codes])
            return pd.DataFrame({"run": np.concatenate(codes), "doc_id": doc_id.array, "at": np.concatenate(places)})

        for batch in batches:
            for i, text in zip(batch["doc_id"], batch["text"]):
                _, _, found, spans = runs(text, words)
                if len(found):
                    ids.append(i)
                    codes.append(found)
                    places.append(spans[:, 0])
                    size += len(found)
                if size >= 50_000:
                    yield frame()
                    ids, codes, places, size = [], [], [], 0
        if ids:
            yield frame()

    found = docs.select("doc_id", "text").mapInPandas(hashed, "run long, doc_id long, at long")
    place = F.struct("doc_id", "at")
    once = written(found.groupBy("run", "doc_id").agg(F.min("at").alias("at"), F.count("*").alias("n")), "sentence_runs")
    first = once.groupBy("run").agg(F.min(place).alias("first"), F.sum("n").alias("n")).filter("n > 1").drop("n")
    cut = once.join(first, "run").groupBy("doc_id").agg(F.collect_list(F.struct("run", F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.at")).otherwise(-1).alias("first"))).alias("__cut"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts = [], []
            for text, cut in zip(batch["text"], batch["__cut"]):
                if cut is None or text is None:
                    texts.append(text)
                    counts.append(0)
                    continue
                text, n = without_runs(text, words, {x["run"]: x["first"] for x in cut})
                texts.append(text)
                counts.append(n)
            yield batch[keep].assign(text=texts, n_removed=counts)

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes if c in keep), "text string, n_removed long"])
    joined = docs.select(*keep, "text").join(cut.withColumnRenamed("doc_id", "__id"), F.col("doc_id") == F.col("__id"), "left").select(*keep, "text", "__cut")
    return joined.mapInPandas(removed, schema).select(*[c for c in docs.columns if c != "n_removed"], "n_removed")
