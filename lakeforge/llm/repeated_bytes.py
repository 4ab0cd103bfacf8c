"""Exact removal of long byte strings that repeat anywhere in a corpus, with suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.blocks import in_block_pairs
from lakeforge.llm.storage import written
from lakeforge.llm.text import mixed, utf8

LENGTH, GRAM = 200, 50
BASE = 0x9E3779B97F4A7C15
CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` bytes.

    Two-stage sorting: only suffixes that are smaller than their successors are sorted directly. One
    scan over the buckets of first bytes, in order, then puts each other suffix behind those
    already in its bucket when its successor is met.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    turns = np.flatnonzero(step)
    small = step[turns[np.searchsorted(turns, np.arange(n))]] > 0
    text = data.tobytes()
    pairs = data.astype(np.uint16) << 8
    pairs[:-1] |= data[1:]
    direct = np.flatnonzero(small)
    direct = direct[np.argsort(pairs[direct], kind="stable")]
    edges = [0, *(1 + np.flatnonzero(np.diff(pairs[direct]))), len(direct)]
    for a, b in zip(edges, edges[1:]):  # by first two bytes, so that few keys exist at a time
        direct[a:b] = sorted(direct[a:b].tolist(), key=lambda i: text[i : i + depth])
    direct_byte = data[direct]
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))

    def induce(found: np.ndarray, own: int) -> np.ndarray:
        """Deal out the larger predecessors; return those that stay in this bucket."""
        before = found[found > 0] - 1
        before = before[~small[before]]
        first = data[before]
        for byte in np.unique(first):
            if byte != own:
                induced[byte].append(before[first == byte])
        return before[first == own]

    out = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = induce(wave, byte)
        a, b = np.searchsorted(direct_byte, [byte, byte + 1])
        induce(direct[a:b], byte)
        out += [*bucket, direct[a:b]]
    return np.concatenate(out)


def repeated_starts(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each byte string, the starts of substrings of ``length`` that stand elsewhere in ``parts`` too."""
    ends = np.cumsum([len(x) for x in parts])
    text = b"".join(parts)
    order = suffix_array(np.frombuffer(text, np.uint8), length + 8)
    room = np.repeat(ends, [len(x) for x in parts]) - np.arange(len(text))
    order = order[room[order] >= length]
    same = np.zeros(max(0, len(order) - 1), bool)
    if len(same):
        strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
        for at in range(0, len(same), 50_000):
            some = strings[order[at : at + 50_001]]
            same[at : at + 50_000] = (some[1:] == some[:-1]).all(axis=1)
    marked = np.sort(np.unique(np.concatenate([order[1:][same], order[:-1][same]])))
    cuts = np.searchsorted(marked, ends)
    return [marked[a:b] - (e - len(p)) for a, b, e, p in zip([0, *cuts[:-1]], cuts, ends, parts)]


def pieces(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, first and last starts of runs of substrings, and whether a key's bytes repeat in ``data``.

    A substring's key is the smallest hash of its runs of ``GRAM`` bytes, so equal substrings have
    equal keys wherever they stand.
    """
    n = len(data) - GRAM + 1
    power = np.cumprod(np.full(len(data) + 1, BASE, np.uint64))
    back = np.cumprod(np.full(len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[np.frombuffer(data, np.uint8)] * power[:-1], dtype=np.uint64)])
    grams = mixed((sums[GRAM:] - sums[: n]) * back[:n])
    least, width, need = grams, 1, length - GRAM + 1
    while 2 * width <= need:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < need:
        least = np.minimum(least[: width - need], least[need - width :])
    start = np.concatenate([[0], 1 + np.flatnonzero(least[1:] != least[:-1])])
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return least[start].view(np.int64), start, np.append(start[1:], len(least)) - 1, np.isin(least[start], twice)


def _found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        held = []
        for node, text in zip(batch["node"], batch["text"]):
            data = utf8(text)
            if len(data) >= LENGTH:
                key, first, last, twice = pieces(data)
                names = [xxhash.xxh3_64_intdigest(data[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist())]
                held.append(pd.DataFrame({"key": key, "piece": np.array(names, np.uint64).view(np.int64), "node": node, "first": first, "last": last, "twice": twice}))
        if held:
            yield pd.concat(held)


def _bytes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = utf8(text)
            out += [(x["key"], x["piece"], data[x["first"] : x["last"] + LENGTH]) for x in wanted]
        yield pd.DataFrame(out, columns=["key", "piece", "data"])


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort what arrives in loads of some megabytes, each with whole pairs of blocks."""

    def load(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, piece, starts in zip(rows["key"], rows["piece"], repeated_starts(rows["data"].tolist())):
            if len(starts):
                breaks = np.flatnonzero(np.diff(starts) > 1)
                out += [(key, piece, int(a), int(b)) for a, b in zip(starts[[0, *(breaks + 1)]], starts[[*breaks, -1]])]
        return pd.DataFrame(out, columns=["key", "piece", "from", "to"])

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        values = held[["key", "low", "high"]].to_numpy()
        change = 1 + np.flatnonzero((values[1:] != values[:-1]).any(axis=1))
        if len(change) and held["data"].str.len().sum() > 2_000_000:
            yield load(held.iloc[: change[-1]].drop_duplicates(["key", "piece"]))
            held = held.iloc[change[-1] :].reset_index(drop=True)
    if held is not None and len(held):
        yield load(held.drop_duplicates(["key", "piece"]))


def _left(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in (x.iloc[at : at + 500] for x in batches for at in range(0, len(x), 500)):
        out = []
        for doc_id, text, begins, ends in zip(batch["doc_id"], batch["text"], batch["begins"], batch["ends"]):
            data = utf8(text)
            change = np.zeros(len(data) + 1, np.int32)
            if begins is not None:
                np.add.at(change, begins, 1)
                np.add.at(change, ends, -1)
            gone = np.cumsum(change)[:-1] > 0
            left = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum())
            out.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(), left))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"]).astype({"doc_id": "Int64"})


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document without every byte that lies in a 200-byte string found at two places or more.

    All copies go, the first included; strings don't cross documents. A null text counts as empty.
    Repeated rows are places of their own. Other columns are left out. A text with removed parts may
    no longer be valid UTF-8, so ``kept_bytes`` is binary.

    Substrings are dealt out by a key that depends on their bytes only, in runs that share it. Equal
    runs are counted; runs that differ under one key go into suffix arrays.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))
    runs = written(texts.mapInPandas(_found, "key long, piece long, node long, first int, last int, twice boolean"), "runs")
    place = F.struct("node", "first", "last")
    kinds = runs.groupBy("key", "piece").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), F.min(place).alias("place"))
    keys = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("n").alias("all"), F.max("twice").alias("again")).filter("all > 1 or again")
    kinds = written(kinds.join(keys.select("key", "kinds"), "key"), "kinds")
    open_kinds = kinds.filter("kinds > 1 or twice")
    wanted = open_kinds.groupBy("place.node").agg(F.collect_list(F.struct("key", "piece", "place.first", "place.last")).alias("wanted"))
    # Of equal texts only one sends its pieces.
    chosen = wanted.join(texts.groupBy("node").agg(F.min("doc_id").alias("chosen")), "node")
    data = texts.join(chosen.withColumnRenamed("node", "its"), (F.col("node") == F.col("its")) & F.col("doc_id").eqNullSafe(F.col("chosen"))).select("text", "wanted").mapInPandas(_bytes_of, "key long, piece long, data binary")
    sizes = open_kinds.groupBy("key").agg(F.count("*").alias("n"))
    shared = in_block_pairs(data, sizes, "key", "piece", 5_000).repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    partly = shared.select("key", "piece", "data", "low", "high").mapInPandas(_shared, "key long, piece long, `from` int, `to` int")
    whole = kinds.filter("n > 1").select("key", "piece", F.lit(0).alias("from"), (F.col("place.last") - F.col("place.first")).alias("to"))
    spans = written(partly.union(whole), "spans")
    cuts = runs.join(spans, ["key", "piece"]).select("node", (F.col("first") + F.col("from")).alias("a"), (F.col("first") + F.col("to") + LENGTH).alias("b")).distinct()
    cuts = cuts.groupBy("node").agg(F.collect_list(F.struct("a", "b")).alias("cuts"))
    return texts.join(cuts, "node", "left").select("doc_id", "text", F.col("cuts.a").alias("begins"), F.col("cuts.b").alias("ends")).mapInPandas(_left, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")
