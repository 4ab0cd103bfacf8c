"""Packing tokenized documents into as few fixed-size sequences as possible."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import written

SIZE = 2048
#: Latin letters, which the tokenizer only puts into lower case.
LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: The full stop or comma right behind a Latin letter that ends a word.
STOP = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])[.,](?=[ \n]|\Z)")
BEYOND_LATIN = re.compile(r"[^\x00-\xff]")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of a run of characters without spaces, as little-endian 32-bit bytes, kept once made.

    The tokenizer drops white space and never joins characters across it, so a text's ids are
    those of its words in a row. It also ignores case, and parts letters from the full stop or comma
    behind them, so such forms of a word share what is kept. New words of Latin letters go straight
    to the tokenizer's merge rules, in the spelling that it gives to their UTF-8 bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(ord("ß"), ord("ÿ") + 1) if chr(code).isalpha()}

    def __missing__(self, word: str) -> bytes:
        if LETTERS.fullmatch(word):
            found = [x.id for x in self.model.tokenize(word.lower().translate(self.spelling))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) > 800_000:
            self.clear()
        self[word] = ids = struct.pack(f"<{len(found)}I", *found)
        return ids

    def of(self, text: str | None) -> bytes:
        text = STOP.sub(r" \g<0>", text or "")
        if not BEYOND_LATIN.search(text):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int = SIZE) -> DataFrame:
    """One row for each piece of at most ``size`` tokens; token 0 ends each document."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(tokenizer_path)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = ids.of(text) + bytes(4)
                for i, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at : at + 4 * size]
                    out.append((doc_id, i, at // 4, len(part) // 4, crc32(part)))
            frame = pd.DataFrame(out, columns=[x.split()[0] for x in PIECES.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def plan_bins(counts: np.ndarray, size: int = SIZE) -> list[tuple[int, list[int]]]:
    """Bins for ``counts[n]`` items of each length n, as (how many bins alike, their lengths).

    Takes the longest item left. If one set of up to three items that holds it dominates all other
    sets (no other choice can lead to fewer bins), that bin is fixed; this is Martello and Toth's
    reduction. The items for which no such set is found are packed last, best fit first. Works on
    the counts, so its time depends on the number of lengths only.
    """
    left = counts.astype(np.int64).copy()
    bins: list[tuple[int, list[int]]] = []
    rest = np.zeros_like(left)

    def largest(most: int) -> int:
        """The largest length left up to ``most``, or 0."""
        found = np.flatnonzero(left[1 : max(0, most) + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def smallest() -> tuple[int, int]:
        """The two smallest items left; ``size`` stands for none."""
        low = np.flatnonzero(left)[:2]
        if not len(low):
            return size, size
        return int(low[0]), int(low[0]) if left[low[0]] > 1 else int(low[1]) if len(low) > 1 else size

    def fix(items: list[int]) -> None:
        lengths, need = np.unique(items, return_counts=True)
        times = int((left[lengths] // need).min())
        if len(need) < len(items) or len(items) > 1:
            times = max(1, times // 2 if times > 1 and size - sum(items) else times)
        left[lengths] -= times * need
        bins.append((times, items))

    while item := largest(size):
        left[item] -= 1
        partner = largest(size - item)
        one, two = smallest()
        pair = None
        if partner and item + partner < size and item + one + two <= size:
            pair = _best_pair(left, size - item)
        three = sum(np.sort(np.repeat(np.flatnonzero(left)[:3], np.minimum(left[np.flatnonzero(left)[:3]], 3)))[:3]) if left.sum() >= 3 else size
        left[item] += 1
        if not partner:
            fix([item])
        elif item + partner == size or item + one + two > size:
            fix([item, partner])
        elif pair and item + three > size and partner >= sum(pair):
            fix([item, partner])
        elif pair and item + three > size and partner == max(pair) and item + sum(pair) == size:
            fix([item, *pair])
        else:
            rest[item] += left[item]
            left[item] = 0
    left = rest
    while item := largest(size):
        chosen, room = [item], size - item
        left[item] -= 1
        while room and (more := largest(room)):
            pair = _best_pair(left, room) if more < room else None
            for x in pair if pair and sum(pair) > more else [more]:
                chosen.append(x)
                left[x] -= 1
                room -= x
        lengths, need = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // need).min())
        left[lengths] -= times * need
        bins.append((times + 1, chosen))
    return bins


def _best_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two items left whose sum is the largest up to ``room``."""
    low = np.flatnonzero(left[: room + 1])
    low = low[low > 0]
    if not len(low):
        return None
    at = np.searchsorted(low, room - low, side="right") - 1
    other = np.where(at >= 0, low[np.maximum(at, 0)], 0)
    alone = (other == low) & (left[low] < 2)
    other = np.where(alone, np.where(at > 0, low[np.maximum(at - 1, 0)], 0), other)
    total = np.where((at >= 0) & (other > 0), low + other, 0)
    best = int(total.argmax())
    return (int(low[best]), int(other[best])) if total[best] else None


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SIZE) -> DataFrame:
    """Each document's pieces with the sequence that holds them and their place in it.

    Documents (``doc_id``, ``text``; other columns are left out) longer than ``size`` tokens are
    cut, others stay whole. A null text counts as empty and gives one token. Repeated rows are
    packed on their own; an empty table gives no sequences. Only the count of pieces of each length
    reaches the driver. Pieces of one length are numbered in groups, so that no length has to meet
    in one task.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = written(cut_pieces(docs, path, size).withColumn("part", F.spark_partition_id()), "pieces")
    groups = pieces.groupBy("length", "part").count()
    counts = np.zeros(size + 1, np.int64)
    for length, count in groups.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    used, keys, firsts, offsets, sequence = np.zeros(size + 1, np.int64), [], [], [], 0
    for times, items in plan_bins(counts, size):
        at = 0
        for n in items:
            keys.append((n << 44) + int(used[n]))
            firsts.append(sequence)
            offsets.append(at)
            used[n] += times
            at += n
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    slots = docs.sparkSession.sparkContext.broadcast(tuple(np.array(x, np.int64)[order] for x in (keys, firsts, offsets)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within)).join(groups, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before") - 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, firsts, offsets = slots.value
        for batch in batches:
            key = (batch["length"].to_numpy(np.int64) << 44) + batch["rank"].to_numpy(np.int64)
            at = np.searchsorted(keys, key, side="right") - 1
            yield batch.drop(columns="rank").assign(sequence_id=firsts[at] + key - keys[at], offset=offsets[at])

    columns = [x.split()[0] for x in PIECES.split(", ")]
    return ranked.select(*columns, "rank").mapInPandas(place, f"{PIECES}, sequence_id long, offset long")
