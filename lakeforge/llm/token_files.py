"""A corpus as token ids in Parquet files that can be read in part."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.ordering import totals_before

FILE_SCHEMA = "doc_id long, n_tokens long, first long, part long, tokens array<int>"
PART_SCHEMA = "part long, before long"

#: What the tokenizer counts as white space.
SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Behind a run of known characters an ASCII one must follow; others may belong to the run.
KNOWN_END = r"(?=[\x00-\x7f]|\Z)"
#: Pieces at whose ends the tokenizer always cuts, so that a text's ids are those of its pieces in a row.
PIECE = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTER}]++{KNOWN_END}| ?[0-9]++{KNOWN_END}| ?[!-/:-@\[-`{{-~]++{KNOWN_END}"
                   rf"| ?[^{SPACE}]++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
WORD = re.compile(f" ?[{LETTER}]+")


class PieceIds(dict):
    """Token ids of pieces of text, as little-endian 32-bit bytes, kept once made.

    New words of Latin letters go straight to the tokenizer's merge rules, in the spelling that it
    gives to their UTF-8 bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(ord("ÿ") + 1) if WORD.fullmatch(f"{chr(code)}a")}
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        if len(self) > 800_000:
            self.clear()
        if WORD.fullmatch(piece):
            found = [x.id for x in self.merge(piece.translate(self.spelling))]
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            ids = self.encoded(piece)
        self[piece] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str | None) -> bytes:
        text = text or ""
        if any(x in text for x in self.special):  # these may span several pieces
            return self.encoded(text)
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=1)
def piece_ids(path: str) -> PieceIds:
    return PieceIds(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2, group_bytes: int = 32 << 20, page_bytes: int = 64 << 10) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) into the new folder ``path``, in ascending order of ``doc_id``.

    ``tokenizer_path`` is a byte-level tokenizer file, by default the one in the folder that TOKENIZER_DIR names. ``end_id``
    follows each document; a null text counts as empty and gives that id alone. Repeated rows are written each time, rows
    with equal or null ids in the order of their texts' hashes. Other columns are left out.

    ``path/tokens`` has a row per document. Its ids are a list column with a dictionary; numbers that ascend are stored as
    differences. Row groups of ``group_bytes`` and pages of ``page_bytes``, whose ranges each file lists, let a reader skip
    what it doesn't need. ``path/parts`` has a row per file: how many ids come before it.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, before, end = piece_ids(tokenizer_path), TaskContext.get().partitionId(), 0, struct.pack("<I", end_id)
        for batch in (x.slice(at, 500) for x in batches for at in range(0, len(x), 500)):
            found = [ids.of(text) + end for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(before + ends[:-1]), pa.array(np.full(len(batch), part)), tokens],
                                             names=["doc_id", "n_tokens", "first", "part", "tokens"])
            before += int(ends[-1])

    order = ["doc_id", F.xxhash64("text")]
    options = {"parquet.block.size": group_bytes, "parquet.page.size": page_bytes, "parquet.writer.version": "v2",
               "parquet.enable.dictionary": "false", "parquet.enable.dictionary#tokens.list.element": "true"}
    # Texts are put in order before they are encoded: finding the ranges reads them, but encodes nothing.
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, FILE_SCHEMA)
    rows.write.options(**options).parquet(f"{path}/tokens")
    files = docs.sparkSession.read.schema(FILE_SCHEMA).parquet(f"{path}/tokens")
    totals_before(files, F.col("n_tokens")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` of each document.

    Columns and ranges of ``doc_id`` that a query doesn't ask for are not read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{path}/tokens")
    return with_start(files, path).select("doc_id", "start", "n_tokens", "tokens")


def with_start(files: DataFrame, path: str) -> DataFrame:
    parts = files.sparkSession.read.schema(PART_SCHEMA).parquet(f"{path}/parts")
    return files.join(parts, "part").withColumn("start", F.col("before") + F.col("first")).drop("part", "before", "first")


def read_token_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids from ``start`` up to ``stop`` of the corpus, as the rows of the documents that they are from, cut to the range."""
    rows = read_token_files(spark, path).filter((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    skip, end = F.greatest(F.lit(start) - F.col("start"), F.lit(0)), F.least(F.lit(stop) - F.col("start"), F.col("n_tokens"))
    return rows.select("doc_id", (F.col("start") + skip).alias("start"), (end - skip).alias("n_tokens"),
                       F.slice("tokens", (skip + 1).cast("int"), (end - skip).cast("int")).alias("tokens"))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, from its files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            data, ends = memoryview(tokens.values.to_numpy()).cast("B"), (4 * tokens.offsets.to_numpy()).tolist()
            sums = pa.array([crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sums], names=[*batch.schema.names[:4], "ids_crc32"])

    files = spark.read.schema(FILE_SCHEMA).parquet(f"{path}/tokens")
    sums = files.mapInArrow(check, "doc_id long, n_tokens long, first long, part long, ids_crc32 long")
    return with_start(sums, path).select("doc_id", "start", "n_tokens", "ids_crc32")
