"""Round trips through token files. The texts are made up."""

import os
import random
from struct import pack
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakeforge.llm.token_files import piece_ids, read_token_files, read_token_range, token_checksums, write_token_files

PARTS = ["a", "B", "é", "ş", " ", " ", "\n", "'", "s", "re", "'ll", "1", "²", "_", ".", "!", "\t", "\xa0", "　", "\x1c", "漢", "<|endoftext|>", "word", "The", "Straße", "ñÿÀ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_of_pieces_equal_those_of_whole_texts(path):
    rng, whole, ids = random.Random(1), Tokenizer.from_file(path), piece_ids(path)
    for _ in range(20_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(0, 14)))
        expected = whole.encode(text, add_special_tokens=False).ids
        assert ids.of(text) == pack(f"<{len(expected)}I", *expected), text


def test_files_give_back_every_document(spark, workdir, path):
    rng, whole = random.Random(2), Tokenizer.from_file(path)
    rows = [(3 * i, "".join(rng.choice(PARTS) for _ in range(rng.randrange(0, 300)))) for i in range(200)] + [(1, None), (-5, ""), (2, "long text " * 20_000)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id LONG, text STRING, part STRING, first STRING").repartition(6)
    write_token_files(docs, workdir)
    stream, expected = [], []
    for i, text in sorted(rows):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, len(stream), len(ids), ids))
        stream += ids
    assert [tuple(r) for r in read_token_files(spark, workdir).orderBy("doc_id").collect()] == expected
    sums = [(i, start, n, crc32(pack(f"<{n}I", *ids))) for i, start, n, ids in expected]
    assert [tuple(r) for r in token_checksums(spark, workdir).orderBy("doc_id").collect()] == sums
    for start in (0, 777, len(stream) - 5):
        cut = read_token_range(spark, workdir, start, start + 2000).orderBy("start").collect()
        assert [x for r in cut for x in r.tokens] == stream[start : start + 2000]
        assert cut[0].start == start and all(len(r.tokens) == r.n_tokens for r in cut)


def test_file_layout(spark, workdir):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('text number ', id, repeat(' word', 50)) AS text").coalesce(1)
    write_token_files(docs, workdir, group_bytes=200_000, page_bytes=10_000)
    folder = f"{workdir}/tokens"
    files = [pq.ParquetFile(f"{folder}/{name}").metadata for name in os.listdir(folder) if name.endswith(".parquet")]
    assert max(x.num_row_groups for x in files) > 1
    columns = {c.path_in_schema: c for x in files for c in map(x.row_group(0).column, range(x.num_columns))}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_repeated_rows_and_empty_tables(spark, workdir):
    docs = spark.createDataFrame([(1, "same")] * 3 + [(None, "no id"), (None, None)], "doc_id LONG, text STRING")
    write_token_files(docs, workdir)
    found = read_token_files(spark, workdir).orderBy("start").collect()
    assert len(found) == 5 and [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(5)]
    write_token_files(docs.limit(0), f"{workdir}-empty")
    assert read_token_files(spark, f"{workdir}-empty").count() == 0
