"""Near-duplicate documents by Jaccard similarity of word n-grams, found with a forest of MinHash prefix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.blocks import classes
from lakeforge.llm.ordering import numbered
from lakeforge.llm.storage import written
from lakeforge.llm.text import mixed, shingles

#: Trees in the forest, and values in a signature: eight of eight bits fill a 64-bit number.
TREES, LONGEST = 16, 8
#: Texts in a block. Two blocks at most are compared in one task.
BLOCK = 512
SEEDS = np.random.default_rng(8).integers(1, 1 << 63, TREES * LONGEST, dtype=np.uint64)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix that still finds a pair of this similarity with the target recall.

    A pair shares a prefix of n values in one tree with probability similarity ** n. Starts from
    whole signatures and gives up one level at a time.
    """
    length = LONGEST
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def signatures(values: np.ndarray) -> np.ndarray:
    """One number for each tree: eight bits of the least shingle under each of eight orders, the first on top.

    Sorted, a tree's numbers are the leaves of its prefix trie, and texts below one branch share the upper bits.
    """
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max)
    for at in range(0, len(values), 2048):
        part = (values[None, at : at + 2048] ^ SEEDS[:, None]) * np.uint64(0xFF51AFD7ED558CCD)
        least = np.minimum(least, part.min(axis=1))
    return (mixed(least) >> np.uint64(56)).astype(np.uint8).reshape(TREES, LONGEST).view(">u8")[:, 0].astype(np.uint64)


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each two sets, by exact counts."""
    sizes = np.array([len(x) for x in sets], np.float32)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    many = np.bincount(column)
    shared = many > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(column, [at, at + 8192])
        part = np.zeros((len(sets), 8192 if b < len(column) else int(column[-1]) - at + 1), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        both += part @ part.T
    return both / (sizes[:, None] + sizes[None, :] - both)


def share_prefix(trees: np.ndarray, length: int) -> np.ndarray:
    """Which pairs of rows have the first ``length`` values in common in any tree."""
    found = np.zeros((len(trees), len(trees)), bool)
    for prefix in (trees >> np.uint64(64 - 8 * length)).T:
        found |= prefix[:, None] == prefix[None, :]
    return found


def groups_of(linked: np.ndarray) -> np.ndarray:
    """For each row the smallest row that links lead to."""
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare(rows: pd.DataFrame, length: int, known: int | None, least: float) -> pd.DataFrame:
    """Links among the texts of one block, or between two, that share a prefix of ``length`` but none of ``known`` values."""
    rows = rows.drop_duplicates("node", ignore_index=True)
    trees = np.stack(rows["trees"].to_numpy()).astype(np.int64).view(np.uint64)
    pending = share_prefix(trees, length)
    if known:
        pending &= ~share_prefix(trees, known)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        block = rows["block"].to_numpy()
        pending &= block[:, None] != block[None, :]
    np.fill_diagonal(pending, False)
    near, lowest = np.zeros_like(pending), 1.0
    group = groups_of(pending)
    order = np.argsort(group, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(at) > 1:
            alike = similarities([shingles(x) for x in rows["text"].iloc[at]])
            some = pending[np.ix_(at, at)] & (alike >= np.float32(least))
            near[np.ix_(at, at)] = some
            lowest = min(lowest, float(alike[some].min(initial=1)))
    nodes = rows["node"].to_numpy()
    found = pd.DataFrame({"node": nodes, "links": near @ rows["copies"].to_numpy(), "root": nodes[groups_of(near)], "lowest": lowest})
    return found[near.any(axis=1)]


def blocks_to_meet(paths: DataFrame) -> DataFrame:
    """One row for each node with ``others``, the blocks that its branches reach, each once.

    ``paths`` has ``node``, its ``block``, and ``tree`` and ``prefix`` of each of its branches. Near copies share
    branches in most trees, so their blocks are gathered before anything is sent to them.
    """
    branch = ["tree", "prefix"]
    spans = paths.groupBy(*branch).agg(F.sort_array(F.collect_set("block")).alias("others"))
    return paths.join(spans, branch).groupBy("node", "block").agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))


def links_at(nodes: DataFrame, texts: DataFrame, length: int, known: int | None, least: float) -> DataFrame:
    """Links between texts that share a prefix of ``length`` values in any tree, but none of ``known`` values.

    Texts are put in an order that keeps those below one branch together, and cut into blocks. A
    text is sent only to pairs of blocks that a branch above it spans, so a chain of branches
    costs no more than the branches themselves, and each pair of texts is compared once.
    """
    branch = ["tree", "prefix"]
    paths = nodes.select("node", F.posexplode("trees").alias("tree", "path")).withColumn("prefix", F.shiftrightunsigned("path", 64 - 8 * length))
    longer = F.shiftrightunsigned("path", 64 - 8 * (known or LONGEST))
    shared = paths.groupBy(*branch).agg(F.min("node").alias("first"), F.count("*").alias("n"), (F.min(longer) != F.max(longer)).alias("forks"))
    shared = shared.filter("n > 1 and forks" if known else "n > 1").select(*branch, "first")
    paths = written(paths.join(shared, branch).select("node", *branch, "first"), "branches")
    order = numbered(paths.groupBy("node").agg(F.min("first").alias("first")), F.col("first"), F.col("node"))
    paths = paths.join(order.select("node", F.expr(f"place div {BLOCK}").alias("block")), "node").select("node", "block", *branch)
    units = blocks_to_meet(paths).select("node", "block", F.explode("others").alias("other"))
    units = units.select("node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = units.join(nodes.withColumnRenamed("doc_id", "id"), "node").join(texts, "body").filter("id <=> doc_id")
    found = rows.select("node", "copies", "trees", "text", "block", "low", "high").groupBy("low", "high").applyInPandas(
        lambda unit: compare(unit, length, known, least), "node long, links long, root long, lowest double")
    return written(found, "links")


def ngram_jaccard_join(docs: DataFrame, least: float = 0.8, recall: float = 0.995) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is
    ``least`` or more; ``n_links`` counts a document's links, and ``class_id`` is the smallest
    ``doc_id`` that links lead to. Texts with equal sets are compared once, with the number of
    copies as weight. Texts without words (null, empty) link with nothing. Rows that share a
    ``doc_id`` stay separate rows. Other columns are left out. An empty table gives an empty result.

    Every text has a signature in each tree of a forest. Texts that share whole signatures are
    compared first, exactly. The least similar link found tells how short prefixes must be to
    find such links with the target ``recall``; texts that share a prefix of that length come
    next, until no link asks for shorter ones. Whole signatures find 19 of 20 pairs even at a
    similarity of 0.8, so links that ask for shorter prefixes show up unless there are hardly any.
    """

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, body in zip(batch["doc_id"], batch["text"], batch["body"]):
                values = shingles(text)
                node = int((mixed(values + np.uint64(9)).sum() ^ np.uint64(len(values))).view(np.int64)) if len(values) else None
                out.append((doc_id, body, node, signatures(values).view(np.int64) if len(values) else None))
            yield pd.DataFrame(out, columns=["doc_id", "body", "node", "trees"]).astype({"doc_id": "Int64", "node": "Int64"})

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("body"))
    signed_docs = written(texts.mapInPandas(signed, "doc_id long, body long, node long, trees array<long>"), "signatures")
    nodes = signed_docs.filter("node is not null").groupBy("node").agg(
        F.min_by(F.struct("doc_id", "body"), F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("first"), F.count("*").alias("copies"), F.first("trees").alias("trees"))
    nodes = written(nodes.select("node", "first.*", "copies", "trees"), "texts")
    length, known = LONGEST, None
    found = links_at(nodes, texts, length, known, least)
    while (shorter := prefix_length(found.agg(F.min("lowest")).first()[0] or 1.0, recall)) < length:
        length, known = shorter, length
        found = found.union(links_at(nodes, texts, length, known, least))
    named = classes(nodes, found, "doc_id")
    return (signed_docs.select("doc_id", "node").join(named, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each class; of equal rows, one stays."""
    first = ngram_jaccard_join(docs).filter("doc_id = class_id or doc_id is null").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
