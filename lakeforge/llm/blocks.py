"""All-against-all comparison inside groups of any size, in blocks, without writing out pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.components import components
from lakeforge.llm.storage import written

FOUND = "node long, links long, root long"


def in_block_pairs(members: DataFrame, sizes: DataFrame, group: str, by: str, block: int) -> DataFrame:
    """``members`` with ``block``, ``low`` and ``high``: once for each pair of blocks that they belong to.

    ``sizes`` has ``group`` and its number of rows, ``n``; groups without a size are left out.
    """
    parts = sizes.select(group, F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    rows = members.join(parts, group).withColumn("block", F.pmod(F.xxhash64(by), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def linked_in_groups(members: DataFrame, sizes: DataFrame, group: str, near: Callable[[pd.DataFrame], np.ndarray], block: int = 512) -> DataFrame:
    """Links between the members of each group, as counts and roots for each node.

    ``members`` has ``node`` (long; repeated rows count once), ``copies`` and what ``near`` needs; ``sizes`` has ``group`` and
    ``n``. Each group is cut into blocks, and each pair of blocks is one unit of work for ``near``,
    which returns a matrix of booleans for the unit's rows.
    """
    rows = in_block_pairs(members, sizes, group, "node", block)
    keys = [group, "low", "high"]

    def unit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node", ignore_index=True)
        found = near(rows)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            found = found & (rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()[None, :])
        np.fill_diagonal(found, False)
        if not found.any():
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        nodes, root = rows["node"].to_numpy(), np.arange(len(rows))
        while True:  # every row takes the smallest number among its neighbours
            new = np.minimum(root, np.where(found, root[None, :], len(rows)).min(axis=1))
            new = new[new]
            if (new == root).all():
                break
            root = new
        some = found.any(axis=1)
        return pd.DataFrame({"node": nodes, "links": found @ rows["copies"].to_numpy(), "root": nodes[root]})[some]

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            values = held[keys].to_numpy()
            start = np.concatenate([[0], 1 + np.flatnonzero((values[1:] != values[:-1]).any(axis=1))]) if len(held) else [0]
            done = [unit(held.iloc[a:b]) for a, b in zip(start[:-1], start[1:]) if b - a > 1]
            if done:
                yield pd.concat(done)
            held = held.iloc[start[-1] :].reset_index(drop=True)
        if held is not None and len(held) > 1:
            yield unit(held)

    return written(rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(units, FOUND), "links")


def classes(nodes: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """``node``, ``class_id`` (smallest id that links lead to) and ``n_links`` for each of ``nodes``.

    ``nodes`` has ``node``, the smallest ``id_column`` of its equal rows and their number, ``copies``.
    """
    parts = components(found.filter("node != root").select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", id_column, "copies").join(links, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min(id_column).alias("class_id"))
    return named.join(names, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
