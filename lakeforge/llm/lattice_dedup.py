"""Near-duplicate embeddings by lattice hashing: random projections, E8 cells, exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.blocks import classes, linked_in_groups
from lakeforge.llm.storage import written
from lakeforge.llm.text import mixed

TABLES, PROBES, WIDTH = 8, 4, 0.45
#: The 240 shortest vectors of the E8 lattice lead to a cell's neighbours.
NEIGHBOURS = np.array([[*np.bincount([i], [a], 8) + np.bincount([j], [b], 8)] for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
                      + [x for x in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in x) % 2 == 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off).argmax(axis=1)[odd]
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice, for rows of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells(unit: np.ndarray) -> np.ndarray:
    """Codes of each vector's cell and its nearest neighbour cells, by table: (rows, tables, 1 + probes).

    Sums run in a fixed order, so a vector gets the same codes wherever they are computed.
    """
    size = unit.shape[1]
    need = max(size, 8 * TABLES)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(need, need)))[0][:size, : 8 * TABLES].round(12)
    turned = np.zeros((len(unit), 8 * TABLES))
    for i in range(size):
        turned += unit[:, i : i + 1] * turn[i]
    turned *= (need / 8) ** 0.5 / WIDTH
    out = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
    for t in range(TABLES):
        x = turned[:, 8 * t : 8 * t + 8]
        own = nearest_e8(x)
        closeness = np.zeros((len(x), 240))
        for i in range(8):
            closeness += (x - own)[:, i : i + 1] * NEIGHBOURS[:, i]
        ways = np.argsort(-closeness, axis=1, kind="stable")[:, :PROBES]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[ways]], axis=1)
        code = np.full(points.shape[:2], (t + 1) << 40, np.uint64)  # far from any coordinate, so tables share no cells
        for i in range(8):
            code = mixed(code + (2 * points[:, :, i]).astype(np.int64).view(np.uint64))
        out[:, t] = code.view(np.int64)
    return out


def _meet(codes: np.ndarray) -> np.ndarray:
    """By table, whether row a's cell is among row b's cells: (tables, rows, rows)."""
    own = codes[:, :, 0].T
    return np.stack([(own[t][:, None, None] == codes[None, :, t]).any(axis=2) for t in range(TABLES)])


def _near(least: float):
    def near(rows: pd.DataFrame) -> np.ndarray:
        """Pairs of vectors that are near and meet in this cell before any other."""
        unit = np.stack(rows["unit"]).astype(np.float64)
        found = unit @ unit.T >= least
        np.fill_diagonal(found, False)
        some = np.flatnonzero(found.any(axis=1))
        if not len(some):
            return found
        table, here = int(rows["tab"].iloc[0]), rows["cell"].iloc[0]
        codes = cells(unit[some])
        meet = _meet(codes)
        own = codes[:, table, 0] == here
        before = (meet[:table] | meet[:table].transpose(0, 2, 1)).any(axis=0)
        visit = own[:, None] & ~own[None, :]  # a lives here, b looks in; if a looks in at b's, the smaller one counts
        nodes = rows["node"].to_numpy()[some]
        visit &= ~meet[table].T | (nodes[:, None] < nodes[None, :])
        first = ~before & (own[:, None] & own[None, :] | visit | visit.T)
        found[np.ix_(some, some)] &= first
        return found

    return near


def embedding_near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Links are pairs with a cosine of ``least`` or more, computed in double precision, that meet in a
    lattice cell of one of the tables; about 98 in 100 of the pairs at 0.9 do, and almost all above
    0.95. ``embedding`` must have one length; vectors that are null, zero, of another length than
    most, or hold null or non-finite numbers link with nothing. Equal vectors are compared once, with
    their number as weight. Other columns are left out.
    """
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    size = clean.filter("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = size[0] if size else 0

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for v in batch["v"]:
                v = None if v is None or len(v) != size else np.array(v, np.float64)
                top = 0.0 if v is None or not np.isfinite(v).all() else float(np.abs(v).max(initial=0))
                out.append((v / top) / np.linalg.norm(v / top) if top > 0 else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "unit": out})

    units = clean.mapInPandas(scaled, "vec_id long, unit array<double>").withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
    units = written(units, "units")
    nodes = written(units.filter("unit is not null").groupBy("node").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vectors")

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes = cells(np.stack(batch["unit"]))
                n = codes[0].size
                yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), n), "tab": np.tile(np.repeat(np.arange(TABLES), 1 + PROBES), len(batch)),
                                    "cell": codes.reshape(-1), "lives": np.tile(np.arange(1 + PROBES) == 0, TABLES * len(batch))})

    places = written(nodes.select("node", "unit").mapInPandas(placed, "node long, tab int, cell long, lives boolean"), "cells")
    used = places.groupBy("cell").agg(F.count("*").alias("n"), F.max("lives").alias("lived")).filter("n > 1 and lived").drop("lived")
    # Cells with one vector go before the vectors are sent to theirs.
    members = places.drop("lives").join(used.select("cell"), "cell", "left_semi").join(nodes.select("node", "copies", "unit"), "node")
    named = classes(nodes, linked_in_groups(members, used, "cell", _near(least)), "vec_id")
    return (units.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
