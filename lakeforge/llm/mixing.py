"""Mixing sources to target weights with a tree of token budgets, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.storage import written

SLICES = 4096


def _shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, no child above its ``supply``.

    Children that fall short are filled first (those with the least supply for their weight); what
    they leave goes to their siblings by weight.
    """
    by = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = by.orderBy("ratio", "name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("ratio", F.col("supply") / F.col("weight"))
    nodes = nodes.withColumns({"filled": F.sum("supply").over(order), "heavier": F.sum("weight").over(by) - F.sum("weight").over(order)})
    short = F.col("filled") + F.col("ratio") * F.col("heavier") <= F.col("budget")
    nodes = nodes.withColumn("short", short)
    rest = F.col("budget") - F.sum(F.when(F.col("short"), F.col("supply")).otherwise(0)).over(by)
    share = F.col("weight") / F.sum(F.when(F.col("short"), 0).otherwise(F.col("weight"))).over(by)
    return nodes.withColumn("budget", F.when(F.col("short"), F.col("supply")).otherwise(rest * share)).drop("ratio", "filled", "heavier", "short")


def leaf_budgets(leaves: DataFrame, levels: list[str], total: float, weights: dict[str, dict[str, float]], epochs: int) -> DataFrame:
    """``budget`` for each leaf of a tree; ``leaves`` has the columns ``levels`` and ``tokens``.

    ``weights`` names, by level, the weight of a value among its siblings (1 where it isn't named;
    positive numbers only). A budget goes from the root down, so a shortage is made up by siblings,
    and by relatives further up only when a whole subtree is used up.
    """
    tree = None
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * epochs).cast("double").alias("supply"))
        weight: Column = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = nodes.withColumns({"weight": weight, "name": F.col(level)})
        nodes = nodes.withColumn("budget", F.lit(float(total))) if tree is None else nodes.join(tree, levels[: depth - 1])
        tree = _shared_out(nodes, levels[: depth - 1]).select(*levels[:depth], "budget")
    return tree


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 1.0, epochs: int = 1, seed: int = 7) -> DataFrame:
    """Documents chosen so that tokens follow the target weights; ``epoch`` counts repeats from 0.

    ``levels`` maps the names of the tree's levels, from the root down, to columns of ``docs``; a
    null is a value like others. The aim is ``share`` of all tokens (words parted by white space;
    an empty or null text counts as one). A leaf runs through its documents in a seeded order, anew
    for each epoch, and stops before the first one that would exceed its budget. Repeated rows are
    chosen on their own. All columns of ``docs`` are kept; an ``epoch`` column is replaced. Running
    sums are taken over slices of a leaf, then inside the one slice where the budget ends.
    """
    names = [f"__level_{x}" for x in levels]
    columns = [c for c in docs.columns if c != "epoch"]
    tokens = F.greatest(F.lit(1), F.regexp_count("text", F.lit(r"\S+")))
    base = docs.select(*columns, *(F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in zip(names, levels.values())), F.coalesce(tokens, F.lit(1)).cast("long").alias("__tokens"))
    body = F.xxhash64(*columns)
    rows = written(base.select(*names, "__tokens", body.alias("__row")), "mixing_sizes").withColumn("__epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    rows = rows.withColumn("__key", F.xxhash64("__row", "__epoch", F.lit(seed))).withColumn("__slice", F.pmod(F.shiftrightunsigned("__key", 40), F.lit(SLICES)))
    slices = written(rows.groupBy(*names, "__epoch", "__slice").agg(F.sum("__tokens").alias("tokens")), "mixing_slices")
    leaves = slices.filter("__epoch = 0").groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    budgets = leaf_budgets(leaves, names, total, {f"__level_{k}": v for k, v in weights.items()}, epochs)
    before = Window.partitionBy(*names).orderBy("__epoch", "__slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (slices.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).join(budgets, names)
            .filter("before + tokens > budget + 0.5 and before <= budget + 0.5").select(*names, F.col("__epoch").alias("end_epoch"), F.col("__slice").alias("end_slice"), (F.col("budget") + 0.5 - F.col("before")).alias("left")))
    inside = rows.join(ends, names).filter("__epoch = end_epoch and __slice = end_slice")
    running = Window.partitionBy(*names).orderBy("__key", "__row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = inside.withColumn("sum", F.sum("__tokens").over(running)).filter("sum > left").groupBy(*names).agg(F.min("__key").alias("end_key"))
    stops = written(ends.join(last, names, "left").select(*names, "end_epoch", "end_slice", "end_key"), "mixing_ends")
    chosen = (base.withColumn("__row", body).join(F.broadcast(stops), names, "left")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.coalesce("end_epoch", F.lit(epochs - 1))))))
    key = F.xxhash64("__row", "epoch", F.lit(seed))
    part = F.pmod(F.shiftrightunsigned(key, 40), F.lit(SLICES))
    keep = F.col("end_epoch").isNull() | (F.col("epoch") < F.col("end_epoch")) | (part < F.col("end_slice")) | ((part == F.col("end_slice")) & (key < F.coalesce("end_key", F.lit((1 << 63) - 1))))
    return chosen.filter(keep).select(*columns, "epoch")
