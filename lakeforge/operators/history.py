"""The history of keyed rows as periods: which values held from when to when.

Each change starts a period that lasts until the key's next change. Deletes are kept as rows of
their own, since they end the period before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.versioned import Parts, VersionedTable

#: Periods are stored by the stretch of days in which they end.
STRETCH_SECONDS = 30 * 86_400
STILL_OPEN = 1 << 30

#: Keys with more changes than this are worked on day by day. There are few of them, so their list is broadcast.
BUSY = 10_000


def stretch(at: str) -> str:
    """SQL for the number of the 30 days that hold ``at``; open periods (NULL) come last."""
    return f"coalesce(CAST(floor(unix_seconds(`{at}`) / {STRETCH_SECONDS}) AS INT), {STILL_OPEN})"


def periods(changes: DataFrame, keys: list[str], at: str, rank: str) -> DataFrame:
    """``changes`` with ``valid_from`` (in place of ``at``) and ``valid_to``, the key's next change or NULL.

    Of changes with equal ``keys`` and ``at`` only the one with the greatest ``rank`` counts, so repeated
    deliveries collapse. Keys and ``at`` must not be NULL. Whole rows are shuffled once, by key. A key with
    very many changes spreads over tasks by day, and a day's last change finds the next in a table of the
    first changes per day.
    """
    rest = [c for c in changes.columns if c not in (*keys, at, rank)]
    busy = changes.groupBy(*keys).agg(F.count("*").alias("__n")).filter(F.col("__n") > BUSY).select(*keys, F.lit(True).alias("__busy"))
    split = changes.join(F.broadcast(busy), keys, "left").withColumn("__day", F.when(F.col("__busy"), F.to_date(at)))
    days = split.filter("__busy").groupBy(*keys, "__day").agg(F.min(at).alias("__first"))
    days = days.select(*keys, "__day", F.lead("__first").over(Window.partitionBy(*keys).orderBy("__day")).alias("__later"))
    # The last of the rows with equal keys and time has the greatest rank.
    following = F.lead(at).over(Window.partitionBy(*keys, "__day").orderBy(at, rank, *rest))
    counting = split.drop("__busy").withColumn("__next", following).filter(F.col("__next").isNull() | (F.col("__next") != F.col(at)))
    return counting.join(days, [*keys, "__day"], "left").select(
        *keys, rank, *rest, F.col(at).alias("valid_from"), F.coalesce("__next", "__later").alias("valid_to"))


def add_changes(history: VersionedTable, changes: DataFrame, keys: list[str], at: str, rank: str,
                parameters: dict | None = None) -> None:
    """Bring the stored periods up to date with ``changes``, whose keys and ``at`` are not NULL.

    A change touches the period it falls in and what comes after it, all of which end no earlier than the change. So
    only stretches from the earliest change on, and the open periods, are read and written again; older
    ones stay as they are. A late change splits the period it falls in. Adding changes again alters nothing.
    """
    earliest = changes.agg(F.min(F.expr(stretch(at)))).first()[0]
    if earliest is None:
        return
    if not history.exists():
        history.commit(periods(changes, keys, at, rank), "ADD CHANGES", parameters=parameters, parts=Parts(stretch("valid_to"), ["valid_to"]))
        return
    known = history.read_parts(lambda part: part >= earliest)
    changes = changes.unionByName(known.drop("valid_to").withColumnRenamed("valid_from", at))
    history.replace_parts(periods(changes, keys, at, rank), lambda part: part >= earliest, "ADD CHANGES", parameters)
