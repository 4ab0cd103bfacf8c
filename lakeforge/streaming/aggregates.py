"""Streaming aggregates in complete mode, published as versioned snapshots.

The aggregation state lives in the streaming state store (keyed by group), so
each run only reads new input. Complete mode re-emits every group after each
micro-batch; the Parquet sink cannot take that, so ``foreachBatch`` writes the
emitted groups as a new version of a table. The batch id is recorded with the
version, which makes a replayed batch a no-op.

Complete mode keeps every group in state, so it suits grouping keys with
bounded cardinality. Input is combined map-side before the shuffle, so the
state partitions receive at most one row per group per input task; a few state
partitions suffice however large the input grows, and ``state_partitions``
sets how many (fixed by the checkpoint at the first run).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from lakeforge.operators.versioned import VersionedTable

#: State partitions for bounded-cardinality aggregates.
DEFAULT_STATE_PARTITIONS = 4


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Temporarily set the shuffle partition count (read when a stateful query first starts)."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def query_id(spark: SparkSession) -> str | None:
    """The id of the streaming query that runs the current batch; a new checkpoint has a new one."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def already_written(table: VersionedTable, batch_id: int) -> bool:
    """Whether the table's latest version holds this batch, or a later one, of the same query."""
    params = table.latest().operation_parameters if table.exists() else {}
    return params.get("query_id") == query_id(table.spark) and params.get("batch_id", -1) >= batch_id


def snapshot_writer(table: VersionedTable, transform: Callable[[DataFrame], DataFrame] | None = None,
                    operation: str = "STREAMING UPDATE"):
    """A ``foreachBatch`` function that replaces the table with each emitted batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = VersionedTable(table.spark, table.root)
        if already_written(fresh, batch_id):
            return
        out = transform(batch) if transform else batch
        fresh.commit(out, operation, parameters={"batch_id": batch_id, "query_id": query_id(table.spark), "output_mode": "complete"})

    return write


def start_complete_query(aggregated: DataFrame, table: VersionedTable, checkpoint_dir: str,
                         transform: Callable[[DataFrame], DataFrame] | None = None,
                         state_partitions: int | None = DEFAULT_STATE_PARTITIONS):
    """Start a complete-mode query publishing an aggregated stream (DataFrame or SQL) to ``table``."""
    with shuffle_partitions(aggregated.sparkSession, state_partitions):
        return (aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
                .foreachBatch(snapshot_writer(table, transform)).trigger(availableNow=True).start())


def start_complete_aggregate(stream: DataFrame, group_by: list[str], aggregates: list[Column],
                             table: VersionedTable, checkpoint_dir: str,
                             transform: Callable[[DataFrame], DataFrame] | None = None,
                             state_partitions: int | None = DEFAULT_STATE_PARTITIONS):
    """Start a query keeping ``table`` equal to ``stream`` aggregated by ``group_by``.

    It processes all available input, then stops; the caller awaits it.
    """
    agg = stream.groupBy(*group_by).agg(*aggregates)
    return start_complete_query(agg, table, checkpoint_dir, transform, state_partitions)


def run_complete_aggregate(stream: DataFrame, group_by: list[str], aggregates: list[Column], table: VersionedTable,
                           checkpoint_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                           state_partitions: int | None = DEFAULT_STATE_PARTITIONS):
    """Run :func:`start_complete_aggregate` to completion."""
    query = start_complete_aggregate(stream, group_by, aggregates, table, checkpoint_dir, transform,
                                     state_partitions)
    query.awaitTermination()
    return query
