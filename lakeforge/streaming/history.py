"""Streaming upkeep of a history table (see :mod:`lakeforge.operators.history`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators.cdc import split_unappliable
from lakeforge.operators.history import add_changes
from lakeforge.operators.versioned import VersionedTable
from lakeforge.streaming.aggregates import already_written, query_id
from lakeforge.streaming.cdc import fold_new_changes


def refresh_history(spark: SparkSession, landing_dir: str, root: str, file_schema: str, keys: list[str], at: str, rank: str) -> VersionedTable:
    """Ingest new change files and add their changes to the history table; returns the table.

    Rows with a NULL key or ``at`` go to ``quarantine``, one folder per batch. A stop at any point loses nothing: a
    batch that is run again overwrites its own quarantine and finds its version of the table written.
    """
    columns = [x.split()[0] for x in file_schema.split(", ")]

    def fold(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        history = VersionedTable(session, f"{root}/history")
        if already_written(history, batch_id):
            return
        batch = batch.persist()
        try:
            applicable, quarantine = split_unappliable(batch, keys, [at])
            quarantine.write.mode("overwrite").parquet(f"{root}/quarantine/query_id={query_id(session)}/batch_id={batch_id}")
            add_changes(history, applicable.select(*columns), keys, at, rank, {"batch_id": batch_id, "query_id": query_id(session)})
        finally:
            batch.unpersist()

    fold_new_changes(spark, landing_dir, root, file_schema, "history", fold)
    return VersionedTable(spark, f"{root}/history")
