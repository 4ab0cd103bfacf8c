"""Streaming change data capture into a current-state table.

Change files land in a folder. A bronze stream appends their raw rows (each
file once). A second stream folds each new bronze micro-batch into the stored
state with ``foreachBatch``: the batch is reduced to its latest change per key
(a map-side combined aggregate), then merged into the state, replacing a key's
row only when the incoming sequence is greater. The state keeps deletes as
tombstones with their sequence values, so late and repeated changes resolve
the same way whatever their arrival order. Each fold is a new state version tagged with
its batch id; replaying a batch finds its version already written and changes
nothing. Rows with a NULL key or sequence go to a quarantine folder,
one ``batch_id=<n>`` partition per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.versioned import VersionedTable, by_key
from lakeforge.streaming.aggregates import already_written, query_id
from lakeforge.streaming.ingest import ANY_AGE, ingest_files

ApplyFn = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame, DataFrame]]


def fold_batch(state_root: str, quarantine_root: str, apply: ApplyFn, keys: list[str]):
    """A ``foreachBatch`` function folding each batch of changes into the state table.

    The new state is the latest change per key over the stored state and the batch. The state is divided by a
    hash of ``keys``; only parts that hold a key of the batch are read and written.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = VersionedTable(spark, state_root)
        if already_written(state, batch_id):
            return
        batch = batch.persist()
        try:
            parts, params = by_key(keys), {"batch_id": batch_id, "query_id": query_id(spark)}
            touched = {r[0] for r in batch.select(F.expr(parts.number)).distinct().collect()}
            _, stored, quarantine = apply(batch, state.read_parts(touched.__contains__) if state.exists() else None)
            # One folder per batch: a replayed batch overwrites its own folder.
            quarantine.write.mode("overwrite").parquet(f"{quarantine_root}/query_id={query_id(spark)}/batch_id={batch_id}")
            if state.exists():
                state.replace_parts(stored, touched.__contains__, "APPLY CHANGES", params)
            else:
                state.commit(stored, "APPLY CHANGES", parameters=params, parts=parts)
        finally:
            batch.unpersist()

    return fold


def refresh(spark: SparkSession, landing_dir: str, root: str, file_schema: str, apply: ApplyFn, keys: list[str]) -> None:
    """Ingest new change files into bronze, then fold new bronze rows into the state."""
    fold_new_changes(spark, landing_dir, root, file_schema, "state", fold_batch(f"{root}/state", f"{root}/quarantine", apply, keys))


def fold_new_changes(spark: SparkSession, landing_dir: str, root: str, file_schema: str, name: str,
                     fold: Callable[[DataFrame, int], None]) -> None:
    """Ingest new change files into bronze, then hand new bronze rows to ``fold``; ``name`` names its checkpoint."""
    bronze = f"{root}/bronze"
    ingest_files(spark, landing_dir, bronze, f"{root}/_checkpoints/bronze", file_schema)
    bronze_schema = spark.read.parquet(bronze).schema
    stream = spark.readStream.schema(bronze_schema).options(**ANY_AGE).parquet(bronze)
    query = (stream.writeStream.option("checkpointLocation", f"{root}/_checkpoints/{name}")
             .foreachBatch(fold)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_state(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/state")
