"""Row-level changes between two states of a keyed table, and copies kept in step by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.changes import WhenMatched, WhenNotMatched
from lakeforge.operators.table_changes import merge_into_table
from lakeforge.operators.versioned import VersionedTable


def row_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that differ between two states, with ``change_type``.

    A key only in ``after`` gives an ``insert``, one only in ``before`` a ``delete``; a key in both whose rows
    differ in any column gives ``update_preimage`` (old values) and ``update_postimage`` (new ones). Equal rows
    give none; NULLs are equal to each other. Keys must be unique in each state. Both states are
    read once and meet in one grouping by key.
    """
    row = F.struct(*[F.col(c) for c in after.columns])
    both = before.select(*after.columns).select(*keys, row.alias("old"), F.lit(None).cast(after.select(row).schema[0].dataType).alias("new"))
    both = both.union(after.select(*keys, F.lit(None).cast(both.schema["old"].dataType), row))
    met = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).filter(~F.col("old").eqNullSafe(F.col("new")))

    def change(kind: str, side: str):
        return F.struct(F.lit(kind).alias("change_type"), F.col(side).alias("row"))

    kinds = (F.when(F.col("old").isNull(), F.array(change("insert", "new")))
             .when(F.col("new").isNull(), F.array(change("delete", "old")))
             .otherwise(F.array(change("update_preimage", "old"), change("update_postimage", "new"))))
    return met.select(F.explode(kinds).alias("c")).select("c.row.*", "c.change_type")


def publish_changes(table: VersionedTable, feed_dir: str, keys: list[str], first: int = 1) -> DataFrame:
    """Write the changes of each version from ``first`` on against the one before to ``feed_dir``; returns the whole feed.

    Each version has its own folder, so publishing a version again replaces what it gave before.
    """
    spark = table.spark
    for entry in table.entries():
        if entry.version >= max(1, first):
            changes = row_changes(table.read(version=entry.version - 1), table.read(version=entry.version), keys)
            changes.write.mode("overwrite").parquet(f"{feed_dir}/version={entry.version}")
    return read_feed(table, feed_dir)


def read_feed(table: VersionedTable, feed_dir: str) -> DataFrame:
    schema = table.latest().schema.add("change_type", "string").add("version", "long")
    return table.spark.read.schema(schema).parquet(feed_dir)


def follow(copy: VersionedTable, feed: DataFrame, keys: list[str]) -> int:
    """Apply what is new in ``feed`` to ``copy``; returns the version of the original that it now equals.

    The copy records the last version applied, so what it has seen is not applied again. Of several changes to
    a row only the last one counts.
    """
    done = copy.latest().operation_parameters.get("feed_version", 0)
    new = feed.filter((F.col("version") > done) & (F.col("change_type") != "update_preimage"))
    latest = new.agg(F.max("version")).first()[0]
    if latest is None:
        return done
    rest = [c for c in feed.columns if c not in (*keys, "version")]
    last = new.groupBy(*keys).agg(F.max(F.struct("version", *rest)).alias("c")).select(*keys, *[f"c.{c}" for c in rest])
    gone = "s.change_type = 'delete'"
    columns = copy.latest().schema.names
    merge_into_table(copy, last, keys, [WhenMatched("delete", condition=gone), WhenMatched("update", assignments={c: f"s.`{c}`" for c in columns}),
                                        WhenNotMatched(condition=f"NOT ({gone})", values={c: f"s.`{c}`" for c in columns})], parameters={"feed_version": latest})
    return latest
