"""Versioned tables over plain Parquet.

A table is a root folder holding

* ``data/v<N>/``: the Parquet files written by version ``N``;
* ``_history/``: an append-only Parquet audit table, one row per committed
  version: time, operation, row count, schema, partition columns, the data
  folders that make up the version, and the table properties in force
  (comment, constraints, generated columns);
* ``_expired/``: versions removed by :meth:`VersionedTable.expire`.

A change first writes its data folder, then appends its audit row. Readers use
the highest audited version, so a failed job never becomes visible and a retry
overwrites the unaudited folder. A version may reference folders of earlier
versions (appends, restores, shallow clones), so appends and restores do not
rewrite data.

A table may be divided into parts, one folder each. Row-level changes then read and write
only the parts that hold rows to change; a table without parts is rewritten.

Limits: one writer per table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.sources.filesystem import child_folders, delete_path, path_exists

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("operation_parameters", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("data_dirs", T.ArrayType(T.StringType())),
    T.StructField("schema_json", T.StringType()),
    T.StructField("partition_columns", T.ArrayType(T.StringType())),
    T.StructField("properties", T.StringType()),
])

EXPIRED_SCHEMA = "version BIGINT, expired_at TIMESTAMP"

#: Minimum retention accepted by :meth:`VersionedTable.expire` without override.
DEFAULT_RETENTION_HOURS = 168

#: Names the folders of tables that are changed part by part, and the property that says how they are divided.
PART = "__part"

# Data folders written by this process. Expiry deletes only these, never
# folders of other writers or of a clone's source.
_CREATED_HERE: set[str] = set()


class VersionError(RuntimeError):
    """Raised for unknown, expired or unreadable versions."""


class SchemaMismatchError(ValueError):
    """Raised when a write does not match the table schema."""


@dataclass
class VersionEntry:
    version: int
    commit_time: datetime
    operation: str
    operation_parameters: dict
    num_rows: int
    data_dirs: list[str]
    schema: T.StructType
    partition_columns: list[str]
    properties: dict = field(default_factory=dict)


@dataclass
class Parts:
    """Divides a table: ``number`` is SQL that gives a row's part as a whole number from ``columns`` alone."""
    number: str
    columns: list[str]


def by_key(keys: list[str], n: int = 8) -> Parts:
    """``n`` parts by a hash of the keys."""
    return Parts(f"CAST(pmod(xxhash64({', '.join(f'`{k}`' for k in keys)}), {n}) AS INT)", keys)


def _part_number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    left = [(f.name.lower(), f.dataType.simpleString()) for f in a.fields]
    right = [(f.name.lower(), f.dataType.simpleString()) for f in b.fields]
    return left == right


class VersionedTable:
    """A table whose every change is a new, readable version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[VersionEntry] | None = None

    # ------------------------------------------------------------------ log
    @property
    def history_dir(self) -> str:
        return f"{self.root}/_history"

    @property
    def expired_dir(self) -> str:
        return f"{self.root}/_expired"

    def _load(self) -> list[VersionEntry]:
        if self._entries is not None:
            return self._entries
        if not path_exists(self.spark, self.history_dir):
            self._entries = []
            return self._entries
        seen: dict[int, object] = {}
        for r in self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_dir).collect():
            seen.setdefault(r["version"], r)
        rows = [seen[v] for v in sorted(seen)]
        self._entries = [
            VersionEntry(
                version=r["version"], commit_time=r["commit_time"], operation=r["operation"],
                operation_parameters=json.loads(r["operation_parameters"] or "{}"),
                num_rows=r["num_rows"], data_dirs=list(r["data_dirs"] or []),
                schema=T.StructType.fromJson(json.loads(r["schema_json"])),
                partition_columns=list(r["partition_columns"] or []),
                properties=json.loads(r["properties"] or "{}"),
            )
            for r in rows
        ]
        return self._entries

    def _expired_versions(self) -> set[int]:
        if not path_exists(self.spark, self.expired_dir):
            return set()
        return {r["version"] for r in self.spark.read.schema(EXPIRED_SCHEMA).parquet(self.expired_dir).collect()}

    def exists(self) -> bool:
        return bool(self._load())

    def entries(self) -> list[VersionEntry]:
        return list(self._load())

    def latest(self) -> VersionEntry:
        entries = self._load()
        if not entries:
            raise VersionError(f"table at {self.root} has no versions")
        return entries[-1]

    def entry(self, version: int) -> VersionEntry:
        for e in self._load():
            if e.version == version:
                return e
        raise VersionError(f"table at {self.root} has no version {version}")

    @property
    def properties(self) -> dict:
        return dict(self.latest().properties) if self.exists() else {}

    def history(self) -> DataFrame:
        """One row per version: version, commit_time, operation, parameters, row count."""
        if not path_exists(self.spark, self.history_dir):
            return self.spark.createDataFrame([], HISTORY_SCHEMA).select(
                "version", "commit_time", "operation", "operation_parameters", "num_rows")
        return (self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_dir)
                .dropDuplicates(["version"])
                .select("version", "commit_time", "operation", "operation_parameters", "num_rows"))

    # ----------------------------------------------------------------- read
    def version_at(self, timestamp: datetime) -> int:
        """The latest version committed at or before ``timestamp``."""
        if timestamp.tzinfo is not None:
            timestamp = timestamp.astimezone().replace(tzinfo=None)
        candidates = [e.version for e in self._load() if e.commit_time <= timestamp]
        if not candidates:
            raise VersionError(f"no version of {self.root} was committed at or before {timestamp}")
        return max(candidates)

    def read(self, version: int | None = None, timestamp: datetime | None = None) -> DataFrame:
        """Read the current state, or the state at ``version`` / ``timestamp``."""
        if timestamp is not None:
            version = self.version_at(timestamp)
        e = self.latest() if version is None else self.entry(version)
        if e.version in self._expired_versions():
            raise VersionError(f"version {e.version} of {self.root} was removed by expire_snapshots")
        missing = [d for d in e.data_dirs if not path_exists(self.spark, d)]
        if missing:
            raise VersionError(f"version {e.version} of {self.root} references removed data: {missing[0]}")
        if not e.data_dirs:
            return self.spark.createDataFrame([], e.schema)
        return self.spark.read.schema(e.schema).parquet(*e.data_dirs)

    # ---------------------------------------------------------------- write
    def _next_version(self) -> int:
        entries = self._load()
        return entries[-1].version + 1 if entries else 0

    def _commit_time(self) -> datetime:
        now = datetime.now()  # PySpark takes naive times as local ones
        entries = self._load()
        if entries and now <= entries[-1].commit_time:
            now = entries[-1].commit_time + timedelta(milliseconds=1)
        return now

    def _append_log(self, entry: VersionEntry) -> None:
        row = (entry.version, entry.commit_time, entry.operation, json.dumps(entry.operation_parameters),
               entry.num_rows, entry.data_dirs, entry.schema.json(), entry.partition_columns,
               json.dumps(entry.properties))
        # Timestamps in the log are UTC wall-clock values.
        (self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.history_dir))
        if self._entries is not None:
            self._entries.append(entry)

    def write_data(self, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write ``df`` as the data folder of the next version; return (folder, rows)."""
        data_dir = f"{self.root}/data/v{self._next_version():05d}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data_dir)
        _CREATED_HERE.add(data_dir)
        return data_dir, int(obs.get.get("rows", 0) or 0)

    def commit(self, df: DataFrame, operation: str, mode: str = "overwrite",
               parameters: dict | None = None, partition_by: list[str] | None = None,
               properties: dict | None = None, check_schema: bool = False, parts: Parts | None = None) -> int:
        """Write ``df`` as a new version and record it; return the version number.

        ``parts`` divides the table into folders that later changes can replace one by one; it stays in force.

        ``mode="overwrite"`` replaces the rows; ``mode="append"`` adds them and
        keeps the folders of the current version. The table stays partitioned as
        it is unless ``partition_by`` says otherwise. ``check_schema`` rejects a
        frame whose columns differ from the current schema (appends always
        check). Constraints and generated columns in the table properties are
        enforced on the written rows; a violation fails the whole write and
        leaves no version behind.
        """
        from lakeforge.operators.constraints import enforce_on_write

        current = self.latest() if self.exists() else None
        props = dict(current.properties) if current is not None else {}
        if properties is not None:
            props = {PART: props[PART]} | properties if PART in props else dict(properties)
        if parts is not None:
            props[PART] = {"number": parts.number, "columns": parts.columns}
        df = enforce_on_write(df, props)
        if current is not None and (check_schema or mode == "append"):
            if not _same_schema(df.schema, current.schema):
                raise SchemaMismatchError(
                    f"schema {df.schema.simpleString()} does not match table schema "
                    f"{current.schema.simpleString()}")
        if partition_by is None and current is not None:
            partition_by = [c for c in current.partition_columns if c in df.columns]
        partition_by = list(partition_by or [])
        if partition_by:
            df = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        dirs, total = self._write_folders(df, partition_by, props)
        if mode == "append" and current is not None:
            dirs, total = current.data_dirs + dirs, current.num_rows + total
        elif mode in ("overwrite", "append"):
            pass
        else:
            raise ValueError(f"unknown mode {mode!r}")
        params = dict(parameters or {})
        params.setdefault("mode", mode)
        entry = VersionEntry(self._next_version(), self._commit_time(), operation, params, total,
                             dirs, df.schema, partition_by, props)
        self._append_log(entry)
        return entry.version

    # --------------------------------------------------------------- parts
    @property
    def parts(self) -> Parts | None:
        """How the table is divided, or None."""
        found = self.properties.get(PART)
        return Parts(found["number"], found["columns"]) if found else None

    def _write_folders(self, df: DataFrame, partition_by: list[str], props: dict) -> tuple[list[str], int]:
        """Write ``df`` for the next version; returns its folders (one per part, if the table has parts) and rows."""
        if PART not in props:
            data_dir, rows = self.write_data(df, partition_by)
            return [data_dir], rows
        # Rebalancing gives each part few files, and splits those that are large.
        numbered = df.withColumn(PART, F.expr(props[PART]["number"])).hint("rebalance", PART)
        data_dir, rows = self.write_data(numbered, [PART])
        folders = [f"{data_dir}/{name}" for name in child_folders(self.spark, data_dir) if name.startswith(f"{PART}=")]
        _CREATED_HERE.update(folders)
        return folders, rows

    def read_parts(self, wanted: Callable[[int], bool]) -> DataFrame:
        """The current rows of the parts whose number is ``wanted``; files of other parts are not read."""
        e = self.latest()
        dirs = [d for d in e.data_dirs if wanted(_part_number(d))]
        return self.spark.read.schema(e.schema).parquet(*dirs) if dirs else self.spark.createDataFrame([], e.schema)

    def replace_parts(self, df: DataFrame, wanted: Callable[[int], bool], operation: str, parameters: dict | None = None) -> int:
        """Put ``df`` in place of the parts whose number is ``wanted``, as a new version; files of other parts stay."""
        from lakeforge.operators.constraints import enforce_on_write

        current = self.latest()
        kept = [d for d in current.data_dirs if not wanted(_part_number(d))]
        df = enforce_on_write(df, current.properties)
        dirs, rows = self._write_folders(df, [], current.properties)
        if kept:
            rows += self.spark.read.schema(df.schema).parquet(*kept).count()
        entry = VersionEntry(self._next_version(), self._commit_time(), operation, dict(parameters or {}), rows, kept + dirs, df.schema, [],
                             dict(current.properties))
        self._append_log(entry)
        return entry.version

    def commit_reference(self, source: VersionEntry, operation: str, parameters: dict | None = None,
                         properties: dict | None = None) -> int:
        """Record a version that reuses the folders of ``source`` (no data is copied)."""
        entry = VersionEntry(self._next_version(), self._commit_time(), operation, dict(parameters or {}),
                             source.num_rows, list(source.data_dirs), source.schema,
                             list(source.partition_columns),
                             dict(source.properties if properties is None else properties))
        self._append_log(entry)
        return entry.version

    def set_properties(self, properties: dict, operation: str = "SET TBLPROPERTIES") -> int:
        """Record new table properties as a version with the same data."""
        merged = dict(self.properties)
        merged.update(properties)
        return self.commit_reference(self.latest(), operation, {"properties": sorted(properties)}, merged)

    # ------------------------------------------------------------- restore
    def restore(self, version: int) -> int:
        """Roll back to ``version``; recorded as a new version, history is kept."""
        target = self.entry(version)
        if target.version in self._expired_versions():
            raise VersionError(f"version {version} of {self.root} was removed by expire_snapshots")
        return self.commit_reference(target, "RESTORE", {"version": version})

    # -------------------------------------------------------------- expire
    def expire(self, retention_hours: float = DEFAULT_RETENTION_HOURS, enforce_retention: bool = True,
               dry_run: bool = False, now: datetime | None = None) -> DataFrame:
        """Remove versions superseded longer ago than ``retention_hours``.

        The current version is never removed. Age counts from when a version
        was superseded. Retention under 168 hours is refused unless
        ``enforce_retention`` is False. Deleted are only data folders that this
        process wrote under the table's root and that no kept version uses.
        ``dry_run`` reports without deleting. Returns one row per version:
        version, status ('removed' or 'kept'), the folders deleted (or to
        delete) and, in ``left_paths``, unused folders that other processes
        wrote and that stay on disk.
        """
        if enforce_retention and retention_hours < DEFAULT_RETENTION_HOURS:
            raise ValueError(
                f"retention of {retention_hours} hours is below the {DEFAULT_RETENTION_HOURS}-hour "
                "safety minimum; pass enforce_retention=False to override")
        entries = self._load()
        if not entries:
            raise VersionError(f"table at {self.root} has no versions")
        now = now or datetime.now()
        cutoff = now - timedelta(hours=retention_hours)
        already = self._expired_versions()
        removed = set(already)
        for prev, nxt in zip(entries, entries[1:]):
            if nxt.commit_time <= cutoff:
                removed.add(prev.version)
        in_use = {d for e in entries if e.version not in removed for d in e.data_dirs}
        unused = {d for e in entries if e.version in removed for d in e.data_dirs} - in_use
        unused = {d for d in unused if d.startswith(f"{self.root}/data/") and path_exists(self.spark, d)}
        doomed = unused & _CREATED_HERE
        if not dry_run:
            new = sorted(removed - already)
            if new:
                stamp = now
                (self.spark.createDataFrame([(v, stamp) for v in new], EXPIRED_SCHEMA).coalesce(1)
                 .write.mode("append").parquet(self.expired_dir))
            for d in sorted(doomed):
                delete_path(self.spark, d)
        rows = [(e.version, "removed" if e.version in removed else "kept", sorted(doomed & set(e.data_dirs)),
                 sorted((unused - doomed) & set(e.data_dirs))) for e in entries]
        return self.spark.createDataFrame(
            rows, "version BIGINT, status STRING, removed_paths ARRAY<STRING>, left_paths ARRAY<STRING>")

    # -------------------------------------------------------------- clones
    def shallow_clone(self, target_root: str, version: int | None = None) -> "VersionedTable":
        """A new table pinned to one version of this one, sharing its files.

        Later changes to the clone are written under the clone's own root.
        """
        src = self.latest() if version is None else self.entry(version)
        clone = VersionedTable(self.spark, target_root)
        clone.commit_reference(src, "SHALLOW CLONE", {"source": self.root, "source_version": src.version})
        return clone

    def deep_clone(self, target_root: str) -> "VersionedTable":
        """Copy the current version into ``target_root``, or sync an earlier clone.

        Data is copied by one Spark job per sync into a new clone folder. An
        earlier clone folder is reused while every source entry it was copied
        from is still part of the source; only the rest is copied. A re-run
        with an unchanged source records nothing.
        """
        src = self.latest()
        clone = VersionedTable(self.spark, target_root)
        copies: dict[str, list[str]] = {}
        if clone.exists():
            last = clone.latest()
            if last.operation_parameters.get("source_version") == src.version:
                return clone
            copies = {dest: list(entries) for dest, entries in last.properties.get("_clone_copies", {}).items()}
        current = set(src.data_dirs)
        reused = {dest: entries for dest, entries in copies.items()
                  if set(entries) <= current and path_exists(self.spark, dest)}
        covered = {e for entries in reused.values() for e in entries}
        missing = [d for d in src.data_dirs if d not in covered]
        if missing:
            dest = f"{clone.root}/data/c{uuid.uuid4().hex[:12]}"
            writer = self.spark.read.schema(src.schema).parquet(*missing).write.mode("overwrite")
            if src.partition_columns:
                writer = writer.partitionBy(*src.partition_columns)
            writer.parquet(dest)
            _CREATED_HERE.add(dest)
            reused[dest] = missing
        props = {k: v for k, v in src.properties.items() if k != PART}  # the copy is one folder
        props["_clone_copies"] = reused
        entry = VersionEntry(clone._next_version(), clone._commit_time(), "CLONE",
                             {"source": self.root, "source_version": src.version, "deep": True},
                             src.num_rows, sorted(reused), src.schema, list(src.partition_columns), props)
        clone._append_log(entry)
        return clone
