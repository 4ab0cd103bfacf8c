"""Session construction and the shared working folder.

Jobs that must materialize intermediate state (versioned tables, streaming
checkpoints, exported files) write under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; where it is
unset, local runs get a private folder and clusters an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings recommended for every lakeforge session. AQE re-plans joins and
#: shuffles at runtime (broadcast conversion, skew splits, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_fallback_root: str | None = None


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "lakeforge",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings.

    ``checkpoint_dir`` names the shared folder for job state; the catalog's
    warehouse is placed under it as well.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
        # Managed tables of the default database go to the shared folder too.
        conf["spark.sql.warehouse.dir"] = f"{checkpoint_dir.rstrip('/')}/warehouse"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Returns ``spark.checkpoint.dir`` when the cluster sets it. Otherwise a
    private folder is made once per process and registered as the RDD checkpoint
    folder, so ``DataFrame.checkpoint()`` works too. On a cluster, whose
    executors don't share such a folder, an unset one raises ``RuntimeError``.
    """
    global _fallback_root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if _fallback_root is None:
        _fallback_root = tempfile.mkdtemp(prefix="lakeforge-")
        spark.sparkContext.setCheckpointDir(os.path.join(_fallback_root, "rdd"))
    return _fallback_root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/lakeforge/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier for databases, views and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
