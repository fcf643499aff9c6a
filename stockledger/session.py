"""Session settings and shared storage locations for jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every stockledger job is written for: UTC session time, adaptive
# execution with skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WORK_SUBDIR = "_stockledger_work"


def build_session(app_name: str = "stockledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, snapshots and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  When the session has none,
    a folder under the warehouse directory (the catalog's shared storage) is
    used and registered as the checkpoint directory, so ``DataFrame.checkpoint``
    works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{WORK_SUBDIR}"
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root, unique to this call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_namespace(spark: SparkSession, name: str) -> str:
    """Create a new database whose tables live under the work root."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = f"{work_root(spark)}/{db}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialize a frame in the shared checkpoint folder (survives executor loss)."""
    spark = spark or df.sparkSession
    work_root(spark)
    return df.checkpoint(eager=True)
