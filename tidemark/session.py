"""Spark session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from tidemark.sinks.logs import unique_suffix

# Session settings this library relies on: UTC so no implicit zone conversion
# touches load times, adaptive execution for runtime re-planning and skew.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, ``spark.checkpoint.dir``.

    When the setting is unset, a local session gets a fresh temporary folder;
    a cluster session must name a shared folder, since a machine-local folder
    is not visible to executors on other hosts and does not survive them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_root(spark: SparkSession, name: str = "run") -> str:
    """A new, empty folder for one run's replicas, staging and checkpoints."""
    return f"{shared_dir(spark)}/tidemark/{name}-{unique_suffix()}"
