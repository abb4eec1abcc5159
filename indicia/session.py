"""Spark session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "indicia", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, UI off)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as ``spark.checkpoint.dir`` names it.

    Jobs keep streaming state, published tables and what the next run compares
    with below it. Spark itself checkpoints to a new folder below it in every
    session, so that folder serves only where the setting is missing.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), *parts])
