"""Session settings and shared work folders.

Jobs that save side outputs (quarantine tables, fitted statistics, saved splits, streaming
progress) put them below the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "spark_tabular",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and saved tables (``spark.checkpoint.dir``, or
    the folder set with ``SparkContext.setCheckpointDir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder for one job's outputs."""
    return "/".join([shared_dir(spark), "spark_tabular", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder, unique to this call, below the job folder."""
    return job_dir(spark, *parts, "run-" + uuid.uuid4().hex[:12])
