"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "venuescope") -> SparkSession:
    """Session with AQE (partition coalescing and skew-join splitting), UTC
    session time and the UI off. On a cluster, pass the cluster master and a
    shuffle partition count sized to the data (about 128-256 MB per task)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Raises when none is configured: lineage cuts and job targets must live on
    storage every executor can reach, never on a machine-local folder."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder for a job's
    own output tables (targets of incremental loads, streaming checkpoints)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/venuescope/{name}-{uuid.uuid4().hex[:12]}"
