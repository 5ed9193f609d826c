"""Spark session helpers.

``build_session`` is for local runs and tests; on a cluster the session comes
from the platform and only :func:`shared_dir` is used, which reads the
cluster's shared checkpoint folder from the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "pulsekit", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time zone (timestamps are UTC wall-clock ``TIMESTAMP_NTZ``),
    adaptive execution with partition coalescing and skew-join splitting,
    and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", os.environ.get("PULSEKIT_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write and for checkpoints.

    On a cluster this is ``spark.checkpoint.dir`` as the cluster sets it.  Only
    a local session without one (a test) gets a fresh scratch folder, registered
    as the checkpoint folder; on a cluster a missing setting is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session: only its configuration is visible
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        return configured
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    scratch = tempfile.mkdtemp(prefix="run-")
    if sc is not None:
        sc.setCheckpointDir(scratch)
        return sc.getCheckpointDir()
    spark.conf.set("spark.checkpoint.dir", scratch)
    return scratch


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
