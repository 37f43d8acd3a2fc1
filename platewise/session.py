"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# All business times are UTC instants; day and hour buckets are UTC unless a
# zone is passed explicitly.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "platewise") -> SparkSession:
    """A session for local runs and tests (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", os.environ.get("PLATEWISE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    dir). Only a local-mode session with none configured gets a fresh folder of
    its own; on a cluster an unset folder is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="platewise-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's output."""
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
