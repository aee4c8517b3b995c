"""Session helpers: a local session for tests and tools, and the shared folder.

Jobs that write (published tables, streaming checkpoints) place their output
under the folder the cluster names in ``spark.checkpoint.dir``. The folder is
read from the session; it is set here only when it is unset, as in local
tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "verdant", conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with settings sized for small inputs; ``conf`` adds settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A session in local mode without either gets a fresh local folder (one
    machine is all its executors); a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="verdant-ckpt-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the shared folder, creating a local one only in local mode."""
    return shared_dir(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/verdant/{name}/run-{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder that stays the same across runs (streaming sinks, checkpoints)."""
    suffix = "/".join(p.strip("/").replace(os.sep, "_") for p in parts if p)
    base = f"{shared_dir(spark)}/verdant/{name}"
    return f"{base}/{suffix}" if suffix else base
