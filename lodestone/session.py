"""Session helpers: configuration for the jobs and a shared working folder."""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set = set()

# Settings the jobs rely on.  Timestamps are compared and truncated in UTC.
# Batches for Python workers hold few rows and bytes, as texts and vectors can be long.
# One key may hold a large share of all rows: its joins are split even where a
# later grouping by that key then needs a shuffle of its own.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16777216",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes (idempotent)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Python-side model updates run in workers, which import ``lodestone``.
    When the shared folder is a local file system (local mode) the package is
    zipped there and added with ``addPyFile``; on a cluster, deploy it with
    ``--py-files`` instead.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local, "lodestone", "code", uuid.uuid4().hex)
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "lodestone.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to cut lineage and keep state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lodestone/{name}/{uuid.uuid4().hex}"
