"""Spark session settings and run folders.

Jobs write their intermediate and final tables under a working folder.  On a
cluster this is the shared folder named by ``spark.checkpoint.dir``; the session
helper only sets that setting when nothing set it before (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "trackweave", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.master.startswith("local"):
        ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only a local session may get one of its own.

    ``spark.checkpoint.dir`` names the folder on a cluster.  It can't be set once a
    session runs, so a local session without it keeps its folder in the context.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="trackweave-ckpt-"))
    return context.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the tables that jobs write, without a final slash."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Jobs with Python steps (model calls, vector scoring) pickle functions that
    refer to this package.  Deployments usually pass the package with
    ``--py-files``; when the workers cannot import it yet, a zip of the package is
    added to the application's files, which Spark copies to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="trackweave-pkg-")
    archive = os.path.join(out_dir, "trackweave.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
