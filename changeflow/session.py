"""Session helpers: defaults for local runs and the shared work folder.

Every job that writes intermediate or target data puts it under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must be a
shared file system (HDFS, object store).  Only when the setting is absent and the
session runs in local mode (tests, a laptop) do we pick a folder of our own.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "changeflow", cores: str = "*", extra: dict | None = None) -> SparkSession:
    """A session tuned for the jobs in this package (used by the command line and tests)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_ROOT_LOCK = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).  When it
    is unset and the master is local, a private folder is created and registered, so
    that ``DataFrame.checkpoint`` and our own work folders land in the same place.
    """
    with _ROOT_LOCK:
        return _checkpoint_root(spark)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    local = tempfile.mkdtemp(prefix="changeflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/changeflow/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
