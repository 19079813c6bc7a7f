"""Spark session and shared working folders.

Jobs that must materialise (checkpoints, snapshots, stage tables) write under
the shared folder the cluster names in ``spark.checkpoint.dir``.  The library
only falls back to a private local folder when Spark runs in local mode and
no such folder is configured (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Driver memory used when the library starts a local-mode JVM itself.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str | None = None, app_name: str = "paperlane",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, ANSI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only in local mode, and only when nothing is configured, a private
    folder is made and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="paperlane-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of a job, under the shared folder."""
    base = spark.conf.get("paperlane.work.dir", None)
    if not base:
        base = checkpoint_root(spark)
        if base.startswith("file:"):
            base = base[len("file:"):]
    return os.path.join(base, "paperlane-work", f"{name}-{uuid.uuid4().hex[:12]}")
