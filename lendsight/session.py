"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "lendsight", shuffle_partitions: int | None = None,
                  **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    ``spark.checkpoint.dir`` names it, or else the folder registered with
    ``SparkContext.setCheckpointDir``. Executors must all reach it, so no local
    folder is ever made in its place: without either setting this raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    root = sc.getCheckpointDir()
    if root is None:
        raise ValueError("No shared folder for stored results: set spark.checkpoint.dir to one that every executor can reach")
    return root


def scratch_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of a job under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "lendsight", job, run_id or uuid.uuid4().hex)
