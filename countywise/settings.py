"""Session-level settings the jobs read but never change."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (streams, resumable loads, published
    snapshots with no explicit target) write below this folder, so that every
    executor and a restarted driver can see it. A missing setting is an error on a
    cluster, where a machine-local fallback would silently lose state when an executor
    dies; a local-mode session, which is one machine, gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # a local-mode session runs on one machine, so a local folder is shared by all of it
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="countywise-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/countywise/{purpose}/{uuid.uuid4().hex}"
