"""Locations for durable intermediate data.

Jobs that snapshot a table, land files or keep a keyed store need a folder
that every executor can reach.  That folder is the session's checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
which on a cluster names shared storage such as HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session running in local mode (one machine, no cluster) without one
    gets a fresh temporary folder; on a cluster a missing setting is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableflow-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running this job"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/tableflow/{name}-{uuid.uuid4().hex[:12]}"
