"""Fresh run folders in the cluster's shared checkpoint location.

Jobs that need a place to write (scratch layers, stream checkpoints, cut
lineage) take it from the session's ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Only a local-mode session without that setting gets
a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions that lack one."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakemart jobs")
    local = tempfile.mkdtemp(prefix="lakemart-")
    sc.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, below the shared checkpoint location."""
    return f"{checkpoint_root(spark)}/lakemart/{name}-{uuid.uuid4().hex[:12]}"
