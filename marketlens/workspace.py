"""Where jobs keep what they write: marts, models, stream state.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor or a restarted job can read it. Each
Parquet snapshot folder gets its own subfolder, keyed by a digest of its path.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

ROOT_NAME = "marketlens"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder.

    Read from the session's ``spark.checkpoint.dir``, else from the folder
    the application gave ``SparkContext.setCheckpointDir``. On a cluster one
    of them must be present. A local-mode session (one machine, where driver
    and executors share a disk) with neither gets a fresh temporary folder,
    registered as the context's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (for example "
            "on HDFS or object storage) that every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def workspace_root(spark: SparkSession) -> str:
    """``<spark.checkpoint.dir>/marketlens``."""
    return f"{shared_dir(spark).rstrip('/')}/{ROOT_NAME}"


def snapshot_key(folder: str) -> str:
    """Short stable digest of a snapshot folder's path."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Folder for one job's outputs on one snapshot."""
    return f"{workspace_root(spark)}/{job}/{snapshot_key(folder)}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's reliable checkpoints at the shared folder.

    ``spark.checkpoint.dir`` is read at context start; a session that set it
    later, or a context that had no folder, gets it here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = shared_dir(spark)
    sc.setCheckpointDir(base)
    return base


def new_run_id() -> str:
    """Sortable id of one job run: UTC time, then a random suffix."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
