"""Session-level helpers: where durable intermediate data and artifacts go.

Jobs that cut lineage or keep streaming progress write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; only a
local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    ``spark.checkpoint.dir`` when set, else a folder set with ``setCheckpointDir``. A
    local session with neither gets one temporary folder for its lifetime; any other
    session must name shared storage.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors"
            )
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="marketlens-checkpoint-")
    return _LOCAL_ROOTS[app]


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}/{uuid.uuid4().hex}"
