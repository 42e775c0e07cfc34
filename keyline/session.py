"""Where jobs keep the tables, sinks and checkpoints they write.

Jobs that write (sinks, streaming checkpoints, published topics) place their
files under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage on a real cluster.  Only when the setting is
absent and Spark runs in local mode does the library create a folder of its
own and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  In
    local mode with neither set, a new folder is created and registered; on a
    cluster a missing setting is an error, because a machine-local folder is
    not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "sinks and streaming checkpoints survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="keyline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written to its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keyline/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For a decoded view that feeds several outputs (a result, a quarantine, a
    side table): without it each output would repeat the scan, the dedupe
    shuffle and the decode.  The checkpoint is reliable storage, so a lost
    executor does not force the whole lineage to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
