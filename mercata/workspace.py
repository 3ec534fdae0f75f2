"""Scratch locations for jobs that write before they read back.

Landing directories, topic directories, stream checkpoints and catalog table
locations all live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor sees them and they survive the
loss of an executor. Each run takes a fresh sub-folder, so reruns never meet
old files. Only when no checkpoint folder is configured and Spark runs in
local mode does a job fall back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, configured by the cluster.

    In local mode with nothing configured, a private folder is created and
    registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; a shared folder is required on a cluster"
        )
    root = tempfile.mkdtemp(prefix="mercata-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/mercata-runs/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with short lineage.

    Used by iterative jobs so that plans do not grow with every round and a
    lost executor does not force recomputation from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
