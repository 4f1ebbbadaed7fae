"""Session settings the jobs rely on.

Jobs that keep state between runs (streams, incremental tables) or cut
lineage with ``checkpoint()`` write under the session's checkpoint folder,
which on a cluster must be shared storage that every executor can reach. The
folder is read from the session; the library never picks a machine-local
folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Raises when none is configured, since the jobs that need one keep state
    that must survive lost executors and restarts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to shared storage "
        "reachable from every executor"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> None:
    """Set the checkpoint folder only when the session has none (tests, local runs)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(folder)
    else:
        checkpoint_root(spark)
