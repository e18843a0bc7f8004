"""Where jobs write their outputs, checkpoints and intermediate tables.

On a cluster every executor must see these folders, so they live under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Each job run
takes a fresh subfolder, so one run never touches another run's files.
Only a local-mode session without that setting gets a folder of its own,
since there driver and executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder of this session, read from ``spark.checkpoint.dir``.

    If the setting is absent: a local-mode session gets a new folder on its own
    machine (and uses it for ``checkpoint()`` as well); any other master is an
    error, because a machine-local folder is invisible to remote executors.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tabletrends-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job`` under the shared folder."""
    ensure_checkpoint_dir(spark)
    return f"{shared_folder(spark)}/runs/{job}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, its lineage cut.

    Writing a checkpoint runs its own job over the input; the input is kept
    in memory (spilling to disk) for that one job so it is computed once,
    then released.  The result reads the checkpoint files, which survive the
    loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
