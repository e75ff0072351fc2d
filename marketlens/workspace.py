"""Manage the shared directory for checkpoints and intermediate tables."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            CHECKPOINT_DIR_KEY, None
        ) or _get_local_temp_dir(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` and truncate its lineage with a checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _get_local_temp_dir(master: str) -> str:
    """Create a temporary directory that is deleted on process exit. Only valid in local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="marketlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
