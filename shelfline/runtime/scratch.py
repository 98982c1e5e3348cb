"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, from `spark.checkpoint.dir`. Only local mode may do without."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, for output with no configured destination."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()
