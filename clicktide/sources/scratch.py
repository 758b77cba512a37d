"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="clicktide-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted on application exit, and return its path."""
    scratch_dir = (
        Location(spark, _get_scratch_root(spark)) / f"clicktide-{label}-{uuid4().hex}"
    ).make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so that it is never recomputed."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
