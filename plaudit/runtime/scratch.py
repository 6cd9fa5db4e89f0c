"""Shared scratch storage for intermediate results, so they survive executor loss."""

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plaudit.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# zstd compresses text much better than Snappy, Spark's default codec.
COMPRESSION = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If it is unset, only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage. Its contents are deleted when the application exits."""
    return f"{files.create_temp_folder(spark, get_scratch_root(spark))}/{name}"


def materialise(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    It is written as Parquet rather than checkpointed, so downstream steps benefit from column
    pruning and Spark plans joins with accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
