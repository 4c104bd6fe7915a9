"""Store intermediate results under ``spark.checkpoint.dir`` so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from scanlake.folders import HadoopPath, literal_path
from scanlake.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    A local session falls back to a temporary directory. A cluster must configure one,
    because a directory local to one node is not accessible from the others.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scanlake-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path on shared storage that lasts until the application ends."""
    return f"{HadoopPath(spark, get_checkpoint_dir(spark)).new_temporary_folder('scanlake')}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly to truncate lineage, preserving partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def save(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read the result back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table.

    Unlike a checkpoint, the table supports column pruning in later steps and gives Spark
    accurate size statistics for choosing join strategies.
    """
    return save(rows, scratch_path(rows.sparkSession, name), *partition_by)
