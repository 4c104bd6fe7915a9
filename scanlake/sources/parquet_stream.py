"""Read a folder of Parquet files as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.folders import HadoopPath, literal_path
from scanlake.layouts import ColumnTypes, to_ddl

BATCH_BYTES = 256 << 30
"""Micro-batch size limit, so that an interruption during a backlog loses little progress."""


def read_stream(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, or a single Parquet file."""
    location = HadoopPath(spark, path)
    if location.is_file():
        # The file source requires a folder or a glob, so build a glob matching only this file.
        folder, _, filename = literal_path(str(location)).rpartition("/")
        path = f"{folder}/{{{filename}}}"
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
