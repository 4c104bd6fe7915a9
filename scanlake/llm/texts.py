"""Helpers for processing document text in Arrow batches and joining results back by row key."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from scanlake.functions.text import ColumnOrName, as_column
from scanlake.operators.frames import estimate_size_in_bytes
from scanlake.scratch import materialize
from scanlake.session import SMALL_ARROW_BATCH_CONF, defaults

ROWS_PER_BATCH = 128
ROW_GROUP_BYTES = 128 * 2**20
MIN_TASK_BYTES = 2 * 2**20


def ensure_min_partitions(docs_df: DataFrame) -> DataFrame:
    """Repartition the input if it is stored in too few files to use the available cores.

    Each Parquet row group is read by a single task, and processing text costs far more than
    shuffling it. Tables larger than one row group are never shuffled.
    """
    size_bytes = estimate_size_in_bytes(docs_df)
    num_partitions = min(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_TASK_BYTES,
    )
    if size_bytes > ROW_GROUP_BYTES or num_partitions <= 2 * len(docs_df.inputFiles()):
        return docs_df
    return docs_df.repartition(num_partitions)


def use_small_arrow_batches(rows: DataFrame) -> AbstractContextManager:
    """Use small Arrow batches within a ``with`` block, unless the session already sets their size."""
    return defaults(rows.sparkSession, SMALL_ARROW_BATCH_CONF)


def stage_texts(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the result of a text-processing step under :func:`use_small_arrow_batches`."""
    with use_small_arrow_batches(rows):
        return materialize(rows, name)


def iter_query_blocks(
    queries_df: DataFrame, size_fn: Callable[[Row], int], limit: int
) -> Iterator[list[Row]]:
    """Yield queries for broadcasting in blocks of total size at most ``limit``.

    A row that exceeds the limit gets its own block.
    """
    block, block_size = [], 0
    for query in queries_df.toLocalIterator():
        block_size += (query_size := size_fn(query))
        if block and block_size > limit:
            yield block
            block, block_size = [], query_size
        block.append(query)
    if block:
        yield block


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def apply_text_udf(
    text: ColumnOrName,
    return_type: pa.DataType,
    func_factory: Callable[[], Callable[[str], object]],
) -> Column:
    """Apply a function to each text, calling ``func_factory`` once per task to build it.

    Null is passed as an empty string, and invalid UTF-8 is replaced with U+FFFD. Only a few texts
    are held as Python objects at a time, regardless of Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                texts = batch.slice(start, ROWS_PER_BATCH).to_pylist()
                yield pa.array(
                    [func(raw.decode(errors="replace")) for raw in texts], return_type
                )

    return arrow_udf(process_batches, from_arrow_type(return_type))(encode_utf8(text))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dicts, converting ``ROWS_PER_BATCH`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_unicode_table() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def row_key() -> Column:
    """Build a join key from the id and content hash, so null and duplicate ids join correctly."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("content"))


def with_row_key(docs_df: DataFrame) -> tuple[DataFrame, str]:
    """Add the row key under an unused column name, and return the DataFrame and that name."""
    name = "row_key"
    existing_columns = {column.lower() for column in docs_df.columns}
    while name in existing_columns:
        name += "_"
    # Match the nullable type of a stored key, so joins need no cast and can reuse a shuffle on it.
    nullable_key_type = docs_df.select(row_key()).schema[0].dataType.toNullable()
    return docs_df.withColumn(name, row_key().cast(nullable_key_type)), name
