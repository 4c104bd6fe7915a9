"""Split ordered rows into numbered, fixed-size chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from scanlake.operators.ordering import add_row_numbers

ROW_LIMIT = 10_000


def compute_chunk_position(row_index: Column, row_limit: int) -> dict[str, Column]:
    """Map a 0-based row index to its 1-based chunk number (``piece``) and ``position``."""
    if row_limit < 1:
        raise ValueError(f"A piece holds at least one row, not {row_limit}")
    chunk_number = call_function("div", row_index, lit(row_limit)) + 1
    return {"piece": chunk_number, "position": row_index % row_limit + 1}


def assign_chunks(
    df: DataFrame, order_cols: Sequence[str], row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Number rows globally by ``order_cols``, which must form a unique key, and assign chunks."""
    numbered = add_row_numbers(df.orderBy(*order_cols), "ordinal", start=0)
    return numbered.withColumns(compute_chunk_position(col("ordinal"), row_limit))


def split_files_into_chunks(
    records: DataFrame, row_limit: int, skip_rows: int = 0
) -> DataFrame:
    """Assign chunks by the 1-based ``recno``, dropping each file's first ``skip_rows`` records."""
    row_index = col("recno") - 1 - skip_rows
    chunked = records.filter(row_index >= 0).withColumns(
        compute_chunk_position(row_index, row_limit)
    )
    return chunked.drop("recno")


def is_chunk_within_split(row_limit: int, skip_rows: int = 0) -> Column:
    """Return whether all records of a chunk lie between ``first_whole`` and ``last_whole``."""
    last_recno = col("piece") * row_limit + skip_rows
    first_recno = last_recno - row_limit + 1
    return (first_recno >= col("first_whole")) & (
        least(last_recno, "records") <= col("last_whole")
    )


def repeat_headers(headers: DataFrame, row_limit: int) -> DataFrame:
    """Repeat each file's header at position 0 of every chunk. Each file has at least one chunk.

    ``records`` is the file's record count, including the header.
    """
    last_chunk = compute_chunk_position(
        greatest(col("records") - 2, lit(0)), row_limit
    )["piece"]
    return headers.select(
        "*",
        explode(sequence(lit(1), last_chunk)).alias("piece"),
        lit(0).cast("bigint").alias("position"),
    )
