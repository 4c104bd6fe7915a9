"""Row numbers and running sums that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from scanlake.scratch import checkpoint


def add_row_numbers(sorted_df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers to a sorted DataFrame, preserving its order.

    Rows are numbered within each partition and then offset by the sizes of the preceding
    partitions, so only one summary row per partition is collected. The checkpoint fixes the
    partition boundaries, which could change if the sort were recomputed.
    """
    indexed = checkpoint(
        sorted_df.withColumns(
            {
                "_partition": spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    offsets: dict[int, int] = {}
    partition_stats = (
        indexed.groupBy("_partition").agg(F.min(output_col), count("*")).collect()
    )
    for partition, first_id, row_count in sorted(partition_stats):
        offsets[partition] = start - first_id
        start += row_count
    offset_list = [
        offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)
    ]
    offset = from_json(lit(json.dumps(offset_list)), "array<bigint>")[col("_partition")]
    return indexed.withColumn(output_col, col(output_col) + offset).drop("_partition")


def add_partition_running_count(
    df: DataFrame, flag_col: str, output_col: str
) -> DataFrame:
    """Add an inclusive running count, per partition, of the rows where ``flag_col`` is true.

    A window function would require a shuffle and sort. Instead, rows are numbered before and after
    temporarily duplicating each flagged row; the difference between the two IDs is the count.
    """
    is_original = expr(f"explode(if({flag_col}, array(false, true), array(true)))")
    return (
        df.withColumn("_number", monotonically_increasing_id())
        .withColumn("_is_original", is_original)
        .withColumn(output_col, monotonically_increasing_id() - col("_number"))
        .filter("_is_original")
        .drop("_number", "_is_original")
    )


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_col: str,
    **measures: Column,
) -> DataFrame:
    """Add a running sum of each measure within its group, including the current row.

    ``block_col`` splits each group into consecutive ranges of bounded size, and ``order_col`` sorts
    the rows within a block. Blocks are summed in parallel and then offset by the totals of the
    preceding blocks, so groups can be arbitrarily large. Group and block columns must not be null;
    wrap nullable ones in a struct.
    """
    keys = [*group_cols, block_col]
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_totals = df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    block_offsets = block_totals.select(
        *keys,
        struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in measures)
        ).alias("_in"),
    )
    partial_sums = df.withColumns(
        {name: F.sum(value).over(block_window) for name, value in measures.items()}
    )
    return (
        partial_sums.join(block_offsets, keys)
        .withColumns(
            {name: col(name) + zeroifnull(col("_in")[name]) for name in measures}
        )
        .drop("_in")
    )
