"""Schema inference for CSV files, based on all values rather than a sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from scanlake.functions.text import missing_to_null
from scanlake.scratch import materialize
from scanlake.sources.csv_files import CsvFiles, FileSet
from scanlake.sources.csv_reports import data_rows, add_cell_columns

ORIGIN_COLUMN = "row origin"
"""Spaces are removed from header names, so this name cannot collide with a CSV column."""


def infer_schemas(files: CsvFiles, banner_records: Column | int = 0) -> DataFrame:
    """Return the inferred ``datatype`` and the filled and missing cell counts per file and column.

    A column is 'bigint' if every cell is an integer, 'double' if every cell is a decimal number
    or missing, and 'string' otherwise. All columns of a file with no data rows are 'string'.
    """
    counts_df = _count_cell_types(
        files, materialize(files.headers(banner_records), "headers")
    )
    return counts_df.select(
        "filepath",
        "position",
        "columnname",
        _infer_datatype(col("cells")).alias("datatype"),
        zeroifnull("filled").alias("filled_cells"),
        zeroifnull(col("cells") - col("filled")).alias("missing_cells"),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    banner_records: int = 0,
    delimiter: str = ",",
    with_origin: bool = False,
) -> DataFrame:
    """Read the files at ``path`` into one DataFrame, matching columns by name.

    Types are inferred as in :func:`infer_schemas`, but across all files; a column absent from a
    file is null for all of its rows. Duplicate header names become ``name.1``, ``name.2`` and so
    on. Overlong records are dropped. ``with_origin`` prepends ``ORIGIN_COLUMN``, a struct of the
    ``filepath`` and the 1-based ``rowno``.
    """
    files = FileSet.at(spark, path).read(delimiter)
    headers_df = materialize(
        files.headers(banner_records).withColumn("header", _deduplicate_header_names()),
        "headers",
    )
    counts_df = materialize(_count_cell_types(files, headers_df), "cell_counts")
    total_row_count = counts_df.filter("position = 1").agg(F.sum("cells")).scalar()
    inferred_columns = (
        counts_df.groupBy("columnname")
        .agg(
            *(F.sum(name).alias(name) for name in ("filled", "integers", "numbers")),
            F.min(struct("filepath", "position")).alias("first_seen"),
        )
        .select("first_seen", "columnname", _infer_datatype(total_row_count))
        .collect()
    )
    column_types = {name: data_type for _, name, data_type in sorted(inferred_columns)}
    rows_df = data_rows(files, headers_df, list(column_types), numbered=with_origin)
    origin_columns = (
        [struct("filepath", "rowno").alias(ORIGIN_COLUMN)] if with_origin else []
    )
    # Header names are arbitrary strings, so use temporary names until the cells are extracted.
    temp_names = [f"cell{index}" for index in range(len(column_types))]
    return add_cell_columns(files, rows_df, temp_names).select(
        *origin_columns,
        *(
            col(temp_name).cast(column_types[name]).alias(name)
            for temp_name, name in zip(temp_names, column_types)
        ),
    )


def _deduplicate_header_names() -> Column:
    """Return ``header`` with the lowest unused numeric suffix appended to each duplicate name."""

    def append_unique_name(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(1), size("header"))
        candidates = transform(suffixes, lambda suffix: concat_ws(".", name, suffix))
        unused_name = array_except(candidates, concat(acc, "header"))[0]
        return array_append(
            acc, when(array_contains(acc, name), unused_name).otherwise(name)
        )

    return aggregate("header", array().cast("array<string>"), append_unique_name)


def _infer_datatype(cell_count: Column) -> Column:
    return (
        when(col("integers") == cell_count, "bigint")
        .when(
            isnotnull(cell_count) & col("numbers").eqNullSafe(col("filled")), "double"
        )
        .otherwise("string")
    )


def _count_cell_types(files: CsvFiles, headers_df: DataFrame) -> DataFrame:
    """Count cells by type for each file and column. Counts are null for files with no data rows."""
    padded_fields = concat(
        files.fields, array_repeat(lit(""), size("header") - col("width"))
    )
    cell = col("cell")
    is_integer = cell.rlike(r"\A[+-]?[0-9]+\z") & cell.try_cast("bigint").isNotNull()
    counts_df = (
        files.below(headers_df)
        .filter(~col("overlong"))
        .select("filepath", posexplode(padded_fields))
        .withColumn("cell", missing_to_null("col"))
        .groupBy("filepath", "pos")
        .agg(
            count("*").alias("cells"),
            count(cell).alias("filled"),
            count_if(is_integer).alias("integers"),
            count_if(cell.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z")).alias("numbers"),
        )
    )
    columns_df = headers_df.select(
        "filepath", posexplode("header").alias("pos", "columnname")
    )
    column_counts_df = columns_df.join(counts_df, ["filepath", "pos"], "left")
    return column_counts_df.withColumn("position", col("pos") + 1)
