"""Conversions between raw report rows, whose values may be strings, and typed findings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from scanlake.functions.text import (
    MISSING_DATE,
    cast_to_string,
    blank_to_null,
    parse_integer,
)
from scanlake.functions.times import (
    format_timestamp,
    parse_timestamp,
    date_format_to_regex,
)
from scanlake.layouts import TIMESTAMP, Layout
from scanlake.operators.date_formats import with_inferred_dates

ROW_ID_COLUMNS = ("filename", "rowno")
"""Columns that identify the source file and row number of a raw row."""


def parse_cell(text: Column, data_type: str, layout: Layout) -> Column:
    """Parse a string column as ``data_type``, returning null for empty or invalid values."""
    if data_type == "string":
        return blank_to_null(text)
    if data_type == TIMESTAMP:
        return parse_timestamp(text, layout.date_formats)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    return text.try_cast(data_type)


def validate_columns(reports: DataFrame, layout: Layout) -> None:
    """Raise ``ValueError`` if a column is not in the layout or a date format is unsupported."""
    for pattern in layout.date_formats:
        date_format_to_regex(pattern)
    unknown_cols = sorted(
        set(reports.columns) - set(layout.columns) - set(ROW_ID_COLUMNS)
    )
    if unknown_cols:
        raise ValueError(
            f"Not columns of the {layout.name} layout: {', '.join(unknown_cols)}"
        )


def cast_to_layout(reports: DataFrame, layout: Layout) -> DataFrame:
    """Cast report columns to the layout's types, adding missing columns as null."""
    if layout.infers_dates:
        reports = with_inferred_dates(reports, layout)
    input_types = dict(reports.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if input_types.get(name) == "string":
            return parse_cell(col(name), data_type, layout)
        return (col(name) if name in input_types else lit(None)).cast(data_type)

    return reports.withColumns(
        {
            name: cast_column(name, data_type)
            for name, data_type in layout.columns.items()
        }
    )


def cast_with_error_count(
    reports: DataFrame, layout: Layout, count_col: str
) -> DataFrame:
    """Apply :func:`cast_to_layout`, counting each row's invalid dates and numbers in ``count_col``."""
    input_types = dict(reports.dtypes)
    parsed_cols = [
        name for name in layout.parsed_columns if input_types.get(name) == "string"
    ]
    presence_flags = {
        f"_{name}_given": ~cast_to_string(name).isin("", MISSING_DATE)
        for name in parsed_cols
    }
    parse_errors = (
        (col(flag) & isnull(name)).cast("int")
        for flag, name in zip(presence_flags, parsed_cols)
    )
    findings = cast_to_layout(reports.withColumns(presence_flags), layout)
    return findings.withColumn(count_col, sum(parse_errors, lit(0))).drop(
        *presence_flags
    )


def add_load_metadata(reports: DataFrame, loads: DataFrame) -> DataFrame:
    """Keep rows from the files in ``loads`` and add their load's ``rundate`` and ``loadid``."""
    return reports.join(loads.select("filename", "rundate", "loadid"), "filename")


def filter_nonempty_files(manifest: DataFrame, reports: DataFrame) -> DataFrame:
    return manifest.join(reports.select("filename").distinct(), "filename", "left_semi")


def to_legacy_strings(reports: DataFrame, layout: Layout) -> DataFrame:
    """Convert all report columns to non-null strings for consumers of the legacy format.

    Dates use a uniform format, or 'NaT' if missing; other missing values become ''.
    ``unreadable_dates`` counts the dates in each row that failed to parse.
    """
    date_layout = replace(layout, columns=dict.fromkeys(layout.date_columns, TIMESTAMP))
    return cast_with_error_count(reports, date_layout, "unreadable_dates").withColumns(
        {
            name: (
                format_timestamp(name, MISSING_DATE)
                if name in date_layout.columns
                else cast_to_string(name)
            )
            for name in layout.columns
        }
    )
