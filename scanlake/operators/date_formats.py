"""Date format inference for reports that do not declare a format.

On its own, ``3/4/2024`` could be in March or April, but a file uses one format per column. For
each file and column, we count the cells that each candidate format can parse. A format matches if
it parses nearly as many cells as the best one, so a few malformed cells cannot decide the result.
The first matching format is selected, and the column is flagged as ambiguous if several match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    map_from_entries,
    size,
    struct,
    when,
)

from scanlake.functions.times import parse_with_format
from scanlake.layouts import Layout
from scanlake.operators.frames import skew_safe_join, unpivot_columns
from scanlake.reporting import write_and_log
from scanlake.scratch import materialize

# Formats exported by scanners, in order of preference. Each is a tuple of pattern variants.
DEFAULT_DATE_FORMATS = (
    ("M/d/yyyy H:mm:ss", "M/d/yyyy H:mm"),
    ("d/M/yyyy H:mm:ss", "d/M/yyyy H:mm"),
    ("yyyy-MM-dd HH:mm:ss",),
    ("yyyy-MM-dd'T'HH:mm:ss",),
    ("yyyy-MM-dd",),
)
MIN_MATCH_PERCENT = 99


def get_candidate_formats(layout: Layout) -> list[Sequence[str]]:
    """Return declared formats, then the defaults. ``dateformat`` is a 0-based index into these."""
    return [*zip(layout.date_formats), *DEFAULT_DATE_FORMATS]


def select_best_format(
    cells: DataFrame, layout: Layout, file_col: str = "filename"
) -> DataFrame:
    """Select a format per file and column from rows of (``file_col``, ``columnname``, ``cell``).

    The materialized result has the ``dateformat`` (null if no cell parses) and an ``ambiguous``
    flag. Counts are aggregated map-side, so files can be of any size.
    """
    parse_counts = (
        count(_parse_with_patterns(col("cell"), patterns))
        for patterns in get_candidate_formats(layout)
    )
    match_condition = (
        f"votes[n] > 0 AND 100 * votes[n] >= {MIN_MATCH_PERCENT} * array_max(votes)"
    )
    matching_formats = expr(
        f"filter(sequence(0, size(votes) - 1), n -> {match_condition})"
    )
    counts_df = cells.groupBy(file_col, "columnname").agg(
        array(*parse_counts).alias("votes")
    )
    result_cols = get(matching_formats, 0).alias("dateformat"), (
        size(matching_formats) > 1
    ).alias("ambiguous")
    return materialize(
        counts_df.select(file_col, "columnname", *result_cols), "date_formats"
    )


def read_in_format(cell: Column, format_index: Column, layout: Layout) -> Column:
    """Parse ``cell`` with the given format. Return null if parsing fails or the index is null."""
    candidates = enumerate(get_candidate_formats(layout))
    return coalesce(
        *(
            when(format_index == i, _parse_with_patterns(cell, patterns))
            for i, patterns in candidates
        )
    )


def infer_formats(
    reports: DataFrame, layout: Layout, file_col: str = "filename"
) -> DataFrame:
    """Run :func:`select_best_format` for each file and date column in ``reports``."""
    return select_best_format(
        _unpivot_date_columns(reports, layout, [file_col]), layout, file_col
    )


def explain_date_inference(reports: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per report row and date column, for reviewing the inference results.

    The columns are ``filename``, ``rowno``, ``columnname``, ``dateformat``, ``ambiguous`` and the
    parsed ``value``.
    """
    cells = _unpivot_date_columns(reports, layout, ["filename", "rowno"])
    cells_with_formats = skew_safe_join(
        cells, select_best_format(cells, layout), ["filename", "columnname"], ["rowno"]
    )
    parsed_value = read_in_format(col("cell"), col("dateformat"), layout).alias("value")
    return cells_with_formats.select(
        "filename", "rowno", "columnname", "dateformat", "ambiguous", parsed_value
    )


def with_inferred_dates(reports: DataFrame, layout: Layout) -> DataFrame:
    """Parse string date columns into timestamps and report those with an ambiguous format."""
    if reports.isStreaming:
        raise ValueError(
            "Date formats are inferred from whole files, which a stream does not have"
        )
    if not (date_cols := _get_string_date_columns(reports, layout)):
        return reports
    file_col = "filename" if "filename" in reports.columns else "filepath"
    formats = infer_formats(reports, layout, file_col)
    write_and_log(formats.filter("ambiguous"), "Ambiguous date format")
    format_by_column = map_from_entries(
        collect_list(struct("columnname", "dateformat"))
    )
    file_formats = materialize(
        formats.groupBy(file_col).agg(format_by_column.alias("_formats")),
        "file_formats",
    )
    salt_cols = [name for name in reports.columns if name in ("rowno", *date_cols)]
    parsed_dates = {
        name: read_in_format(col(name), col("_formats")[name], layout)
        for name in date_cols
    }
    reports_with_formats = skew_safe_join(
        reports, file_formats, [file_col], salt_cols, "left"
    )
    return reports_with_formats.withColumns(parsed_dates).select(*reports.columns)


def _get_string_date_columns(reports: DataFrame, layout: Layout) -> list[str]:
    return [name for name in layout.date_columns if (name, "string") in reports.dtypes]


def _unpivot_date_columns(
    reports: DataFrame, layout: Layout, id_cols: list[str]
) -> DataFrame:
    date_cols = _get_string_date_columns(reports, layout)
    return unpivot_columns(
        reports, id_cols, "columnname", "cell", **dict(zip(date_cols, date_cols))
    )


def _parse_with_patterns(cell: Column, patterns: Sequence[str]) -> Column:
    return coalesce(*(parse_with_format(cell, pattern) for pattern in patterns))
