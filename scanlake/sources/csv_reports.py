"""Read and validate CSV reports, mapping their columns to a layout by header name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from scanlake import schemas
from scanlake.folders import HadoopPath
from scanlake.functions.text import (
    missing_to_null,
    null_to_empty_array,
    string_array_literal,
)
from scanlake.layouts import TIMESTAMP, Layout
from scanlake.operators import date_formats
from scanlake.operators.frames import skew_safe_join, union_all
from scanlake.operators.reports import parse_cell, cast_to_layout
from scanlake.reporting import write_and_log
from scanlake.scratch import materialize
from scanlake.sources.csv_files import CsvFiles, FileSet, strip_volume_suffix

_HEADER_ERROR_COLUMNS = ("unknown_columns", "repeated_columns", "absent_dates")
_OVERLONG = "OVERLONG"
_BAD_CELL_REASONS = {
    "int": "BAD_INTEGER",
    "bigint": "BAD_INTEGER",
    TIMESTAMP: "BAD_DATE",
}


class ReportFiles:
    """CSV reports, each validated against its expected layout.

    A single layout applies to every file. With several layouts, each file uses the one that
    matches its top-level folder name, and unmatched files are ignored. A header is valid if its
    names are distinct columns of the layout, in any order, and include all required columns.
    """

    def __init__(self, files: CsvFiles, layouts: Layout | Sequence[Layout]):
        self._files = files
        if isinstance(layouts, Layout):
            self._layouts = [layouts]
            self._layout_name = lit(layouts.name)
        else:
            self._layouts = layouts
            self._layout_name = get_top_level_folder("filepath")
        self._headers = materialize(self._checked_headers(), "headers")

    def listing(self) -> DataFrame:
        """Return the ``filepath`` and ``layout`` of every file."""
        return self._headers.select("filepath", "layout")

    def refused(self) -> DataFrame:
        """Return the files without a valid header, along with their header errors."""
        return self._headers.filter(~col("valid")).select(
            "filepath", *_HEADER_ERROR_COLUMNS
        )

    def report_refusals(self, path: str | None = None) -> DataFrame:
        """Write, log and return the rejected files, with any decompression error in ``damage``."""
        rejected_df = self._headers.filter("NOT valid").select(
            "filepath", "damage", *_HEADER_ERROR_COLUMNS
        )
        return write_and_log(rejected_df, "Refused file", path)

    def date_formats(self, layout: Layout) -> DataFrame:
        """Return the best-matching ``pattern`` and ``ambiguous`` flag per file and date column."""
        patterns = string_array_literal(
            variants[0] for variants in date_formats.get_candidate_formats(layout)
        )
        formats_df = date_formats.infer_formats(self.cells(layout), layout)
        return formats_df.withColumn("pattern", get(patterns, "dateformat"))

    def checks(self) -> DataFrame:
        """Return each file's header errors, record counts and whether it can be loaded."""
        count_conditions = {
            "data_rows": ~col("overlong"),
            "short_records": col("width") < size("header"),
            "overlong_records": col("overlong"),
        }
        counts_df = (
            self._files.below(self._headers)
            .groupBy("filepath")
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            )
        )
        is_accepted = col("valid") & (col("data_rows") > 0)
        return (
            self._headers.join(counts_df, "filepath", "left")
            .fillna(0, list(count_conditions))
            .select(
                "filepath",
                *_HEADER_ERROR_COLUMNS,
                *count_conditions,
                is_accepted.alias("accepted"),
            )
        )

    def with_rows(self) -> DataFrame:
        """Return the ``filename`` and ``layout`` of files with a valid header and a data row.

        A file is fully scanned only if its leading records are inconclusive.
        """
        is_data_row = (col("recno") > col("header_recno")) & (
            col("width") <= size("header")
        )
        files_df = materialize(
            self._files.leading.drop("splits", "records")
            .join(self._valid(), "filepath")
            .groupBy(*self._valid().columns)
            .agg(
                bool_or(is_data_row).alias("found"),
                (F.max("records") > F.max("recno")).alias("more"),
            ),
            "files_with_rows",
        )
        nonempty_df = files_df.filter("found")
        inconclusive_df = files_df.filter("more AND NOT found")
        if not inconclusive_df.isEmpty():
            scanned_df = (
                self._files.data_rows(inconclusive_df)
                .select("filepath", "layout")
                .distinct()
            )
            nonempty_df = union_all([nonempty_df, scanned_df])
        return nonempty_df.select(col("filepath").alias("filename"), "layout")

    def cells(self, layout: Layout) -> DataFrame:
        """Return a layout's data rows as loader input: string columns with a ``rowno`` sort key.

        Here and in :meth:`rows`, a ``rowno`` column declared by the layout takes precedence.
        """
        column_names = list(layout.columns)
        rows_df = add_cell_columns(
            self._files,
            data_rows(self._files, self._valid(layout), column_names),
            column_names,
        )
        rowno_columns = (
            [] if "rowno" in column_names else [col("lineno").alias("rowno")]
        )
        return rows_df.select(
            col("filepath").alias("filename"), *rowno_columns, *column_names
        )

    def rows(self, layout: Layout) -> DataFrame:
        """Return a layout's data rows cast to their declared types, numbered from 1 per file."""
        column_names = list(layout.columns)
        rows_df = data_rows(
            self._files, self._valid(layout), column_names, numbered=True
        )
        output_columns = dict.fromkeys(["filepath", "rowno", *column_names])
        return cast_to_layout(
            add_cell_columns(self._files, rows_df, column_names).select(
                *output_columns
            ),
            layout,
        )

    def overlong_records(self) -> DataFrame:
        """Return quarantine rows for records with more fields than their file's valid header."""
        first_extra_field = get(self._files.fields, size("header"))
        overlong_df = self._files.below(self._valid()).filter("overlong")
        return _build_quarantine_rows(
            overlong_df, lit(""), lit(_OVERLONG), first_extra_field
        )

    def bad_cells(self) -> DataFrame:
        """Return quarantine rows for non-missing dates and numbers that fail to parse."""
        return self.problems().filter(col("reason") != _OVERLONG)

    def problems(self) -> DataFrame:
        """Return quarantine rows for every record and cell that a typed read would lose.

        Both are found in a single pass: an overlong record is reported with its first extra field,
        and all other records have their date and numeric cells validated.
        """

        def build_column_specs(layout: Layout) -> Column:
            column_types = layout.parsed_columns
            indexes = transform(string_array_literal(column_types), _index_in_header)
            return arrays_zip(
                string_array_literal(column_types).alias("columnname"),
                string_array_literal(column_types.values()).alias("kind"),
                indexes.alias("index"),
            )

        def parse_value(data_type: str, layout: Layout) -> Column:
            if data_type == TIMESTAMP and layout.infers_dates:
                return date_formats.read_in_format(
                    col("cell"), col("dateformat"), layout
                )
            return parse_cell(col("cell"), data_type, layout)

        def get_error_reason(data_type: str) -> Column:
            parsed_value = self._by_layout(partial(parse_value, data_type))
            is_unparseable = (col("kind") == data_type) & parsed_value.isNull()
            return when(is_unparseable, _BAD_CELL_REASONS.get(data_type, "BAD_VALUE"))

        data_types = {
            data_type
            for layout in self._layouts
            for data_type in layout.parsed_columns.values()
        }
        extra_field_sql = (
            "array(struct('' AS columnname, '' AS kind, size(header) AS index))"
        )
        exploded_specs = inline(expr(f"if(overlong, {extra_field_sql}, parsed)"))
        is_overlong = col("overlong")
        field = get("fields", "index")
        cells_df = (
            self._files.below(
                self._valid().withColumn("parsed", self._by_layout(build_column_specs))
            )
            .withColumn("fields", self._files.fields)
            .select("filepath", "lineno", "text", "overlong", "fields", exploded_specs)
            .withColumn(
                "cell", when(is_overlong, field).otherwise(missing_to_null(field))
            )
            .filter(isnotnull("cell"))
        )
        if date_inference_layouts := [
            layout for layout in self._layouts if layout.infers_dates
        ]:
            formats_df = union_all(
                date_formats.select_best_format(
                    cells_df.filter(self._layout_name == layout.name),
                    layout,
                    "filepath",
                )
                for layout in date_inference_layouts
            )
            cells_df = skew_safe_join(
                cells_df, formats_df, ["filepath", "columnname"], ["lineno"], "left"
            )
        error_reason = coalesce(
            when(is_overlong, _OVERLONG), *map(get_error_reason, sorted(data_types))
        )
        invalid_df = cells_df.withColumn("reason", error_reason).filter(
            isnotnull("reason")
        )
        return _build_quarantine_rows(
            invalid_df, col("columnname"), col("reason"), col("cell")
        )

    def _valid(self, layout: Layout | None = None) -> DataFrame:
        valid_df = self._headers.filter("valid").drop("damage", *_HEADER_ERROR_COLUMNS)
        return (
            valid_df
            if layout is None
            else valid_df.filter(col("layout") == layout.name)
        )

    def _by_layout(self, build_expr: Callable[[Layout], Column]) -> Column:
        return coalesce(
            *(
                when(self._layout_name == layout.name, build_expr(layout))
                for layout in self._layouts
            )
        )

    def _checked_headers(self) -> DataFrame:
        headers_df = self._files.headers(
            self._by_layout(lambda layout: lit(layout.banner_records)),
            max(layout.banner_records for layout in self._layouts),
        )
        header_names = null_to_empty_array("header")
        declared_names = self._by_layout(
            lambda layout: string_array_literal(layout.columns)
        )
        required_names = self._by_layout(
            lambda layout: string_array_literal(layout.required_columns)
        )
        duplicate_names = F.filter(
            header_names, lambda name, index: _index_in_header(name) < index
        )
        header_errors = {
            "unknown_columns": array_except(header_names, declared_names),
            "repeated_columns": array_distinct(duplicate_names),
            "absent_dates": array_except(required_names, header_names),
        }
        is_readable = isnotnull("header") & isnull("damage")
        return (
            self._files.paths.withColumn("layout", self._layout_name)
            .filter(col("layout").isin([layout.name for layout in self._layouts]))
            .join(headers_df, "filepath", "left")
            .withColumns(
                {name: sort_array(errors) for name, errors in header_errors.items()}
            )
            .withColumn("valid", is_readable & (size(concat(*header_errors)) == 0))
        )


def get_top_level_folder(path_column: str) -> Column:
    return substring_index(path_column, "/", 1)


def read_report_folder(
    spark: SparkSession, path: str, layouts: Layout | Sequence[Layout]
) -> ReportFiles:
    """Read the reports at ``path``, using either a single layout or one subfolder per layout."""
    subfolders = (
        None if isinstance(layouts, Layout) else [layout.name for layout in layouts]
    )
    return ReportFiles(FileSet.at(spark, path, subfolders).read(), layouts)


def read_listed_reports(
    manifest_df: DataFrame, layout: Layout, volumes: bool = False
) -> ReportFiles:
    """Read the reports a manifest lists by ``directory`` and ``filename``, skipping missing ones."""
    spark, paths = manifest_df.sparkSession, []
    manifest_entries = set(manifest_df.select("directory", "filename").collect())
    for directory in {directory for directory, _ in manifest_entries}:
        for name in HadoopPath(spark, directory).names():
            if (
                directory,
                strip_volume_suffix(name) if volumes else name,
            ) in manifest_entries:
                paths.append(f"{directory}/{name}")
    file_set = FileSet(
        spark, paths, lambda path: substring_index(path, "/", -1), volumes
    )
    return ReportFiles(file_set.read(), layout)


def data_rows(
    files: CsvFiles,
    headers_df: DataFrame,
    column_names: Sequence[str],
    numbered: bool = False,
) -> DataFrame:
    """Return the non-overlong data records, with the header ``indexes`` of ``column_names``.

    Indexes are resolved once per file, so files with different headers are read in one pass.
    """
    headers_df = headers_df.withColumn(
        "indexes", transform(string_array_literal(column_names), _index_in_header)
    )
    position_columns = (
        ["filepath", "lineno", "rowno"] if numbered else ["filepath", "lineno"]
    )
    return files.data_rows(headers_df, numbered).select(
        *position_columns, "text", "indexes"
    )


def add_cell_columns(
    files: CsvFiles, rows_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Split :func:`data_rows` output into one column per name; missing or absent cells are null."""
    ordered_cells = transform(
        "indexes", lambda index: missing_to_null(get("_cells", index))
    )
    cell_columns = {
        name: expr(f"get(_cells, {position})")
        for position, name in enumerate(column_names)
    }
    return (
        rows_df.withColumn("_cells", files.fields)
        .withColumn("_cells", ordered_cells)
        .drop("text", "indexes")
        .withColumns(cell_columns)
        .drop("_cells")
    )


def _index_in_header(name: Column) -> Column:
    """Return the 0-based index of the first occurrence of ``name`` in the header, or -1."""
    return (array_position("header", name) - 1).cast("int")


def _build_quarantine_rows(
    records_df: DataFrame, name: Column, reason: Column, value: Column
) -> DataFrame:
    quarantine_df = records_df.select("filepath", "lineno", name, reason, value, "text")
    return quarantine_df.toDF(*schemas.QUARANTINE)
