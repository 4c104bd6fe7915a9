"""Read CSV files into a DataFrame of records, in parallel regardless of file size.

Spark's CSV reader assigns a whole file to one task when fields may contain line breaks, and
applies a single header to all files. This module reads files as splittable text instead.

Optionally, a very large file may be delivered in volumes: ``report.csv.vol1``,
``report.csv.vol2`` and so on are then read as continuations of ``report.csv``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    lead,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    substr,
    transform,
    url_decode,
    when,
    zeroifnull,
)

from scanlake.folders import HadoopPath
from scanlake.functions.csv_fields import split_fields
from scanlake.operators.frames import create_local_df
from scanlake.scratch import checkpoint, materialize
from scanlake.sources.csv_boundaries import LEADING_RECORDS, assemble_records
from scanlake.sources.text_files import escape_path, write_files
from scanlake.sources.text_lines import (
    LF,
    detect_line_ending,
    get_source_path,
    read_lines,
)

LINES_PER_BLOCK = 1 << 15
LINES_PER_VOLUME = 1 << 17
RECORDS_PER_BLOCK = 1 << 10

_RESTORED_MARKER = "_RESTORED"
_VOLUME_SUFFIX = r"\.vol(-?[0-9]+)$"
# Non-data files that writers leave next to their output: markers, checksums and temporary files.
_METADATA_FILE_PATTERN = re.compile(
    rf"/(_SUCCESS|{_RESTORED_MARKER}|_spark_metadata|\.DS_Store|\.[^/]*\.crc"
    r"|_draft-\w+|_temporary|[^/]*\._COPYING_)(/|$)"
)


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files parsed into records. The files must not change while this is in use.

    ``records`` has one row per record: ``filepath``, ``recno`` (1-based), the ``split`` and
    ``lineno`` where it starts, ``last_lineno``, ``text``, and ``width`` (its field count).
    Records ``first_whole`` to ``last_whole`` are fully contained in that split. ``spanning`` holds
    only the multiline records, and ``leading`` the first few records of each file, with the file's
    ``splits`` and ``records`` counts. Both can be read without opening the source files.

    ``lines`` has one row per line, with each split processed in order by a single task. Each line
    flags whether it ``starts`` a record and whether that record ``spans`` multiple lines.
    ``paths`` lists every file, including those with no records; its ``damage`` column holds the
    error that prevented a compressed file from being read.
    """

    lines: DataFrame
    records: DataFrame
    leading: DataFrame
    spanning: DataFrame
    paths: DataFrame
    delimiter: str

    @cached_property
    def fields(self) -> Column:
        """The record's unquoted fields. Splitting is expensive, so apply it after any filters."""
        return split_fields("text", self.delimiter)

    def headers(
        self, banner_records: Column | int = 0, max_banner_records: int = 1
    ) -> DataFrame:
        """Return ``header_recno`` and ``header`` (lowercase, no spaces) for each file with one.

        ``banner_records`` is the number of records before the header. It may be an expression over
        ``filepath``, in which case ``max_banner_records`` must be its maximum value.
        """
        max_offset = (
            banner_records if isinstance(banner_records, int) else max_banner_records
        )
        candidates_df = self.leading
        file_columns = ["filepath", "splits", "records"]
        if max_offset >= LEADING_RECORDS:
            candidates_df = join_file_metadata(
                self.records, self.leading.filter("recno = 1").select(*file_columns)
            )
        normalized_names = transform(
            self.fields, lambda name: F.replace(lower(name), lit(" "))
        )
        return candidates_df.filter(col("recno") - 1 == banner_records).select(
            *file_columns,
            col("recno").alias("header_recno"),
            normalized_names.alias("header"),
        )

    def below(self, headers_df: DataFrame) -> DataFrame:
        """Return the records after each file's header, joined with ``headers_df``.

        ``overlong`` flags records that have more fields than the header.
        """
        return (
            join_file_metadata(self.records, headers_df)
            .filter("recno > header_recno")
            .withColumn("overlong", expr("width > size(header)"))
        )

    def data_rows(self, headers_df: DataFrame, numbered: bool = False) -> DataFrame:
        """Return the non-overlong records after each header; ``numbered`` adds 1-based ``rowno``.

        The row number is the record's offset from the header minus the overlong records before it.
        Those are aggregated per block, which avoids sorting or counting the data rows themselves.
        """
        records_df = self.below(headers_df)
        if not numbered:
            return records_df.filter("NOT overlong")
        records_df = records_df.withColumn(
            "block", expr(f"recno div {RECORDS_PER_BLOCK}")
        )
        file_window = Window.partitionBy("filepath").orderBy("block")
        last_block = expr(f"records div {RECORDS_PER_BLOCK}")
        block_range = sequence(
            "block", coalesce(lead("block").over(file_window) - 1, last_block)
        )
        gaps_df = materialize(
            records_df.filter("overlong")
            .groupBy("filepath", "records", "block")
            .agg(collect_list("recno").alias("gaps"))
            .withColumns(
                {"skipped": F.sum(size("gaps")).over(file_window), "reach": block_range}
            )
            .select(
                "filepath",
                "skipped",
                "gaps",
                posexplode("reach").alias("later", "block"),
            )
            .withColumn("gaps", expr("if(later = 0, gaps, array())")),
            "overlong_places",
        )
        skipped_count = zeroifnull(
            expr("skipped - size(filter(gaps, gap -> gap > recno))")
        )
        return (
            records_df.filter("NOT overlong")
            .join(gaps_df, ["filepath", "block"], "left")
            .withColumn("rowno", expr("recno - header_recno") - skipped_count)
        )


def join_file_metadata(records_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Join records to per-file metadata on (filepath, split) to avoid skew from large files."""
    split_number = explode(sequence(lit(1), "splits"))
    return records_df.join(
        metadata_df.withColumn("split", split_number), ["filepath", "split"]
    )


@dataclass(frozen=True)
class FileSet:
    """A set of files and recursively listed folders. ``name`` maps a full path to a ``filepath``.

    Zipped and compressed files are detected by extension. Unless ``line_end`` is set, the first
    bytes of each file are read to detect its line ending: LF, CRLF or a bare CR.
    """

    spark: SparkSession
    paths: Sequence[str]
    name: Callable[[Column], Column]
    volumes: bool = False
    line_end: str | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        subfolders: Sequence[str] | None = None,
        volumes: bool = False,
    ) -> FileSet:
        """Create a set from a file, a folder or its existing ``subfolders``, using relative names."""
        location = HadoopPath(spark, path)
        base_path = (
            str(location).rpartition("/")[0] if location.is_file() else str(location)
        )
        paths = [str(location)]
        if subfolders is not None and location.exists():
            paths = [
                str(location / name)
                for name in subfolders
                if (location / name).exists()
            ]
        is_restored = not location.is_file() and (location / _RESTORED_MARKER).exists()

        def to_relative_path(full_path: Column) -> Column:
            relative_path = substr(full_path, lit(len(base_path.rstrip("/")) + 2))
            return url_decode(relative_path) if is_restored else relative_path

        return cls(
            spark,
            paths,
            to_relative_path,
            volumes or is_restored,
            LF if is_restored else None,
        )

    def listing(self) -> DataFrame:
        """Return the full ``path`` and the ``filepath`` of every file, without reading it."""
        files_df = create_local_df(self.spark, {"path": "string"}, zip(self._files))
        return files_df.withColumn("filepath", self._filepath(col("path")))

    def only(self, listing_df: DataFrame) -> FileSet:
        """Restrict the set to the given rows of its :meth:`listing`.

        The paths are collected to the driver because Spark's readers take a list.
        """
        return replace(
            self, paths=sorted(row.path for row in listing_df.select("path").collect())
        )

    def read(self, delimiter: str = ",") -> CsvFiles:
        """Parse the files into records, without copying or shuffling their lines."""
        file_paths = set(self._files)

        def get_line_ending(path: str) -> str:
            if self.line_end:
                return self.line_end
            first_volume = (
                strip_volume_suffix(path)
                if self.volumes and strip_volume_suffix(path) in file_paths
                else path
            )
            with HadoopPath(self.spark, first_volume).reader() as read_bytes:
                return detect_line_ending(read_bytes, delimiter)

        lines = read_lines(self.spark, self._files, delimiter, get_line_ending)
        path = get_source_path(col("source"))
        volume = zeroifnull(regexp_extract(path, _VOLUME_SUFFIX, 1).try_cast("bigint"))
        filepath = self._filepath(path)
        corrupt_files_df = lines.damaged.groupBy(filepath.alias("filepath")).agg(
            F.min("damage").alias("damage")
        )
        paths_df = (
            self.listing()
            .select("filepath")
            .distinct()
            .join(corrupt_files_df, "filepath", "left")
        )
        return CsvFiles(
            *assemble_records(lines.rows, delimiter, filepath, volume),
            paths_df,
            delimiter,
        )

    @cached_property
    def _files(self) -> list[str]:
        file_paths = set()
        for root in (HadoopPath(self.spark, path) for path in self.paths):
            prefix_length = len(
                str(root).rpartition("/")[0] if root.is_file() else str(root)
            )
            file_paths.update(
                path
                for path in root.files()
                if not _METADATA_FILE_PATTERN.search(path, prefix_length)
            )
        return sorted(file_paths)

    def _filepath(self, path: Column) -> Column:
        return self.name(
            regexp_replace(path, _VOLUME_SUFFIX, "") if self.volumes else path
        )


def read_from_lines(lines_df: DataFrame, delimiter: str = ",") -> CsvFiles:
    """Read files stored as an unordered table of (``filepath``, ``lineno``, ``line``)."""
    blocks_df = checkpoint(
        lines_df.select(
            "filepath", floor(col("lineno") / LINES_PER_BLOCK), "lineno", "line"
        )
        .toDF("source", "start", "lineno", "line")
        .repartition("source", "start")
        .sortWithinPartitions("source", "lineno")
    ).withColumn("line_end", lit(LF))
    paths_df = (
        lines_df.select("filepath")
        .distinct()
        .withColumn("damage", lit(None).cast("string"))
    )
    return CsvFiles(
        *assemble_records(blocks_df, delimiter, col("source"), lit(0)),
        paths_df,
        delimiter,
    )


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_volume: int = LINES_PER_VOLUME
) -> None:
    """Reconstruct the original files from a table of lines and write them to ``folder``.

    Long files are split into volumes, and names are percent-encoded where needed. A marker file
    tells :class:`FileSet` to reverse both on read.
    """
    volume = floor(col("lineno") / lines_per_volume)
    suffix = when(col("volume") == 0, "").otherwise(concat(lit(".vol"), "volume"))
    # Any extension other than .csv could be mistaken for a compression format or a volume suffix.
    escaped_name = regexp_replace(escape_path("filepath"), r"\.(?!csv\z)", "%2E")
    write_files(
        lines_df.withColumns({"volume": volume, "position": col("lineno")}),
        folder,
        file_key=["filepath", "volume"],
        path=concat(escaped_name, suffix),
    )
    HadoopPath(lines_df.sparkSession, folder).publish(_RESTORED_MARKER, "")


def strip_volume_suffix(name: str) -> str:
    """Remove the ``.vol<N>`` suffix from a file name, if present."""
    return re.sub(_VOLUME_SUFFIX, "", name)
