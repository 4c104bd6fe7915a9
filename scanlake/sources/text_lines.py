"""Read input files as lines, regardless of file name, compression or line endings.

Uncompressed files are read in place by Spark's text reader, with deterministic splits. A compressed
file is not splittable, so a single task validates and decompresses it once into a scratch table.
"""

from __future__ import annotations

import codecs
import gzip
import io
import lzma
import re
import sys
import uuid
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    unhex,
    url_decode,
    when,
)

from scanlake.folders import HadoopPath, literal_path
from scanlake.layouts import to_ddl
from scanlake.operators.frames import create_empty_df, union_all
from scanlake.scratch import materialize
from scanlake.session import rebind_to_session, clone_session

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LF, CR = "\n", "\r"

MAX_HELD_BYTES = 256 << 20
"""Largest gzip file a task loads into memory. Spark streams larger ones, and corruption fails the run."""

_HEAD_BYTES = 4096
_MAX_HEAD_BYTES = 1 << 20
_STEP_BYTES = 1 << 22
_MAX_CONCURRENT_REQUESTS = 32
_LINE_COLUMNS = {
    "source": "string",
    "start": "bigint",
    "line": "string",
    "line_end": "string",
}
_DECOMPRESSED_COLUMNS = {
    "source": "string",
    "line": "binary",
    "line_end": "string",
    "damage": "string",
}
_HIDDEN_FILE_ALIAS_PREFIX = "viewfs://hidden-"
# On a local disk, Hadoop cannot build the checksum file path for a file name containing a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Exceptions the standard library raises for a truncated, corrupt or encrypted archive.
_CORRUPT_FILE_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.error,
)


class LineReadResult(NamedTuple):
    """``rows`` holds each ``line`` and its ``line_end``, with its ``source`` and split ``start`` offset.

    ``damaged`` holds the ``source`` and error message (``damage``) of each unreadable compressed file.
    """

    rows: DataFrame
    damaged: DataFrame


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    delimiter: str,
    line_end: Callable[[str], str],
) -> LineReadResult:
    """Read the lines of the given files, with the same partitioning and order on every evaluation.

    ``line_end`` returns the line ending of a file that Spark reads directly; see
    :func:`detect_line_ending`.
    """
    read_session = clone_session(
        spark,
        {
            # If unset, the split size would depend on the number of live executors.
            "spark.sql.files.minPartitionNum": str(
                spark.sparkContext.defaultParallelism
            ),
            # Parsing is slow enough that small splits are worth the overhead.
            "spark.sql.files.openCostInBytes": "256k",
        },
    )
    read_session.conf.set("spark.sql.files.maxRecordsPerFile", "0")

    def get_line_ending(path: str) -> str | None:
        return None if _needs_decompression(spark, path) else line_end(path)

    paths_by_ending = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for path, ending in zip(paths, pool.map(get_line_ending, paths)):
            paths_by_ending[ending].append(path)
    scans = [create_empty_df(read_session, _LINE_COLUMNS)]
    decompressed_df = create_empty_df(read_session, _DECOMPRESSED_COLUMNS)
    if compressed_paths := paths_by_ending.pop(None, None):
        binary_df = _load(read_session, "binaryFile", compressed_paths).select(
            "_metadata.file_path", "content"
        )
        decompress = partial(_decompress_batches, delimiter=delimiter)
        decompressed_df = materialize(
            binary_df.mapInArrow(decompress, to_ddl(_DECOMPRESSED_COLUMNS)), "unpacked"
        )
        columns = (
            "source",
            "_metadata.file_block_start",
            col("line").cast("string"),
            "line_end",
        )
        scans.append(decompressed_df.filter("damage IS NULL").select(*columns))
    for end, text_paths in paths_by_ending.items():
        columns = "_metadata.file_path", "_metadata.file_block_start", "value", lit(end)
        scans.append(
            _load(read_session, "text", text_paths, lineSep=end).select(*columns)
        )
    lines_df = union_all(scan.toDF(*_LINE_COLUMNS) for scan in scans)
    corrupt_files_df = decompressed_df.select("source", "damage").dropna()
    return LineReadResult(
        rebind_to_session(spark, lines_df), rebind_to_session(spark, corrupt_files_df)
    )


def get_source_path(source: Column) -> Column:
    """Decode a ``source`` URI or alias back to the originally listed file path."""
    aliased_path = unhex(regexp_extract(source, r"/([0-9a-f]+)[^/]*\z", 1)).cast(
        "string"
    )
    decoded_path = url_decode(replace(source, lit("+"), lit("%2B")))
    return when(source.startswith(_HIDDEN_FILE_ALIAS_PREFIX), aliased_path).otherwise(
        decoded_path
    )


def detect_line_ending(read: Callable[[int], bytes], delimiter: str) -> str:
    """Return CR if the file's first record ends in a bare CR, otherwise LF (which also covers CRLF).

    Line breaks inside quotes are ignored, since they are often LF in either kind of file. If the
    first record does not end within 1 MiB, its opening quote is treated as unmatched.
    """
    escaped_delimiter = re.escape(delimiter)
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{escaped_delimiter}\r\n]*+'
    record_pattern = re.compile(
        rf"(?:{field_pattern}{escaped_delimiter})*+{field_pattern}(?=\n|\r++.|\r++\n)"
    )
    head = b""
    while len(head) < _MAX_HEAD_BYTES and (chunk := read(max(_HEAD_BYTES, len(head)))):
        head += chunk
        if record_match := record_pattern.match(head.decode("utf-8-sig", "replace")):
            return (
                LF
                if record_match.string[record_match.end() :].lstrip(CR).startswith(LF)
                else CR
            )
    return CR if re.match(rb"(?:.*\r\Z|[^\r\n]*+\r++[^\n])", head, re.DOTALL) else LF


def _needs_decompression(spark: SparkSession, path: str) -> bool:
    if path.endswith(".gz"):
        return HadoopPath(spark, path).size() <= MAX_HELD_BYTES
    return path.lower().endswith((".gz", ".zip"))


def _load(
    spark: SparkSession, file_format: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read files, including those whose names start with ``_`` or ``.``, or contain a colon.

    Spark would skip or fail on such files, so each is linked under a safe alias in a ViewFs mount
    table that is private to this scan.
    """
    viewfs_root = f"{_HIDDEN_FILE_ALIAS_PREFIX}{uuid.uuid4().hex}"
    load_paths = []
    for path in paths:
        filename = path.rpartition("/")[2]
        if ":" in filename:
            options |= _NO_CHECKSUM_OPTIONS
        if filename.startswith(("_", ".")) or ":" in filename:
            # Keep the file extension, since it determines the compression codec.
            alias = path.encode().hex() + re.search(r"(\.[a-z0-9]+)?\Z", path)[0]
            link_key = (
                f"fs.viewfs.mounttable.{viewfs_root.rpartition('/')[2]}.link./{alias}"
            )
            options[link_key] = HadoopPath(spark, path).uri
            load_paths.append(f"{viewfs_root}/{alias}")
        else:
            load_paths.append(literal_path(path))
    return spark.read.options(**options).load(load_paths, file_format)


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], delimiter: str
) -> Iterator[pa.RecordBatch]:
    """Validate each file in full, then yield its lines, or a single error row if it is corrupt."""

    def build_batch(
        source: str, lines: list, end: str | None, error_message: str | None
    ) -> pa.RecordBatch:
        values = source, end, error_message
        source_array, *other_arrays = (
            pa.repeat(pa.scalar(value, "string"), len(lines)) for value in values
        )
        return pa.record_batch(
            [source_array, pa.array(lines, pa.binary()), *other_arrays],
            list(_DECOMPRESSED_COLUMNS),
        )

    for batch in batches:
        for row in zip(*batch.columns):
            source, content = (scalar.as_py() for scalar in row)
            try:
                stream = _open_compressed_file(source, content)
                end = detect_line_ending(stream.read, delimiter)
                while stream.read(_STEP_BYTES):
                    pass
            except _CORRUPT_FILE_ERRORS as error:
                yield build_batch(
                    source, [None], None, str(error) or type(error).__name__
                )
            else:
                for lines in _split_stream(
                    _open_compressed_file(source, content), end.encode()
                ):
                    yield build_batch(source, lines, end, None)


def _open_compressed_file(source: str, content: bytes) -> BinaryIO:
    if not content.startswith(b"PK") and not source.lower().endswith(".zip"):
        return gzip.open(io.BytesIO(content))
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise ValueError(f"The archive holds {len(members)} files instead of one")
    return archive.open(members[0])


def _split_stream(stream: BinaryIO, end: bytes) -> Iterator[list[bytes]]:
    remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while chunk := stream.read(_STEP_BYTES):
        *lines, remainder = (remainder + chunk).split(end)
        yield lines
    if remainder:
        yield remainder.removesuffix(end).split(end)
