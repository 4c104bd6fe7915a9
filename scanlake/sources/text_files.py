"""Write text files with custom file names, which Spark's built-in writers do not support."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_replace, replace, url_encode, when

from scanlake.folders import HadoopPath
from scanlake.functions.text import ColumnOrName, as_column

# Standard CSV with a header: quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV part files that round-trip quotes, line breaks and surrounding whitespace."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def escape_path(path: ColumnOrName) -> Column:
    """Percent-encode a column of relative paths. ``url_decode`` reverses the encoding.

    The result is safe from path traversal, is not hidden from Spark and is valid on any file system.
    """
    path = as_column(path)
    escaped = replace(url_encode(path), lit("*"), lit("%2A"))
    escaped = regexp_replace(escaped, r"(?<!^|%2F)%2F(?!\z)", "/")
    escaped = regexp_replace(escaped, r"(^|/)\.", "$1%2E")
    escaped = regexp_replace(escaped, "(^|/)_", "$1%5F")
    is_safe = path.rlike(r"\A[A-Za-z0-9][\w.-]*+(?:/[A-Za-z0-9][\w.-]*+)*+\z")
    return when(is_safe, path).otherwise(escaped)


def write_files(
    lines_df: DataFrame,
    folder: str,
    file_key: Sequence[str],
    path: Column,
    file_system: SubTreeFileSystem | None = None,
    presorted_df: DataFrame | None = None,
) -> None:
    """Write one file per ``file_key``, with each row's ``line`` in ``position`` order.

    ``path`` derives the file path from the key. ``folder`` must not exist yet; a ``_SUCCESS`` marker
    is written to it at the end. Each file is streamed by a single task, so callers must limit its
    size. A file gets its final name only once complete, so retried and speculative tasks are safe.

    ``presorted_df`` holds the lines of additional files, each already contiguous and sorted within
    a single partition. These are written without a shuffle.

    By default, Spark's writer is used with the session's credentials and the files are then renamed
    one by one. Tasks write the named files directly on a mounted disk, or when given a PyArrow
    ``file_system`` rooted at ``folder``; pass one when writing a very large number of files.
    """
    target = HadoopPath(lines_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    if file_system is not None:
        _check_same_folder(target, file_system)
    elif target.uri.startswith("file:"):
        local_fs, root = FileSystem.from_uri(target.uri)
        file_system = SubTreeFileSystem(root, local_fs)
    columns = path.alias("path"), "position", "line"
    sorted_df = lines_df.repartition(*file_key).sortWithinPartitions(
        *file_key, "position"
    )
    output_df = sorted_df.select(*columns)
    if presorted_df is not None:
        output_df = output_df.union(presorted_df.select(*columns))
    if file_system is None:
        _write_via_staging(output_df.sortWithinPartitions("path", "position"), target)
    else:
        _write_directly(output_df, file_system)
    target.publish("_SUCCESS", "")


def _check_same_folder(target: HadoopPath, file_system: SubTreeFileSystem) -> None:
    with target.draft_folder() as temp_dir:
        temp_dir.publish("probe", "")
        if not file_system.get_file_info(
            f"{str(temp_dir).rpartition('/')[2]}/probe"
        ).is_file:
            raise ValueError(f"The file system is not rooted at {target}")


def _write_via_staging(sorted_df: DataFrame, target: HadoopPath) -> None:
    with target.draft_folder() as staging_dir:
        sorted_df.select("path", "line").write.partitionBy("path").text(
            str(staging_dir), "none"
        )
        for name in staging_dir.names():
            if name.startswith("path="):
                part_file = (staging_dir / name).last_matching("part-*")
                part_file.move_to(target / f"./{unquote(name.removeprefix('path='))}")


def _write_directly(sorted_df: DataFrame, file_system: SubTreeFileSystem) -> None:
    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            path_runs = pc.run_end_encode(batch["path"])
            lines_by_path = pa.ListArray.from_arrays(
                [0, *path_runs.run_ends.to_pylist()], batch["line"]
            )
            chunks = pc.binary_join(lines_by_path, pa.scalar("", batch["line"].type))
            yield from zip(
                path_runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_fs = file_system.base_fs
        root = file_system.base_path
        for path, chunks in groupby(iter_file_chunks(batches), key=itemgetter(0)):
            parent = f"{root}{path}".rpartition("/")[0]
            temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
            base_fs.create_dir(parent)
            with base_fs.open_output_stream(temp_path, compression=None) as stream:
                for _, chunk in chunks:
                    stream.write(chunk)
            base_fs.move(temp_path, f"{root}{path}")
            yield pa.record_batch({"path": [path]})

    terminated_df = sorted_df.select("path", concat("line", lit("\n")).alias("line"))
    terminated_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
