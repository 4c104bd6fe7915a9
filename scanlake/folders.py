"""Directory listing and small control file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._path_class(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy(self)
        child._path = self._path_class(self._path, name)
        return child

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._paths_of(self._fs.listStatus(self._path))
        return sorted(path.rpartition("/")[2] for path in paths)

    def files(self) -> Iterator[str]:
        """Recursively yield the full path of each file at or under this path, even if hidden."""
        statuses = self._fs.listStatus(self._path)
        for status, path in zip(statuses, self._paths_of(statuses)):
            if status.isDirectory():
                subdir = copy(self)
                subdir._path = status.getPath()
                yield from subdir.files()
            else:
                yield path

    def _paths_of(self, statuses: JavaArray) -> list[str]:
        """Return the paths of a ``FileStatus`` array, fetched from the JVM as a single string."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return joined.split("\0") if joined else []

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        matches = self._fs.globStatus(
            self._path_class(f"{literal_path(str(self))}/{pattern}")
        )
        paths = [] if matches is None else self._paths_of(matches)
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def last_matching(self, pattern: str) -> HadoopPath | None:
        """Return the last directory entry, in sort order, that matches a glob pattern, if any."""
        matches = self._fs.globStatus(
            self._path_class(f"{literal_path(str(self))}/{pattern}")
        )
        return self / matches[-1].getPath().getName() if matches else None

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def reader(self) -> Iterator[Callable[[int], bytes]]:
        """Yield a ``read(size)`` function that streams this file, decompressing as Spark would."""
        path = str(self)
        fs = self._fs.getRawFileSystem() if path.startswith("file:") else self._fs
        stream = fs.open(self._path)
        try:
            if not path.endswith(".csv"):
                factory = (
                    self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
                )
                if codec := factory(self._fs.getConf()).getCodec(self._path):
                    stream = codec.createInputStream(stream)
            yield lambda size: bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            raise FileExistsError(f"{target} was written by another job")

    def move_to(self, target: HadoopPath) -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    @contextmanager
    def draft_folder(self) -> Iterator[HadoopPath]:
        """Yield a unique staging subdirectory path that is deleted when the context exits."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._fs.delete(staging_dir._path, True)

    def new_temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir
