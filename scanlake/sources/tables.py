"""Parquet tables with atomic commits.

Plain Parquet can only be updated by overwriting, which deletes the old rows before the new ones
are durable. Here Spark writes each change to a new folder, then a small numbered version file
lists exactly the folders that make up the table. An interrupted job therefore leaves the previous
version intact, and a job can read the table it overwrites. Concurrent writers are not supported.

Data is never deleted; ``unused_folders`` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scanlake.folders import HadoopPath, literal_path
from scanlake.layouts import ColumnTypes, to_ddl
from scanlake.operators.frames import conform_to_schema, create_empty_df


class TableVersion(NamedTuple):
    """A table version. Managed ``folders`` use relative paths; an attached one uses its full path."""

    number: int
    folders: list[str]


def is_own(folder: str) -> bool:
    return folder.startswith("write=")


def parse_partition_values(folder: str) -> dict[str, str]:
    """Return the non-null partition values encoded in a managed folder's path."""
    partition_pairs = (
        (segment.split("=") for segment in folder.split("/")) if is_own(folder) else ()
    )
    return {
        name: value
        for name, value in partition_pairs
        if value != "__HIVE_DEFAULT_PARTITION__"
    }


class FolderTable:
    """Base class for versioned Parquet tables. A table is empty until its first write."""

    def __init__(self, spark: SparkSession, path: str, columns: ColumnTypes):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._root = HadoopPath(spark, path)
        self._versions = self._root / "_versions"

    def version(self) -> TableVersion:
        if latest := self._versions.last_matching("*.json"):
            return TableVersion(
                int(PurePosixPath(str(latest)).stem), json.loads(latest.read_text())
            )
        return TableVersion(0, [])

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        return self._scan(self.version().folders, self.columns)

    def attach(self, parquet_path: str) -> None:
        """Initialize the table from existing Parquet data without copying or modifying it."""
        self._commit(TableVersion(0, []), [str(HadoopPath(self.spark, parquet_path))])

    def unused_folders(self) -> list[str]:
        """List the folders that contain only superseded rows, dropped loads or uncommitted writes."""
        referenced = set(map(PurePosixPath, self.version().folders))
        ancestors = {parent for folder in referenced for parent in folder.parents}

        def find_unused(parent: PurePosixPath) -> Iterator[str]:
            for folder in (
                parent / name for name in (self._root / str(parent)).names()
            ):
                if folder in ancestors:
                    yield from find_unused(folder)
                elif "=" in folder.name and folder not in referenced:
                    yield f"{self._root}/{folder}"

        return list(find_unused(PurePosixPath()))

    def _commit(self, base_version: TableVersion, folders: Sequence[str]) -> None:
        self._versions.publish(
            f"{base_version.number + 1:012d}.json", json.dumps(folders)
        )

    def _new_folder(self) -> str:
        return f"write=w{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, *partition_by: str, **options: str) -> list[str]:
        folder = self._new_folder()
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self._root}/{folder}"
        )
        return self._partitions_in(folder, *partition_by)

    def _partitions_in(self, folder: str, *partition_by: str) -> list[str]:
        return self._root.matching(
            "/".join([folder, *(f"{name}=*" for name in partition_by)])
        )

    def _scan(
        self, folders: Sequence[str], columns: ColumnTypes, **options: str
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, columns)
        root = str(self._root)
        paths = (f"{root}/{folder}" if is_own(folder) else folder for folder in folders)
        reader = self.spark.read.schema(to_ddl(columns)).options(**options)
        return reader.parquet(*map(literal_path, paths))


class Table(FolderTable):
    """A table that supports full overwrites and appends."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        self._commit(self.version(), self._write(conform_to_schema(rows, self.columns)))
        return self.read()

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return the updated table."""
        version = self.version()
        self._commit(
            version,
            version.folders + self._write(conform_to_schema(rows, self.columns)),
        )
        return self.read()
