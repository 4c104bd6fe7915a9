"""Master tables, stored so that a load does not have to rewrite or shuffle existing rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanlake.folders import literal_path
from scanlake.functions.text import blanks_to_null
from scanlake.operators.frames import (
    conform_to_schema,
    is_broadcastable,
    estimate_size_in_bytes,
)
from scanlake.operators.masters import JOIN_KEY_COLUMN, STATUS_NEW, to_join_key
from scanlake.sources.tables import Table, parse_partition_values

BUCKET_BYTES = 128 << 20
_MAX_FOLDERS = 32


class MasterTable(Table):
    """A table keyed by its first column, with rows of status New in separate partitions.

    Once the keys are too large to broadcast, the table is bucketed by key, and later writes
    preserve the bucketing.
    """

    @property
    def label(self) -> str | None:
        """The label of the last update."""
        folders = self.version().folders
        return parse_partition_values(folders[-1]).get("label") if folders else None

    def keys(self) -> DataFrame:
        """Return every row's ``JOIN_KEY_COLUMN``, broadcastable or bucketed to avoid a shuffle.

        A table too large to broadcast is first rebucketed if it has no buckets or needs more than
        four times its current bucket count.
        """
        version, df = self.version(), self.read()
        if is_broadcastable(keys_df := df.select(to_join_key(df.columns[0]))):
            return keys_df
        required_buckets = estimate_size_in_bytes(df) // BUCKET_BYTES + 1
        if required_buckets > 4 * _get_common_bucket_count(version.folders):
            num_buckets = max(
                required_buckets, self.spark.sparkContext.defaultParallelism
            )
            self._commit(
                version, self._store(blanks_to_null(df), num_buckets, self.label)
            )
        folders = self.version().folders
        return self._bucketed_keys(folders) if folders else keys_df

    def append(self, df: DataFrame) -> DataFrame:
        version = self.version()
        new_folders = self._store(
            df, _get_common_bucket_count(version.folders), self.label
        )
        self._commit(version, version.folders + new_folders)
        return self.read()

    def update_new_rows(
        self, transform: Callable[[DataFrame], DataFrame], label: str | None = None
    ) -> DataFrame:
        """Rewrite a subset of rows, including all rows of status New, by applying ``transform``.

        ``transform`` periodically receives all rows, which compacts the table into fewer folders.
        """
        version = self.version()
        retained_folders = [
            folder for folder in version.folders if folder.endswith("/is_new=false")
        ]
        if len(retained_folders) >= _MAX_FOLDERS:
            retained_folders = []
        folders_to_rewrite = [
            folder for folder in version.folders if folder not in retained_folders
        ]
        updated_df = transform(self._scan(folders_to_rewrite, self.columns))
        self._commit(
            version,
            retained_folders
            + self._store(updated_df, _get_common_bucket_count(version.folders), label),
        )
        return self.read()

    def _store(self, df: DataFrame, num_buckets: int, label: str | None) -> list[str]:
        df = conform_to_schema(df, self.columns).withColumn(
            "is_new", col("status").eqNullSafe(STATUS_NEW)
        )
        folder = f"{self._new_folder()}/buckets={num_buckets}" + (
            f"/label={label}" if label else ""
        )
        path = f"{self._root}/{folder}"
        if num_buckets:
            keyed_df = df.select("*", to_join_key(df.columns[0])).repartition(
                num_buckets, JOIN_KEY_COLUMN
            )
            writer = (
                keyed_df.write.partitionBy("is_new")
                .bucketBy(num_buckets, JOIN_KEY_COLUMN)
                .sortBy(JOIN_KEY_COLUMN)
            )
            with _temp_catalog_table(self.spark) as table_name:
                writer.saveAsTable(table_name, "parquet", path=path)
        else:
            df.write.partitionBy("is_new").parquet(path)
        return self._partitions_in(folder, "is_new")

    def _bucketed_keys(self, folders: Sequence[str]) -> DataFrame:
        folder_glob = f"{literal_path(str(self._root))}/{{{','.join(folders)}}}"
        with _temp_catalog_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({JOIN_KEY_COLUMN} string) USING parquet "
                f"CLUSTERED BY ({JOIN_KEY_COLUMN}) INTO {_get_common_bucket_count(folders)} BUCKETS LOCATION :folders",
                args={"folders": folder_glob},
            )
            return self.spark.table(table_name)


def _get_common_bucket_count(folders: Sequence[str]) -> int:
    """Return the bucket count shared by all folders, or 0 if there is none."""
    bucket_counts = {
        parse_partition_values(folder).get("buckets", 0) for folder in folders
    }
    return int(bucket_counts.pop()) if len(bucket_counts) == 1 else 0


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"scanlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
