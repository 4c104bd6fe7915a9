"""Tables optimized for point lookups by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scanlake.layouts import ColumnTypes
from scanlake.operators.frames import conform_to_schema, coalesce_if_small
from scanlake.scratch import materialize
from scanlake.sources.tables import FolderTable

ROW_GROUP_BYTES = 8 << 20


class KeyedTable(FolderTable):
    """A table with one row per key and last-write-wins semantics.

    Files are range-partitioned and sorted by key, in small row groups that each have a Parquet
    Bloom filter. A point lookup therefore reads one row group, and usually none for a missing key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        key: Sequence[str],
        row_group_bytes: int = ROW_GROUP_BYTES,
    ):
        super().__init__(spark, path, columns)
        self.key = list(key)
        self._options = {
            "parquet.block.size": str(row_group_bytes),
            f"parquet.bloom.filter.enabled#{key[0]}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have unique keys. The operation is idempotent."""
        version, existing_df = self.version(), self.read()
        updates_df = materialize(
            conform_to_schema(updates_df, self.columns), "upserted"
        )
        join_conditions = [
            existing_df[name].eqNullSafe(updates_df[name]) for name in self.key
        ]
        merged_df = existing_df.join(updates_df, join_conditions, "left_anti").union(
            updates_df
        )
        partitioned_df = coalesce_if_small(
            merged_df, otherwise=merged_df.repartitionByRange(*self.key)
        )
        self._commit(
            version,
            self._write(
                partitioned_df.sortWithinPartitions(*self.key), **self._options
            ),
        )
