"""Tables of findings, partitioned by load ID and by the ID of the run that wrote them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scanlake.layouts import RUNID
from scanlake.operators.frames import conform_to_schema, create_local_df
from scanlake.sources.tables import FolderTable, is_own, parse_partition_values

LoadOwners = Mapping[int, str]
"""Maps a load ID to its owning run ID, restricting that load to the rows written by that run."""


class LoadPartition(NamedTuple):
    """A partition identified by ``loadid`` and ``runid``, either of which may be null."""

    loadid: int | None
    runid: str | None = None

    @classmethod
    def of(cls, folder: str) -> LoadPartition:
        values = parse_partition_values(folder)
        return cls(
            int(values["loadid"]) if "loadid" in values else None, values.get(RUNID)
        )


class LoadTable(FolderTable):
    """A table updated per :class:`LoadPartition`, at a cost independent of the other partitions.

    The extra ``runid`` column distinguishes a load's own rows from others with the same load ID.
    Attached rows have no ``runid``, and a stored partition shadows the matching attached one.
    """

    def read(
        self,
        loadids: Collection[int | None] | None = None,
        owners: LoadOwners | None = None,
    ) -> DataFrame:
        """Read all rows, or only those of ``loadids``, pruning other loads before file listing."""
        return self.read_parts(self.parts_of(loadids, owners)).drop(RUNID)

    def read_parts(
        self,
        partitions: Collection[LoadPartition] | None = None,
        without: Collection[LoadPartition] = (),
    ) -> DataFrame:
        """Read ``partitions`` (all by default) except those in ``without``, keeping ``runid``."""
        folders = self.version().folders
        stored = [
            (folder, LoadPartition.of(folder)) for folder in folders if is_own(folder)
        ]
        excluded = set(without)
        requested = (
            {partition for _, partition in stored}
            if partitions is None
            else set(partitions)
        )
        selected_folders = [
            folder
            for folder, partition in stored
            if partition in requested and partition not in excluded
        ]
        stored_df = self._scan_parts(selected_folders, basePath=str(self._root))
        attached_df = self._attached(
            folders, partitions, excluded.union(partition for _, partition in stored)
        )
        return stored_df if attached_df is None else stored_df.union(attached_df)

    def count(self) -> int:
        return self.read().count()

    def stored_parts(self) -> set[LoadPartition]:
        """Return the partitions in the table's own folders, without scanning any data."""
        return {
            LoadPartition.of(folder)
            for folder in self.version().folders
            if is_own(folder)
        }

    def parts_of(
        self, loadids: Collection[int | None] | None, owners: LoadOwners | None = None
    ) -> set[LoadPartition] | None:
        """Return the partitions that may contain rows of ``loadids``. None means all."""
        if loadids is None:
            return None
        owners = owners or {}
        unowned_ids = set(loadids).difference(owners)
        stored = self.stored_parts() if unowned_ids else ()
        partitions = {LoadPartition(loadid, owners.get(loadid)) for loadid in loadids}
        return partitions.union(
            partition for partition in stored if partition.loadid in unowned_ids
        )

    def parts(
        self, candidates: Collection[LoadPartition] | None = None
    ) -> set[LoadPartition]:
        """Return the non-empty partitions, optionally restricted to ``candidates``."""
        stored = self.stored_parts()
        attached_df = self._attached(self.version().folders, candidates, stored)
        existing = (
            stored if attached_df is None else stored | get_partitions(attached_df)
        )
        return existing if candidates is None else existing.intersection(candidates)

    def loadids(
        self,
        candidates: Collection[int | None] | None = None,
        owners: LoadOwners | None = None,
    ) -> set[int | None]:
        """Return the load IDs present in the table, optionally restricted to ``candidates``."""
        return {
            partition.loadid
            for partition in self.parts(self.parts_of(candidates, owners))
        }

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored rows."""
        self._commit(self.version(), self._write_parts(df))
        return self.read()

    def replace_loads(
        self,
        loadids: Collection[int | None],
        df: DataFrame | None,
        owners: LoadOwners | None = None,
    ) -> None:
        """Atomically replace the rows of ``loadids`` with ``df``.

        Loads are overwritten rather than appended to, so the write is idempotent.
        """
        self.replace_parts(self.parts_of(loadids, owners), df)

    def delete(
        self, loadids: Collection[int | None] = (), where: Column | None = None
    ) -> None:
        """Atomically delete all rows of ``loadids`` and any rows matching ``where``.

        Only partially deleted loads are rewritten. Attached data is immutable, so its remaining
        rows are copied once and it is detached. No file of the table then contains a deleted row.
        """
        version = self.version()
        stored = self.stored_parts()
        dropped = self.parts_of(loadids)
        affected = set()
        if where is not None and stored - dropped:
            affected = get_partitions(self.read_parts(stored - dropped).filter(where))
        unchanged = stored - dropped - affected
        folders = [
            folder
            for folder in filter(is_own, version.folders)
            if LoadPartition.of(folder) in unchanged
        ]
        if affected or not all(map(is_own, version.folders)):
            rewrite_df = self.read_parts(without=unchanged | dropped)
            folders += self._write_parts(
                rewrite_df if where is None else rewrite_df.filter(_is_not_true(where))
            )
        if folders != version.folders:
            self._commit(version, folders)

    def replace_parts(
        self, partitions: Collection[LoadPartition], df: DataFrame | None
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, whose rows must belong to them."""
        version, partitions = self.version(), set(partitions)
        written_folders = [] if df is None else self._write_parts(df)
        if (
            unexpected_partitions := set(map(LoadPartition.of, written_folders))
            - partitions
        ):
            raise ValueError(
                f"The rows belong to loads that are not being replaced: {unexpected_partitions}"
            )
        own_folders = [
            folder
            for folder in filter(is_own, version.folders)
            if LoadPartition.of(folder) not in partitions
        ]
        own_folders += written_folders
        other_folders = [folder for folder in version.folders if not is_own(folder)]
        # Removing attached rows requires a stored partition to shadow them, or a copy of the rest.
        unshadowed_df = self._attached(
            other_folders, partitions, set(map(LoadPartition.of, own_folders))
        )
        if unshadowed_df is not None and not unshadowed_df.isEmpty():
            other_folders = self._write_parts(
                self._attached(
                    other_folders,
                    None,
                    partitions.union(map(LoadPartition.of, own_folders)),
                )
            )
        if other_folders + own_folders != version.folders:
            self._commit(version, other_folders + own_folders)

    def _attached(
        self,
        folders: Sequence[str],
        partitions: Collection[LoadPartition] | None,
        without: Collection[LoadPartition],
    ) -> DataFrame | None:
        """Read the attached rows of ``partitions`` (all if None), or return None if none can exist."""
        attached_paths = [folder for folder in folders if not is_own(folder)]
        requested_ids, excluded_ids = (
            {partition.loadid for partition in group if not partition.runid}
            for group in (partitions or (), without)
        )
        if not attached_paths or (
            partitions is not None and requested_ids <= excluded_ids
        ):
            return None
        attached_df = self._scan_parts(attached_paths)
        if partitions is None:
            return filter_by_load_ids(attached_df, excluded_ids, "left_anti")
        return filter_by_load_ids(attached_df, requested_ids - excluded_ids)

    def _scan_parts(self, folders: Sequence[str], **options: str) -> DataFrame:
        columns = {**self.columns, RUNID: "string"}
        return self._scan(folders, columns, **options).selectExpr(
            *(f"`{name}`" for name in columns)
        )

    def _write_parts(self, df: DataFrame) -> list[str]:
        return self._write(
            conform_to_schema(df, {**self.columns, RUNID: "string"}), RUNID, "loadid"
        )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def get_partitions(df: DataFrame) -> set[LoadPartition]:
    """Return the distinct partitions of the given :class:`LoadTable` rows."""
    return {
        LoadPartition(*row) for row in df.select("loadid", RUNID).distinct().collect()
    }


def get_load_ids(df: DataFrame) -> set[int | None]:
    """Return the distinct load IDs in ``df``."""
    return {row.loadid for row in df.select("loadid").distinct().collect()}


def filter_by_load_ids(
    df: DataFrame, loadids: Collection[int | None], how: str = "left_semi"
) -> DataFrame:
    """Keep only the rows of ``loadids``, or exclude them if ``how`` is 'left_anti'."""
    if not loadids:
        return df if how == "left_anti" else df.limit(0)
    if how == "left_semi" and None not in loadids:
        df = df.filter(col("loadid").between(min(loadids), max(loadids)))
    loadids_df = create_local_df(df.sparkSession, {"listed": "bigint"}, zip(loadids))
    return df.join(loadids_df, col("loadid").eqNullSafe(loadids_df["listed"]), how)
