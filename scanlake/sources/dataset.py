"""A folder of Parquet tables holding pending deliveries and warehouse state from earlier loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanlake import schemas
from scanlake.layouts import QID, R7, TIMESTAMP, Layout, to_ddl
from scanlake.operators.lookups import HOST_LOOKUP
from scanlake.scratch import scratch_path
from scanlake.sources.csv_files import restore_files
from scanlake.sources.parquet_stream import read_stream
from scanlake.sources.warehouse import Warehouse

TABLES = {
    "scan_manifest": schemas.MANIFEST,
    "qid_reports": QID.delivered_columns,
    "r7_reports": R7.delivered_columns,
    "csv_lines": schemas.CSV_LINES,
    "db_inventory": schemas.INVENTORY,
    "ledger_updates": schemas.LEDGER_UPDATES,
    "load_ledger": schemas.LEDGER,
    "qid_archive": QID.finding_columns,
    "asset_master": QID.master_columns(QID.assets),
    "vuln_master": QID.master_columns(QID.vulns),
    "host_names": schemas.HOST_NAMES,
    "snapshot_previous": {**QID.columns, "rundate": TIMESTAMP},
    "snapshot_current": {**QID.columns, "rundate": TIMESTAMP},
}


class Dataset:
    """Read-only access to ``<folder>/<table>.parquet``, using each table's declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLES[table])).parquet(self.path(table))

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def stream(self, table: str) -> DataFrame:
        return read_stream(self.spark, self.path(table), TABLES[table])

    def manifest(self, layout: Layout) -> DataFrame:
        """Return the manifest of pending files for one layout."""
        return self["scan_manifest"].filter(col("layout") == layout.name)

    def reports(self, layout: Layout) -> DataFrame:
        return self[f"{layout.name}_reports"]

    def csv_lines(self, layouts: Sequence[Layout] | None = None) -> DataFrame:
        """Return the lines of the raw exports, optionally filtered to the folders of ``layouts``."""
        if layouts is None:
            return self["csv_lines"]
        folder_conditions = (
            col("filepath").startswith(f"{layout.name}/") for layout in layouts
        )
        return self["csv_lines"].filter(reduce(or_, folder_conditions))

    def csv_folder(self, layouts: Sequence[Layout] | None = None) -> str:
        """Write the raw exports as files to a scratch folder and return its path."""
        folder = scratch_path(self.spark, "exports")
        restore_files(self.csv_lines(layouts), folder)
        return folder

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, scratch_path(self.spark, "warehouse"))

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse seeded with this dataset's tables, without copying them."""
        warehouse = self.empty_warehouse()
        warehouse.ledger.attach(self.path("load_ledger"))
        warehouse.archive(QID).attach(self.path("qid_archive"))
        warehouse.assets(QID).attach(self.path("asset_master"))
        warehouse.vulns(QID).attach(self.path("vuln_master"))
        warehouse.lookup(HOST_LOOKUP).attach(self.path("host_names"))
        return warehouse

    def snapshot_store(self) -> Warehouse:
        """Create a scratch warehouse seeded with this dataset's current and previous snapshots."""
        warehouse = self.empty_warehouse()
        warehouse.current_snapshot(QID).attach(self.path("snapshot_current"))
        warehouse.previous_snapshots(QID).attach(self.path("snapshot_previous"))
        return warehouse
