"""Warehouse maintenance: ledger updates, purges and repairs."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from scanlake.functions.times import days
from scanlake.layouts import QID, RUNID, TIMESTAMP, Layout
from scanlake.operators import assets, ledger
from scanlake.scratch import checkpoint
from scanlake.session import defaults
from scanlake.sources.load_tables import LoadTable
from scanlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 90


def register_files(warehouse: Warehouse, manifest: DataFrame) -> DataFrame:
    """Register the eligible manifest files without loading rows, and return every decision."""
    ledger_df = warehouse.ledger.read()
    decisions = checkpoint(ledger.admit(manifest, ledger_df))
    warehouse.ledger.replace(ledger.register_loads(ledger_df, decisions))
    return decisions


def apply_ledger_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge stage updates into the stored ledger, and return those with no matching load."""
    ledger_df = warehouse.ledger.read()
    warehouse.ledger.replace(ledger.advance(ledger_df, updates))
    unmatched = ledger.find_unmatched_updates(ledger_df, updates)
    if count := unmatched.count():
        log.warning("%d stage reports are for loads that the ledger lacks", count)
    return unmatched


def purge_loads(
    warehouse: Warehouse, load_ids: Collection[int], layout: Layout = QID
) -> None:
    """Delete the given loads from the raw table and the archive. Master tables are unchanged."""
    warehouse.archive(layout).delete(load_ids)
    warehouse.raw(layout).delete(load_ids)


def purge_snapshots(
    warehouse: Warehouse, rundate: datetime, layout: Layout = QID
) -> None:
    """Delete the previous snapshot rows whose ``rundate`` exactly matches the given timestamp."""
    matches_rundate = col("rundate") == lit(rundate.isoformat(" ")).cast(TIMESTAMP)
    with defaults(warehouse.spark):
        warehouse.previous_snapshots(layout).delete(where=matches_rundate)


def expire_loads(
    warehouse: Warehouse, layout: Layout = QID, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete completed archive loads scanned more than ``retention_days`` before the latest scan.

    Once the archive is partitioned by load, which the first expiry ensures, whole loads are dropped
    without reading any rows. Rows with a null load ID expire by run date. Unfinished, unregistered
    and undated loads are retained, and the ledger and master tables are unchanged.
    """
    ledger_df = warehouse.ledger.read()
    archive = warehouse.archive(layout)
    cutoff_expr = (F.max("scandate") - days(retention_days)).cast("string")
    cutoff = lit(ledger_df.agg(cutoff_expr).first()[0]).cast(TIMESTAMP)
    expired = ledger.get_completed_scans(ledger_df).filter(col("scandate") < cutoff)
    with defaults(warehouse.spark):
        archive.delete(
            ledger.collect_load_ids(expired),
            isnull("loadid") & (col("rundate") < cutoff),
        )


def deduplicate_archive(warehouse: Warehouse, layout: Layout = QID) -> DataFrame:
    """Remove exact duplicate rows from the archive, and return row and duplicate counts per load.

    Rows are compared on all columns rather than by hash, and duplicates are partially aggregated
    before the shuffle. Readers see the old archive until the new one is fully written.
    """
    archive = warehouse.archive(layout)
    grouped = archive.read_parts().groupBy(*archive.columns)
    # Write the counts to the same files, as an extra column that other archive readers ignore.
    table_with_counts = LoadTable(
        warehouse.spark, archive.path, {**archive.columns, "copies": "bigint"}
    )
    deduplicated = grouped.agg(F.count("*").alias("copies"), F.max(RUNID).alias(RUNID))
    written = table_with_counts.replace(deduplicated)
    return written.groupBy("loadid").agg(
        F.sum("copies").alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.min("copies").alias("min_copies"),
        F.max("copies").alias("max_copies"),
    )


def repair_stuck_assets(warehouse: Warehouse, layout: Layout = QID) -> DataFrame:
    """Link assets that have no load ID to their load, and return only those rows."""
    table = warehouse.assets(layout)
    assets_df = table.read()
    stuck = assets_df.filter(assets.is_stuck())
    repaired = checkpoint(assets.link_to_loads(stuck, warehouse.ledger.read()))
    table.replace(assets_df.filter(~assets.is_stuck()).unionByName(repaired))
    return repaired
