"""Migration from snapshot mode to the audited warehouse, preserving history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, isnotnull, lit, when

from scanlake.functions.times import timestamp_literal
from scanlake.layouts import QID, Layout
from scanlake.operators import ledger
from scanlake.operators.frames import skew_safe_join
from scanlake.plans.load_run import LoadResult, LoadRun
from scanlake.plans.snapshots import read_snapshot_rows
from scanlake.scratch import materialize
from scanlake.sources.load_tables import filter_by_load_ids
from scanlake.sources.warehouse import Warehouse

UNDATED = "UNDATED"


def migrate_snapshots(
    source: Warehouse, warehouse: Warehouse, run_time: datetime, layout: Layout = QID
) -> LoadResult:
    """Load the scans in the ``source`` snapshots that are missing from the warehouse's archive.

    Rows with the same date form one scan. If a scan has rows in the current table, its rows in the
    previous table are older versions; they are counted as ``superseded`` and skipped. A scan is
    ALREADY LOADED if a completed load with exactly that date still has archive rows, and rows with
    a null date are UNDATED. All other scans become regular loads, oldest first, named by date.

    The result has one row per ``scandate``. The source is never modified. Rerunning resumes any
    interrupted loads and never loads a scan twice.
    """
    snapshot_df = read_snapshot_rows(source, layout).withColumnRenamed(
        "rundate", "scandate"
    )
    scans = _plan_scan_migration(snapshot_df, warehouse, layout)
    pending = scans.filter("decision IS NULL").select(
        "filename", "scandate", "tablename"
    )
    manifest = pending.drop("tablename").withColumns(
        {
            "layout": lit(layout.name),
            "rundate": timestamp_literal(run_time),
            "reload": lit(False),
        }
    )
    master_keys = [master.key for master in layout.masters]
    reports = skew_safe_join(
        snapshot_df, pending, ["scandate", "tablename"], master_keys
    )
    delivered = manifest.select("filename", "layout")
    run = LoadRun(
        warehouse,
        {layout: reports.select("filename", *layout.columns)},
        None,
        delivered,
    )
    decisions, loads = run.admit(manifest, resume=True)
    run.advance(loads)

    inserted = when(isnotnull("loadid"), ledger.INSERTED)
    outcomes = (
        scans.join(run.turns(loads).select("filename", "loadid"), "filename", "left")
        .join(
            decisions.selectExpr("filename", "decision AS by_name"), "filename", "left"
        )
        .withColumn("decision", coalesce("decision", inserted, "by_name"))
    )
    return run.result(
        outcomes.select("scandate", "filename", "decision", "loadid", "superseded")
    )


def _plan_scan_migration(
    snapshot_df: DataFrame, warehouse: Warehouse, layout: Layout
) -> DataFrame:
    """Return each scan date's source table, load file name and, if skipped, its ``decision``."""
    counts = (
        count_if(col("tablename") == name).alias(name)
        for name in ("current", "previous")
    )
    dates = materialize(snapshot_df.groupBy("scandate").agg(*counts), "snapshot_dates")
    completed = ledger.get_completed_scans(warehouse.ledger.read()).join(
        dates, "scandate", "left_semi"
    )
    archived_ids = warehouse.archive(layout).loadids(ledger.collect_load_ids(completed))
    archived = (
        filter_by_load_ids(completed, archived_ids)
        .groupBy("scandate")
        .agg(F.min("loadid").alias("held_as"))
    )
    is_dated = isnotnull("scandate")
    is_current = col("current") > 0
    decision = when(~is_dated, UNDATED).when(
        isnotnull("held_as"), ledger.ALREADY_LOADED
    )
    # Load IDs within a run are assigned in file name order, and these names sort chronologically.
    filename = concat(
        lit(f"{layout.name} snapshot of "), col("scandate").cast("string")
    )
    scans = dates.join(archived, "scandate", "left").select(
        "scandate",
        filename.alias("filename"),
        when(is_current, "current").otherwise("previous").alias("tablename"),
        when(is_dated & is_current, col("previous")).otherwise(0).alias("superseded"),
        decision.alias("decision"),
    )
    return materialize(scans, "snapshot_scans")
