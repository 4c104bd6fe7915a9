"""Snapshot loading: the current table holds the latest report, the previous table older ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl

from scanlake.layouts import QID, RUNID, Layout, Master
from scanlake.operators import ledger, masters
from scanlake.operators.frames import union_all
from scanlake.operators.ledger import LoadStage
from scanlake.operators.reports import cast_to_layout
from scanlake.plans.load_run import SNAPSHOTS, Load, LoadRun
from scanlake.session import defaults, run_concurrently
from scanlake.sources.load_tables import LoadPartition, get_partitions
from scanlake.sources.warehouse import ADOPTED, Warehouse

_UNKNOWN_RUN = "resumed"


def load_snapshots(
    warehouse: Warehouse,
    manifest: DataFrame,
    reports: DataFrame,
    layout: Layout = QID,
    resume: bool = False,
    quarantine_df: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Load the manifest's files in (rundate, filename) order, and return each file's decision.

    Each load moves the current rows to the previous table and becomes the current snapshot, with
    its scan date as ``rundate``. A reload also deletes the previous rows for that date. It does so
    after the move, so that the replaced snapshot cannot end up in the history. New hosts and
    vulnerabilities are appended to the master tables with the scan date, and nothing is promoted.
    After an interruption, rerun with ``resume``.

    Stored snapshots keep their load IDs, even IDs that are missing from the ledger and get reused.
    """
    run = LoadRun(warehouse, {layout: reports}, quarantine_df, delivered, SNAPSHOTS)
    decisions, loads = run.admit(
        manifest.withColumn("layout", lit(layout.name)), resume
    )
    if not loads:
        return decisions
    loads_df = run.turns(loads)

    def get_findings(load_ids: set[int]) -> DataFrame:
        selected = [load for load in loads if load.loadid in load_ids]
        df = run.delivered_rows(
            layout, selected, "scandate", nvl("run", lit(_UNKNOWN_RUN))
        )
        return cast_to_layout(df, layout).select(*layout.finding_columns, RUNID)

    run.quarantine(loads)
    with defaults(warehouse.spark):
        loaded = _rotate_snapshots(warehouse, layout, loads, loads_df, get_findings)
    run.record(loads, LoadStage.RAW_WRITTEN)

    def append_new_rows(master: Master) -> None:
        table = warehouse.master(layout, master)
        load_dates = loads_df.select(
            "loadid", "turn", col("scandate").alias("rundate"), "scandate"
        )
        table.append(masters.new_rows(loaded, table.keys(), master, load_dates))

    run_concurrently(warehouse.spark, append_new_rows, layout.masters)
    run.record(loads, LoadStage.COMPLETE)
    return decisions


def read_snapshot_rows(warehouse: Warehouse, layout: Layout = QID) -> DataFrame:
    """Return the union of both snapshot tables, with ``tablename`` 'current' or 'previous'."""
    current = warehouse.current_snapshot(layout).read()
    previous = warehouse.read_previous(layout)
    tables = {"current": current, "previous": previous}
    return union_all(
        df.withColumn("tablename", lit(name)) for name, df in tables.items()
    )


def _rotate_snapshots(
    warehouse: Warehouse,
    layout: Layout,
    loads: Sequence[Load],
    loads_df: DataFrame,
    get_findings: Callable[[set[int]], DataFrame],
) -> DataFrame:
    """Update both snapshot tables in one batch, equivalent to rotating them once per load.

    New rows are written directly to their final table, and stored history is rewritten only where
    a reload purges it. Retrying after an interruption produces the same tables.
    Returns the rows of ``loads``, read back from the tables where available.
    """
    current = warehouse.current_snapshot(layout)
    previous = warehouse.previous_snapshots(layout)
    *earlier_loads, last_load = loads
    last_reload_index = {
        load.scandate: i
        for i, load in enumerate(loads)
        if load.status in ledger.RELOAD_STATUSES and load.scandate
    }
    purged_ids = {
        x.loadid
        for i, x in enumerate(earlier_loads)
        if i < last_reload_index.get(x.scandate, 0)
    }
    retained_ids = {load.loadid for load in earlier_loads} - purged_ids
    load_ids = {*retained_ids, *purged_ids, last_load.loadid}

    def is_superseded(part: LoadPartition) -> bool:
        return part.loadid in load_ids and not (part.runid or ADOPTED).startswith(
            ADOPTED
        )

    is_reload = col("status").isin(*ledger.RELOAD_STATUSES)
    purged_dates = loads_df.filter(is_reload).select(col("scandate").alias("rundate"))
    superseded_parts = set(filter(is_superseded, previous.stored_parts()))
    affected_parts = set()
    if last_reload_index:
        remaining = previous.read_parts(without=superseded_parts)
        affected_parts = get_partitions(
            remaining.join(purged_dates, "rundate", "left_semi")
        )
    parts_to_move = {part for part in current.parts() if not is_superseded(part)}
    default_run_id = warehouse.adoption_run(layout)
    history = previous.read_parts(affected_parts).union(
        current.read_parts(parts_to_move).fillna(default_run_id, RUNID)
    )
    history = history.join(purged_dates, "rundate", "left_anti").unionByName(
        get_findings(retained_ids)
    )
    moved_parts = {
        LoadPartition(part.loadid, part.runid or default_run_id)
        for part in parts_to_move
    }
    new_parts = {LoadPartition(load.loadid, load.run or _UNKNOWN_RUN) for load in loads}
    previous.replace_parts(
        superseded_parts | affected_parts | moved_parts | new_parts, history
    )
    loaded_dfs = [
        current.replace(get_findings({last_load.loadid})),
        previous.read_parts(new_parts),
    ]
    return union_all(
        [*loaded_dfs, get_findings(purged_ids)] if purged_ids else loaded_dfs
    )
