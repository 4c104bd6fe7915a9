"""Audited incremental loading: initial loads, reloads, and resuming interrupted loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    lit,
    when,
)

from scanlake.layouts import Layout
from scanlake.operators import ledger
from scanlake.operators.frames import union_all
from scanlake.operators.ledger import LoadStage
from scanlake.plans.load_run import (
    LoadResult,
    LoadRun,
    get_load_ids,
    collect_loads,
    get_load_owners,
)
from scanlake.scratch import checkpoint
from scanlake.sources.warehouse import Warehouse

# Recovery actions for an interrupted load.
MASTERS = "MASTERS"
REDO = "REDO"
BLOCKED = "BLOCKED"


def load_reports(
    warehouse: Warehouse,
    manifest: DataFrame,
    reports: Mapping[Layout, DataFrame],
    quarantine_df: DataFrame | None = None,
    delivered: DataFrame | None = None,
) -> LoadResult:
    """Load the manifest's files from report DataFrames, and return each file's ``decision``.

    A file not yet in the ledger is appended to the raw table and the archive and merged into both
    master tables. A completed file is overwritten under its existing load ID if ``reload`` is set.
    Any other file is rejected with no changes, so a rerun never loads a file twice. The result is
    the same as loading the files one at a time, in (rundate, filename) order. To load directly
    from CSV files, see :mod:`scanlake.plans.csv_loading`.
    """
    run = LoadRun(warehouse, reports, quarantine_df, delivered)
    decisions, loads = run.admit(manifest)
    run.advance(loads)
    return run.result(decisions)


def backfill(
    warehouse: Warehouse,
    manifest: DataFrame,
    reports: Mapping[Layout, DataFrame],
    stop_after: LoadStage = LoadStage.COMPLETE,
) -> None:
    """Load every manifest file that is not yet complete. Safe to rerun after an interruption.

    Unlike :func:`load_reports`, this takes over unfinished loads and resumes each from its last
    recorded stage, or restarts it if that stage's rows are missing. Use ``stop_after`` to run a
    long backfill one stage at a time.
    """
    run = LoadRun(warehouse, reports)
    _, loads = run.admit(manifest.withColumn("reload", lit(False)), resume=True)
    resumable_ids: set[int | None] = set()
    for stage, get_table in (
        (LoadStage.RAW_WRITTEN, warehouse.raw),
        (LoadStage.ARCHIVED, warehouse.archive),
    ):
        stage_loads = [load for load in loads if LoadStage.of(load.loadstatus) == stage]
        for layout in reports:
            resumable_ids |= get_table(layout).loadids(
                get_load_ids(stage_loads), get_load_owners(stage_loads)
            )
    loads = [
        load if load.loadid in resumable_ids else load._replace(loadstatus=None)
        for load in loads
    ]
    run.advance(loads, stop_after)


def resume_loads(
    warehouse: Warehouse,
    reports: Mapping[Layout, DataFrame],
    quarantine_df: DataFrame | None = None,
) -> LoadResult:
    """Resume the ledger's unfinished loads, and return the recovery ``action`` for each.

    An archived load only needs merging into the master tables (MASTERS). Any other is reprocessed
    from its report rows, overwriting its partial output (REDO). A load is BLOCKED if it has no
    report rows in its layout, its file name is registered more than once, or it is a snapshot load,
    which ``load_snapshots`` resumes instead. Run this only when no load is in progress.
    """
    run = LoadRun(warehouse, reports, quarantine_df)
    filename_counts = warehouse.ledger.read().groupBy("filename").count()
    unfinished = run.stopped_loads().join(filename_counts, "filename")
    load_ids = ledger.collect_load_ids(unfinished)
    archived_rows = union_all(
        warehouse.archive(layout)
        .read(load_ids)
        .select("loadid", lit(layout.name).alias("layout"))
        for layout in warehouse.layouts
    )
    # If a load was registered without a layout, infer it from the rows that the load resumes from.
    archived_layouts = archived_rows.groupBy("loadid").agg(
        F.min("layout").alias("archived_as")
    )
    delivered_layouts = run.delivered.groupBy("filename").agg(
        collect_set("layout").alias("delivered_as")
    )
    is_archived = col("loadstatus").isin(LoadStage.ARCHIVED.loadstatuses)
    layout = coalesce(
        "layout",
        when(is_archived, col("archived_as")),
        array_min("delivered_as"),
        lit(next(iter(reports)).name),
    )
    action = (
        when(~col("in_this_mode"), BLOCKED)
        .when(is_archived, MASTERS)
        .when((col("count") == 1) & array_contains("delivered_as", layout), REDO)
        .otherwise(BLOCKED)
    )
    resume_status = when(is_archived, col("loadstatus"))
    plan = checkpoint(
        unfinished.join(delivered_layouts, "filename", "left")
        .join(archived_layouts, "loadid", "left")
        .withColumns({"action": action, "layout": layout, "loadstatus": resume_status})
    )
    is_blocked = col("action") == BLOCKED
    run.advance(collect_loads(plan.filter(~is_blocked)))
    run.tally(
        "archive", archived_rows.join(plan.filter(is_blocked), "loadid", "left_semi")
    )
    return run.result(plan.select("loadid", "filename", "action"))
