"""Jobs that load CSV files from a folder or a manifest.

Files in a folder are identified by relative path: the first subfolder is the layout name, and the
first eight digits are the scan date. Files may be zipped or gzipped and are never modified. Files
that are corrupt, lack a valid header or have no data are rejected without a ledger entry. Overlong
records go to the quarantine table. Files that the ledger rejects by name are never read, so the
cost of a run depends only on new data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scanlake.functions.times import scan_date_in, timestamp_literal
from scanlake.layouts import QID, Layout, to_snapshot_layout
from scanlake.operators import ledger
from scanlake.operators.frames import create_empty_df, union_all
from scanlake.plans.load_run import COUNT_COLUMNS, LoadResult
from scanlake.plans.loading import load_reports, resume_loads
from scanlake.plans.snapshots import load_snapshots
from scanlake.scratch import checkpoint
from scanlake.sources.csv_files import FileSet
from scanlake.sources.csv_reports import (
    ReportFiles,
    get_top_level_folder,
    read_listed_reports,
)
from scanlake.sources.warehouse import Warehouse

_REJECTION_SCHEMA = {"filename": "string", "layout": "string", "decision": "string"}


def load_folder(
    warehouse: Warehouse, report_folder: str, run_time: datetime, reload: bool = False
) -> LoadResult:
    """Load new reports from a folder. With ``reload``, also replace previously loaded ones."""
    files, rejections = _read_folder(
        warehouse, report_folder, warehouse.layouts, run_time, reload
    )
    manifest = _build_manifest(files.listing(), run_time, reload)
    reports = _get_cells_by_layout(files, warehouse.layouts)
    overlong = files.overlong_records()
    return _append_rejections(
        rejections,
        load_reports(warehouse, manifest, reports, overlong, files.with_rows()),
    )


def load_listed_files(
    warehouse: Warehouse, manifest: DataFrame, volumes: bool = False
) -> LoadResult:
    """Load the reports specified by a manifest's ``directory`` and ``filename`` columns.

    With ``volumes``, ``<filename>.vol1``, ``<filename>.vol2`` and so on are read as continuations
    of each file.
    """
    rejections = _find_rejected_files(warehouse, manifest)
    to_load = manifest.join(rejections, "filename", "left_anti")
    files_by_layout = {
        layout: read_listed_reports(
            to_load.filter(col("layout") == layout.name), layout, volumes
        )
        for layout in warehouse.layouts
    }
    reports = {layout: files.cells(layout) for layout, files in files_by_layout.items()}
    overlong = union_all(files.overlong_records() for files in files_by_layout.values())
    return _append_rejections(
        rejections, load_reports(warehouse, to_load, reports, overlong)
    )


def resume_folder(warehouse: Warehouse, report_folder: str) -> LoadResult:
    """Resume an interrupted :func:`load_folder`, reading only the files of unfinished loads."""
    file_set = _build_file_set(warehouse, report_folder, warehouse.layouts)
    unfinished = warehouse.ledger.read().filter(col("status").isin(*ledger.UNFINISHED))
    to_resume = file_set.listing().join(
        unfinished, col("filepath") == col("filename"), "left_semi"
    )
    files = ReportFiles(file_set.only(to_resume).read(), warehouse.layouts)
    return resume_loads(
        warehouse,
        _get_cells_by_layout(files, warehouse.layouts),
        files.overlong_records(),
    )


def load_snapshot_folder(
    warehouse: Warehouse,
    report_folder: str,
    run_time: datetime,
    reload: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Load the reports with banner headers under ``snapshot/`` and return each file's decision."""
    target_layout = next(
        (layout for layout in warehouse.layouts if layout.name == QID.name), QID
    )
    layout = to_snapshot_layout(target_layout)
    files, rejections = _read_folder(
        warehouse, report_folder, [layout], run_time, reload, resume
    )
    manifest = _build_manifest(files.listing(), run_time, reload)
    reports = files.cells(layout)
    overlong = files.overlong_records()
    nonempty_files = files.with_rows()
    nonempty_files = nonempty_files.withColumn("layout", lit(target_layout.name))
    decisions = load_snapshots(
        warehouse, manifest, reports, target_layout, resume, overlong, nonempty_files
    )
    return union_all([decisions, rejections])


def _build_file_set(
    warehouse: Warehouse, folder: str, layouts: Sequence[Layout]
) -> FileSet:
    return FileSet.at(warehouse.spark, folder, [layout.name for layout in layouts])


def _read_folder(
    warehouse: Warehouse,
    folder: str,
    layouts: Sequence[Layout],
    run_time: datetime,
    reload: bool,
    resume: bool = False,
) -> tuple[ReportFiles, DataFrame]:
    """Return the files eligible for loading and the rejection decisions for the rest."""
    file_set = _build_file_set(warehouse, folder, layouts)
    rejections = create_empty_df(warehouse.spark, _REJECTION_SCHEMA)
    if warehouse.ledger.exists():
        listing = checkpoint(file_set.listing())
        rejections = _find_rejected_files(
            warehouse, _build_manifest(listing, run_time, reload).distinct(), resume
        )
        is_rejected = col("filepath") == col("filename")
        file_set = file_set.only(listing.join(rejections, is_rejected, "left_anti"))
    files = ReportFiles(file_set.read(), layouts)
    files.report_refusals()
    return files, rejections


def _build_manifest(listing: DataFrame, run_time: datetime, reload: bool) -> DataFrame:
    return listing.select(
        col("filepath").alias("filename"),
        get_top_level_folder("filepath").alias("layout"),
        scan_date_in("filepath").alias("scandate"),
        timestamp_literal(run_time).alias("rundate"),
        lit(reload).alias("reload"),
    )


def _find_rejected_files(
    warehouse: Warehouse, manifest: DataFrame, resume: bool = False
) -> DataFrame:
    """Return the decisions for files that the ledger rejects regardless of their contents."""
    is_eligible = ledger.is_admitted() | (lit(resume) & ledger.is_interrupted())
    decisions = ledger.admit(manifest, warehouse.ledger.read())
    return checkpoint(decisions.filter(~is_eligible).select(*_REJECTION_SCHEMA))


def _get_cells_by_layout(
    files: ReportFiles, layouts: Sequence[Layout]
) -> Mapping[Layout, DataFrame]:
    return {layout: files.cells(layout) for layout in layouts}


def _append_rejections(rejections: DataFrame, result: LoadResult) -> LoadResult:
    return replace(
        result, files=union_all([result.files, rejections]).fillna(0, COUNT_COLUMNS)
    )
