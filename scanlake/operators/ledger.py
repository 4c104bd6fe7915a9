"""The load ledger, which controls which files can be loaded and tracks each load's progress.

A load is identified by its exact file name, and all layouts share one ledger. The ledger has one
row per file, so its size is independent of the number of findings.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    nvl2,
    row_number,
    struct,
    when,
    zeroifnull,
)

from scanlake.operators.frames import is_broadcastable, coalesce_if_small, join_small
from scanlake.operators.ordering import add_row_numbers

# Load statuses. S is a legacy alias for I.
COMPLETED = "C"
RELOAD_STARTED = "R"
STARTED_STATUSES = ("I", "S", "R")
PARTIAL_STATUSES = ("L", "P")
UNFINISHED = STARTED_STATUSES + PARTIAL_STATUSES
RELOAD_STATUSES = ("R", "P")

# Admission decisions for a pending file.
INSERTED = "INSERTED"
RELOADING = "RELOADING"
ALREADY_LOADED = "ALREADY LOADED"
RELOADING_ALREADY = "RELOADING ALREADY"
PARTIALLY_LOADED = "PARTIALLY LOADED"
NEEDS_INTERVENTION = "MANUAL INTERVENTION NEEDED"
REJECTED = "REJECTED"

# The ledger columns that describe the latest run of a load.
_RUN_COLUMNS = ("rundate", "scandate", "status", "loadstatus", "timetaken")


class LoadStage(Enum):
    """Load stages, each with its (status, loadstatus) codes for an initial load and a reload."""

    ADMITTED = ("I", "LS"), ("R", "RS")
    RAW_WRITTEN = ("L", "LE"), ("P", "RE")
    ARCHIVED = ("L", "AE"), ("P", "AE")
    COMPLETE = ("C", "FL"), ("C", "FL")

    @classmethod
    def of(cls, loadstatus: str | None) -> LoadStage:
        """Return the last stage that an unfinished load is known to have completed."""
        for stage in (cls.ARCHIVED, cls.RAW_WRITTEN):
            if loadstatus in stage.loadstatuses:
                return stage
        return cls.ADMITTED

    @property
    def loadstatuses(self) -> list[str]:
        return [loadstatus for _, loadstatus in self.value]

    def codes(self, is_reload: Column) -> dict[str, Column]:
        """Return the ``status`` and ``loadstatus`` column expressions for this stage."""
        initial_codes, reload_codes = self.value
        return {
            name: when(is_reload, reload_codes[index]).otherwise(initial_codes[index])
            for index, name in enumerate(("status", "loadstatus"))
        }


def admit(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Decide whether to load, reload or refuse each pending file.

    Adds ``decision``, ``loadid``, ``status``, ``loadstatus``, ``ledger_rows`` and the ledger's
    scan date, ``prevscandate``, to the manifest. New files get the next ids in (rundate,
    filename) order. A completed file is reloaded under its existing id, but only if ``reload``
    is true. Refused files get id 0 and a null status. A manifest too large to broadcast uses
    distributed row numbering, with the same result.
    """
    ledger = coalesce_if_small(ledger)
    known_files = ledger.groupBy("filename").agg(
        count("*").alias("ledger_rows"),
        F.max("loadid").alias("_known_id"),
        F.max("status").alias("_known_status"),
        F.max("scandate").alias("prevscandate"),
    )
    status = col("_known_status")
    decision = (
        when(col("ledger_rows").isNull(), INSERTED)
        .when(col("ledger_rows") > 1, NEEDS_INTERVENTION)
        .when(
            status == COMPLETED,
            when(col("reload"), RELOADING).otherwise(ALREADY_LOADED),
        )
        .when(status.isin(*STARTED_STATUSES), RELOADING_ALREADY)
        .when(status.isin(*PARTIAL_STATUSES), PARTIALLY_LOADED)
        .otherwise(NEEDS_INTERVENTION)
    )
    is_new = col("decision") == INSERTED
    is_reload = col("decision") == RELOADING
    max_loadid = ledger.agg(zeroifnull(F.max("loadid"))).scalar()
    pending_files = coalesce_if_small(manifest)
    decisions = pending_files.join(known_files, "filename", "left").withColumn(
        "decision", decision
    )
    if is_broadcastable(manifest):
        decision_window = Window.partitionBy("decision").orderBy("rundate", "filename")
        numbered_df = decisions.withColumn("_turn", row_number().over(decision_window))
    else:
        numbered_df = add_row_numbers(
            decisions.orderBy(~is_new, "rundate", "filename"), "_turn"
        )
    loadid = when(is_new, max_loadid + col("_turn")).when(is_reload, col("_known_id"))
    status_codes = LoadStage.ADMITTED.codes(is_reload)
    return numbered_df.select(
        *manifest.columns,
        "decision",
        loadid.otherwise(0).alias("loadid"),
        *(when(is_admitted(), code).alias(name) for name, code in status_codes.items()),
        zeroifnull("ledger_rows").alias("ledger_rows"),
        "prevscandate",
    )


def is_admitted() -> Column:
    return col("decision").isin(INSERTED, RELOADING)


def is_interrupted() -> Column:
    """Return whether a file was refused only because its single existing load is unfinished."""
    return col("decision").isin(RELOADING_ALREADY, PARTIALLY_LOADED)


def register_loads(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert the files accepted by :func:`admit` into the ledger, with ``timetaken`` set to 0."""
    started_loads = decisions.withColumn("timetaken", lit(0).cast("bigint"))
    reloads = started_loads.filter(col("decision") == RELOADING).select(
        "loadid",
        struct(*_RUN_COLUMNS).alias("_last"),
        lit(True).alias("_reloaded"),
        lit(None).alias("_before_reload"),
    )
    new_loads = started_loads.filter(col("decision") == INSERTED).select(
        "loadid", "filename", *_RUN_COLUMNS
    )
    return _apply_run_updates(ledger, reloads).unionByName(
        new_loads, allowMissingColumns=True
    )


def record_stage(
    ledger: DataFrame, loads: DataFrame, stage: LoadStage, elapsed_seconds: int
) -> DataFrame:
    """Return the ledger with ``loads`` marked as finishing ``stage`` after ``elapsed_seconds``."""
    updated_cols = {
        **stage.codes(col("status").isin(*RELOAD_STATUSES)),
        "timetaken": lit(elapsed_seconds),
    }
    flagged_ledger = join_small(
        ledger, loads.selectExpr("loadid", "true AS _due"), "loadid", "left"
    )
    return flagged_ledger.withColumns(
        {name: nvl2("_due", value, name) for name, value in updated_cols.items()}
    ).drop("_due")


def advance(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply stage updates in ``updateid`` order, tolerating duplicate and out-of-order delivery.

    An update that starts a reload first saves the previous run in the ``prev`` columns. Only two
    updates per load can affect the result: the latest, and the one before the latest reload.
    """
    updateid = col("updateid")
    latest_reloads = (
        updates.filter(col("status") == RELOAD_STARTED)
        .groupBy("loadid")
        .agg(F.max(updateid).alias("last_reload"))
    )
    pre_reload_updateid = when(updateid < col("last_reload"), updateid)
    run_updates = (
        updates.join(latest_reloads, "loadid", "left")
        .groupBy("loadid", isnotnull("last_reload").alias("_reloaded"))
        .agg(
            max_by(struct(*_RUN_COLUMNS), updateid).alias("_last"),
            max_by(struct(*_RUN_COLUMNS), pre_reload_updateid).alias("_before_reload"),
        )
    )
    return _apply_run_updates(ledger, run_updates)


def _apply_run_updates(ledger: DataFrame, run_updates: DataFrame) -> DataFrame:
    """Set each load's run columns to ``_last``, saving the previous run if ``_reloaded`` is true.

    The previous run is ``_before_reload``, or the run currently in the ledger if that is null.
    """
    current_run = coalesce("_last", struct(*_RUN_COLUMNS))
    previous_run = coalesce("_before_reload", struct(*_RUN_COLUMNS))
    prev_cols = {
        f"prev{name}": when(col("_reloaded"), previous_run[name]).otherwise(
            col(f"prev{name}")
        )
        for name in ("rundate", "timetaken", "status")
    }
    return (
        join_small(ledger, run_updates, "loadid", "left")
        .withColumns({name: current_run[name] for name in _RUN_COLUMNS} | prev_cols)
        .select(*ledger.columns)
    )


def find_unmatched_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct stage updates whose ``loadid`` is not in the ledger."""
    return updates.join(ledger, "loadid", "left_anti").distinct()


def look_up_loads(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request by ``asked_id``, or by ``asked_name`` if the id is 0 or null.

    A request yields one row per matching ledger row, or one row with null ledger columns if
    there is no match.
    """
    records = ledger.select(
        "loadid", "filename", "rundate", "scandate", "status", "loadstatus"
    )
    has_id = zeroifnull("asked_id") != 0
    by_id = requests.filter(has_id).join(
        records, col("asked_id") == col("loadid"), "left"
    )
    by_name = requests.filter(~has_id).join(
        records, col("asked_name") == col("filename"), "left"
    )
    return by_id.unionByName(by_name)


def get_completed_scans(ledger: DataFrame) -> DataFrame:
    """Return the ``loadid`` and ``scandate`` of completed loads with a non-null scan date."""
    completed_loads = ledger.filter(
        (col("status") == COMPLETED) & col("scandate").isNotNull()
    )
    return completed_loads.select("loadid", "scandate")


def collect_load_ids(loads: DataFrame) -> list[int]:
    """Collect the sorted ids of ``loads``, which identify the partitions that a job touches."""
    return sorted(row.loadid for row in loads.select("loadid").collect())
