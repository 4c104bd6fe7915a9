"""The pipeline stages shared by all audited loads.

Each stage processes all files of a run as one batch, so the number of Spark jobs is independent of
the number of files, and the result is the same as loading them sequentially. Stages are idempotent
and are recorded in the ledger only after their tables are committed. On failure, the exception
propagates and the ledger keeps the last committed stage, from which another run can resume.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nvl, nvl2, when

from scanlake import schemas
from scanlake.layouts import RUNID, Layout, Master
from scanlake.operators import ledger, masters
from scanlake.operators.frames import (
    create_empty_df,
    coalesce_if_small,
    create_local_df,
    estimate_size_in_bytes,
    union_all,
)
from scanlake.operators.ledger import LoadStage
from scanlake.operators.reports import validate_columns, cast_with_error_count
from scanlake.reporting import write_and_log
from scanlake.scratch import materialize
from scanlake.session import defaults, run_concurrently
from scanlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("archived", "quarantined", "new_asset_rows", "new_hosts", "new_vulns")

# Load modes, named after their target tables.
ARCHIVE, SNAPSHOTS = "archive", "snapshots"

_ROW_GROUP_BYTES = 128 << 20
_ROWS_PER_BLOCK = 1 << 13


class Load(NamedTuple):
    """A registered load. It resumes from ``loadstatus``, or starts from scratch if that is None.

    ``run`` is None for a load that was not registered by :class:`LoadRun`.
    """

    loadid: int
    filename: str
    layout: str
    status: str
    loadstatus: str | None
    rundate: datetime
    scandate: datetime | None
    prevscandate: datetime | None
    run: str | None

    @property
    def owner(self) -> str | None:
        """The run ID of an initial load, or None for a reload.

        Of the rows stored under an initial load's ID, only those with this run ID belong to it.
        """
        return None if self.status in ledger.RELOAD_STATUSES else self.run


def collect_loads(loads_df: DataFrame) -> list[Load]:
    """Collect the loads to the driver in load order, one entry per file like Spark's file listing.

    Loads are sorted by run date and file name. Those without a run ID come first, by load ID.
    """
    loads = (Load(*row) for row in loads_df.select(*Load._fields).collect())
    return sorted(
        loads,
        key=lambda x: (1, x.rundate or datetime.min, x.filename) if x.run else (0, x),
    )


def get_load_ids(loads: Collection[Load]) -> list[int]:
    return [load.loadid for load in loads]


def get_load_owners(loads: Collection[Load]) -> dict[int, str]:
    return {load.loadid: load.owner for load in loads if load.owner}


@dataclass(frozen=True)
class LoadResult:
    """The outcome and metrics of a run.

    ``files`` has one row per file, with its final ledger state, its ``archived`` and
    ``quarantined`` row counts, the ``new_asset_rows`` it added, and its distinct ``new_hosts`` and
    ``new_vulns``. For each layout whose raw table was written, ``unreadable_cells`` counts the
    unparseable dates and numbers stored as null, and ``raw_rows`` is the table's final row count.
    """

    files: DataFrame
    unreadable_cells: Mapping[str, int]
    raw_rows: Mapping[str, int]

    def report_decisions(self, path: str | None = None) -> DataFrame:
        """Write, log and return the load decision for each file."""
        return write_and_log(
            self.files.select("filename", "decision"), "Decision", path, logging.INFO
        )


class LoadRun:
    """A single pipeline run over report DataFrames, keyed by layout.

    ``quarantine_df`` holds the quarantined rows of the same files; they are stored with their load.
    ``delivered`` holds the ``filename`` and ``layout`` of each non-empty file. Pass it when known
    to avoid an extra pass over the reports.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        reports: Mapping[Layout, DataFrame],
        quarantine_df: DataFrame | None = None,
        delivered: DataFrame | None = None,
        mode: str = ARCHIVE,
    ):
        for layout, df in reports.items():
            validate_columns(df, layout)
        if delivered is None:
            delivered = union_all(
                df.select("filename", lit(layout.name).alias("layout"))
                for layout, df in reports.items()
            ).distinct()
        self.delivered = delivered
        self._warehouse = warehouse
        self._ledger = warehouse.ledger
        self._reports = reports
        self._set_aside = quarantine_df
        self._mode = mode
        self._started = time.monotonic()
        self._unreadable_cells: dict[str, int] = {}
        self._raw_rows: dict[str, int] = {}
        self._stored: list[DataFrame] = []
        self._turns: dict[tuple[Load, ...], DataFrame] = {}
        self._found_ahead: dict[tuple[str, str, tuple[Load, ...]], DataFrame] = {}

    def admit(
        self, manifest: DataFrame, resume: bool = False
    ) -> tuple[DataFrame, list[Load]]:
        """Register the eligible files, and return each file's decision and the loads to run.

        Empty files are rejected before the ledger check, so that a bad delivery can neither consume
        a load ID nor replace a completed load. With ``resume``, interrupted loads of manifest files
        are included too, unless they were started with a different layout or mode.
        """
        ledger_df = self._ledger.read()
        run_id = uuid.uuid4().hex
        loadable = manifest.join(self.delivered, ["filename", "layout"], "left_semi")
        admission_df = materialize(ledger.admit(loadable, ledger_df), "decisions")
        pending = admission_df.filter(ledger.is_admitted()).withColumn(
            "run", lit(run_id)
        )
        if resume:
            interrupted = admission_df.filter(ledger.is_interrupted()).selectExpr(
                "filename", "layout AS listed"
            )
            is_same_layout = nvl("layout", "listed") == col("listed")
            resumable = self.stopped_loads().join(interrupted.distinct(), "filename")
            resumable = resumable.filter(col("in_this_mode") & is_same_layout)
            pending = union_all(
                [pending, resumable.withColumn("layout", col("listed"))]
            )
        loads = collect_loads(pending)
        if len({load.filename for load in loads}) < len(loads):
            raise ValueError("The manifest lists a file name more than once")
        if admitted := [load for load in loads if load.run == run_id]:
            self._note_registrations(admitted)
            self._ledger.replace(ledger.register_loads(ledger_df, admission_df))
        loadid = when(ledger.is_admitted(), col("loadid")).alias("loadid")
        decisions = (
            manifest.select("filename", "layout")
            .join(
                admission_df.select("filename", "decision", loadid), "filename", "left"
            )
            .fillna({"decision": ledger.REJECTED})
        )
        return decisions, loads

    def stopped_loads(self) -> DataFrame:
        """Return unfinished ledger rows with their registrations and an ``in_this_mode`` flag."""
        unfinished = self._ledger.read().filter(col("status").isin(*ledger.UNFINISHED))
        joined = unfinished.join(
            self._warehouse.registrations.read(), ["loadid", "filename"], "left"
        )
        return joined.withColumns(
            {
                "in_this_mode": nvl("mode", lit(self._mode)) == self._mode,
                "prevscandate": nvl2("run", "prevscandate", "scandate"),
            }
        )

    def turns(self, loads: Sequence[Load]) -> DataFrame:
        """Return the loads as a DataFrame, with their position (``turn``) and ``owner``."""
        if (cache_key := tuple(loads)) not in self._turns:
            dtypes = {**schemas.LEDGER, **schemas.REGISTRATIONS}
            schema = {"turn": "int", "owner": "string"} | {
                name: dtypes[name] for name in Load._fields
            }
            rows = (
                (position, load.owner, *load) for position, load in enumerate(loads)
            )
            self._turns[cache_key] = create_local_df(
                self._warehouse.spark, schema, rows
            )
        return self._turns[cache_key]

    def delivered_rows(
        self, layout: Layout, loads: Collection[Load], rundate_col: str, runid: Column
    ) -> DataFrame:
        """Return the loads' report rows with ``loadid``, ``rundate`` and ``runid`` added.

        ``rundate_col`` and ``runid`` are resolved against the DataFrame from :meth:`turns`.
        """
        layout_loads = [load for load in loads if load.layout == layout.name]
        filenames = [load.filename for load in layout_loads] or [""]
        reports = self._reports[layout]
        audit_cols = (
            "filename",
            "loadid",
            col(rundate_col).alias("rundate"),
            runid.alias(RUNID),
        )
        df = reports.filter(col("filename").between(min(filenames), max(filenames)))
        df = df.join(self.turns(layout_loads).select(*audit_cols), "filename")
        if estimate_size_in_bytes(reports) > _ROW_GROUP_BYTES:
            return df
        # An input this small may be read by a single task, and casting costs more than a shuffle.
        # Repartition by row block, so a large load spans tasks and a small one stays in one file.
        block_keys = [F.expr(f"try_cast(rowno AS bigint) div {_ROWS_PER_BLOCK}")]
        num_partitions = self._warehouse.spark.sparkContext.defaultParallelism
        return df.repartition(
            num_partitions, "loadid", *(block_keys if "rowno" in df.columns else ())
        )

    def quarantine(self, loads: Sequence[Load]) -> None:
        """Write the loads' quarantined rows, overwriting those from any earlier attempt."""
        df = None
        if self._set_aside is not None:
            audit_cols = "filename AS filepath", "loadid", f"owner AS {RUNID}"
            df = self._set_aside.join(
                self.turns(loads).selectExpr(*audit_cols), "filepath"
            )
        self._warehouse.quarantine.replace_loads(
            get_load_ids(loads), df, get_load_owners(loads)
        )

    def record(self, loads: Sequence[Load], stage: LoadStage) -> None:
        """Record in the ledger that the loads have completed ``stage``."""
        seconds = int(time.monotonic() - self._started)
        ledger_df = self._ledger.read()
        self._ledger.replace(
            ledger.record_stage(ledger_df, self.turns(loads), stage, seconds)
        )
        log.info("%d loads reached %s after %d s", len(loads), stage.name, seconds)

    def advance(
        self, loads: Sequence[Load], stop_after: LoadStage = LoadStage.COMPLETE
    ) -> None:
        """Run each load's remaining stages, from its ``loadstatus`` through ``stop_after``."""
        none_archived = all(
            LoadStage.of(load.loadstatus) != LoadStage.ARCHIVED for load in loads
        )
        look_ahead = none_archived and stop_after == LoadStage.COMPLETE
        steps = [
            (LoadStage.ADMITTED, self._write_raw, LoadStage.RAW_WRITTEN),
            (
                LoadStage.RAW_WRITTEN,
                partial(self._archive, look_ahead=look_ahead),
                LoadStage.ARCHIVED,
            ),
            (LoadStage.ARCHIVED, self._merge_masters, LoadStage.COMPLETE),
        ]
        visited_stages = set()
        for stage, step, next_stage in steps:
            if stage == stop_after:
                return
            visited_stages.add(stage)
            if pending := [
                load
                for load in loads
                if LoadStage.of(load.loadstatus) in visited_stages
            ]:
                with defaults(self._warehouse.spark):
                    step(pending)
                self.record(pending, next_stage)

    def result(self, files: DataFrame) -> LoadResult:
        """Build the result by joining ledger state and row counts to ``files`` on ``loadid``."""
        schema = {"loadid": "bigint", "table": "string", "key": "string"}
        stored = union_all(
            [create_empty_df(self._warehouse.spark, schema), *self._stored]
        )
        table, row_count = col("table"), col("count")
        aggregations = {
            "archived": F.sum(when(table == "archive", row_count)),
            "quarantined": F.sum(when(table == "quarantine", row_count)),
            "new_asset_rows": F.sum(when(table == "assets", row_count)),
            "new_hosts": count_if(table == "assets"),
            "new_vulns": count_if(table == "vulns"),
        }
        counts = (
            stored.groupBy(*schema)
            .count()
            .groupBy("loadid")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        statuses = self._ledger.read().select("loadid", "status", "loadstatus")
        outcomes = files.join(statuses, "loadid", "left").join(counts, "loadid", "left")
        return LoadResult(
            outcomes.fillna(0, COUNT_COLUMNS), self._unreadable_cells, self._raw_rows
        )

    def tally(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Include stored rows and their distinct keys in the per-load counts of the result."""
        key_cols = [col(key).cast("string").alias("key")] if key else []
        self._stored.append(df.select("loadid", lit(table).alias("table"), *key_cols))

    def _note_registrations(self, loads: Sequence[Load]) -> None:
        table = self._warehouse.registrations
        updates = (
            self.turns(loads).withColumn("mode", lit(self._mode)).select(*table.columns)
        )
        unchanged = table.read().join(updates, "loadid", "left_anti")
        table.replace(coalesce_if_small(unchanged.unionByName(updates)))

    def _by_layout(self, loads: Sequence[Load]) -> dict[Layout, list[Load]]:
        layouts = {
            layout.name: layout for layout in (*self._warehouse.layouts, *self._reports)
        }
        grouped = defaultdict(list)
        for load in loads:
            grouped[layouts[load.layout]].append(load)
        return grouped

    def _write_raw(self, loads: Sequence[Load]) -> None:
        grouped = self._by_layout(loads)

        def write(layout: Layout) -> None:
            report_df = self.delivered_rows(layout, loads, "rundate", col("owner"))
            findings = cast_with_error_count(report_df, layout, "_lost")
            observation = Observation()
            raw = self._warehouse.raw(layout)
            findings = findings.observe(observation, F.sum("_lost").alias("cells"))
            findings = findings.select(*layout.finding_columns, RUNID)
            raw.replace_loads(
                get_load_ids(grouped[layout]), findings, get_load_owners(loads)
            )
            cast_errors = self._unreadable_cells[layout.name] = observation.get["cells"]
            row_count = self._raw_rows[layout.name] = raw.count()
            log.info(
                "%s: %d unreadable cells; %d raw rows in all",
                layout.name,
                cast_errors,
                row_count,
            )

        writes = [
            partial(self.quarantine, loads),
            *(partial(write, layout) for layout in grouped),
        ]
        run_concurrently(self._warehouse.spark, call, writes)

    def _archive(self, loads: Sequence[Load], look_ahead: bool) -> None:
        """Copy raw rows to the archive, precomputing new master rows in parallel if ``look_ahead``.

        Use ``look_ahead`` only if exactly these loads will be merged together, since which rows
        are new depends on the whole batch.
        """
        warehouse = self._warehouse
        grouped = self._by_layout(loads)
        owners = get_load_owners(loads)

        def copy_to_archive(layout: Layout) -> None:
            load_ids = get_load_ids(grouped[layout])
            raw = warehouse.raw(layout)
            raw_df = raw.read_parts(raw.parts_of(load_ids, owners))
            warehouse.archive(layout).replace_loads(load_ids, raw_df, owners)

        def find_new_rows(layout: Layout, master: Master) -> None:
            raw_df = warehouse.raw(layout).read(get_load_ids(grouped[layout]), owners)
            new_rows = self._new_rows(raw_df, layout, master, loads)
            self._found_ahead[layout.name, master.name, tuple(loads)] = new_rows

        jobs = [partial(copy_to_archive, layout) for layout in grouped]
        if look_ahead:
            jobs += [
                partial(find_new_rows, layout, master)
                for layout in grouped
                for master in layout.masters
            ]
        run_concurrently(warehouse.spark, call, jobs)

    def _new_rows(
        self, findings: DataFrame, layout: Layout, master: Master, loads: Sequence[Load]
    ) -> DataFrame:
        existing_keys = self._warehouse.master(layout, master).keys()
        load_order = self.turns(loads).select("loadid", "turn", "rundate")
        return materialize(
            masters.new_rows(findings, existing_keys, master, load_order), "added"
        )

    def _merge_masters(self, loads: Sequence[Load]) -> None:
        warehouse = self._warehouse
        owners = get_load_owners(loads)
        ledger_df = self._ledger.read()
        findings = {
            layout: warehouse.archive(layout).read(get_load_ids(layout_loads), owners)
            for layout, layout_loads in self._by_layout(loads).items()
        }
        loads_df = self.turns(loads)
        merge_id = hashlib.sha256(
            repr([(x.loadid, x.run) for x in loads]).encode()
        ).hexdigest()

        def merge(target: tuple[Layout, Master]) -> None:
            layout, master = target
            table = warehouse.master(layout, master)
            positions = [
                i for i, load in enumerate(loads) if load.layout == layout.name
            ]
            new_rows = self._found_ahead.pop(
                (layout.name, master.name, tuple(loads)), None
            )
            if new_rows is None:
                new_rows = self._new_rows(findings[layout], layout, master, loads)
            # On a retry, the table may already contain this merge, including the reloaded rows.
            is_reload = col("status").isin(*ledger.RELOAD_STATUSES) & lit(
                table.label != merge_id
            )
            load_order = loads_df.withColumn("is_reload", is_reload)
            table.update_new_rows(
                lambda df: masters.merge_loads(
                    df, new_rows, ledger_df, load_order, positions
                ),
                merge_id,
            )
            self.tally(master.name, new_rows, master.key)

        targets = [(layout, master) for layout in findings for master in layout.masters]
        run_concurrently(warehouse.spark, merge, targets)
        self.tally("quarantine", warehouse.quarantine.read(get_load_ids(loads), owners))
        for archived in findings.values():
            self.tally("archive", archived)
