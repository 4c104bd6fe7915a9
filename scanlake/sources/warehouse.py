"""Access to the tables stored in a warehouse folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scanlake import schemas
from scanlake.layouts import QID, R7, RUNID, Layout, Master
from scanlake.operators.lookups import LOOKUPS, LookupSpec
from scanlake.session import rebind_to_session, clone_session
from scanlake.sources.keyed_tables import KeyedTable
from scanlake.sources.load_tables import LoadTable
from scanlake.sources.master_tables import MasterTable
from scanlake.sources.tables import Table

ADOPTED = "adopted"
"""Prefix of the ``runid`` assigned to a snapshot of unknown origin when it is rotated."""


class Warehouse:
    """Catalog of the shared load ledger, per-layout findings and master tables, and lookup tables.

    Tables are created on first write. ``layouts`` lists the layouts that are loaded
    incrementally; pass an extended layout to store additional report columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, layouts: Sequence[Layout] = (QID, R7)
    ):
        self.spark = spark
        self.path = str(path)
        self.layouts = tuple(layouts)

    @property
    def ledger(self) -> Table:
        """One row per load, recording the last stage it is known to have completed."""
        return Table(self.spark, f"{self.path}/ledger", schemas.LEDGER)

    @property
    def registrations(self) -> Table:
        """Metadata needed, besides the ledger, to resume an interrupted load: layout, mode and run."""
        return Table(self.spark, f"{self.path}/registrations", schemas.REGISTRATIONS)

    @property
    def quarantine(self) -> LoadTable:
        """Records rejected from loaded files, with their original text."""
        columns = {**schemas.QUARANTINE, "loadid": "bigint"}
        return LoadTable(self.spark, f"{self.path}/quarantine", columns)

    def raw(self, layout: Layout) -> LoadTable:
        return self._findings(layout, "raw")

    def archive(self, layout: Layout) -> LoadTable:
        return self._findings(layout, "archive")

    def current_snapshot(self, layout: Layout) -> LoadTable:
        return self._findings(layout, "current")

    def previous_snapshots(self, layout: Layout) -> LoadTable:
        return self._findings(layout, "previous")

    def master(self, layout: Layout, master: Master) -> MasterTable:
        path = f"{self.path}/{layout.name}/{master.name}"
        return MasterTable(self.spark, path, layout.master_columns(master))

    def assets(self, layout: Layout) -> MasterTable:
        return self.master(layout, layout.assets)

    def vulns(self, layout: Layout) -> MasterTable:
        return self.master(layout, layout.vulns)

    def lookup(self, spec: LookupSpec) -> KeyedTable:
        path = f"{self.path}/lookups/{spec.table}"
        return KeyedTable(self.spark, path, spec.columns, [spec.key])

    def adoption_run(self, layout: Layout) -> str:
        """Return the ``runid`` assigned during rotation to current snapshot rows that have none."""
        return f"{ADOPTED}{self.current_snapshot(layout).version().number}"

    def read_previous(self, layout: Layout) -> DataFrame:
        """Read previous snapshots, excluding rows an interrupted rotation left in the current one."""
        previous_table = self.previous_snapshots(layout)
        adopted_runid = self.adoption_run(layout)
        current_table = self.current_snapshot(layout)
        current_partitions = {
            partition for partition in current_table.stored_parts() if partition.runid
        }
        current_partitions |= {
            partition
            for partition in previous_table.stored_parts()
            if partition.runid == adopted_runid
        }
        return previous_table.read_parts(without=current_partitions).drop(RUNID)

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Map each table's SQL name to a function that reads it."""

        def make_reader(get_table: Callable, *args: object) -> Callable[[], DataFrame]:
            return lambda: get_table(*args).read()

        readers = {
            "ledger": make_reader(lambda: self.ledger),
            "quarantine": make_reader(lambda: self.quarantine),
            **{spec.table: make_reader(self.lookup, spec) for spec in LOOKUPS},
        }
        for layout in self.layouts:
            layout_readers = {
                "raw": make_reader(self.raw, layout),
                "archive": make_reader(self.archive, layout),
                "assets": make_reader(self.assets, layout),
                "vulns": make_reader(self.vulns, layout),
                "current": make_reader(self.current_snapshot, layout),
                "previous": partial(self.read_previous, layout),
            }
            readers |= {
                f"{layout.name}_{name}": read for name, read in layout_readers.items()
            }
        return readers

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run Spark SQL against the warehouse, reading only the tables that the query references.

        Tables are registered as temp views in a cloned session, where the caller's views and
        functions can be used but not modified. ``parameters`` are bound to ``:name`` markers and
        are never interpolated into the SQL text.
        """
        query_session = clone_session(self.spark)
        referenced_tables = _get_referenced_tables(self.spark, query)
        for name, read in self.readers().items():
            if referenced_tables is None or name.lower() in referenced_tables:
                rebind_to_session(query_session, read()).createOrReplaceTempView(name)
        return rebind_to_session(
            self.spark, query_session.sql(query, args=dict(parameters or {}))
        )

    def _findings(self, layout: Layout, name: str) -> LoadTable:
        return LoadTable(
            self.spark, f"{self.path}/{layout.name}/{name}", layout.finding_columns
        )


def _get_referenced_tables(spark: SparkSession, statement: str) -> set[str] | None:
    """Return the unqualified table names in the parsed plan, or None if unknown (e.g. ``IDENTIFIER``)."""
    plan = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlan(statement)
        .treeString()
    )
    if re.search(
        r"PlanWithUnresolvedIdentifier|^\W*(ExplainCommand|CompoundBody)", plan
    ):
        return None
    return set(re.findall(r"unresolved(?:relation|table\w*) \[(\w+)\]", plan.lower()))
