"""Load, check and split scan reports, publish inventories and query a warehouse."""

from __future__ import annotations

import argparse
import json
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scanlake import schemas
from scanlake.analytics import audit
from scanlake.functions.times import date_format_to_regex
from scanlake.layouts import QID, R7, Layout, to_snapshot_layout
from scanlake.operators.frames import conform_to_schema, union_all
from scanlake.plans import (
    csv_loading,
    exports,
    inventory,
    maintenance,
    migration,
    publishing,
)
from scanlake.session import build_session
from scanlake.sources.csv_reports import read_report_folder
from scanlake.sources.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_INVENTORY_WRITERS = {
    "text": inventory.write_report,
    "json": inventory.write_tree,
    "csv": inventory.write_sorted,
}


def validate(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Say for each report under qid/, r7/ and snapshot/ whether it could be loaded."""
    qid, r7 = _layouts(given)
    return read_report_folder(
        spark, given.reports, [qid, r7, to_snapshot_layout(qid)]
    ).checks()


def date_formats(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Say which format each report's date columns appear to have, and where that is ambiguous."""
    qid, r7 = _layouts(given)
    layouts = [qid, r7, to_snapshot_layout(qid)]
    return union_all(
        map(read_report_folder(spark, given.reports, layouts).date_formats, layouts)
    )


def load(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load the new reports under qid/ and r7/."""
    warehouse = _warehouse(spark, given)
    return csv_loading.load_folder(
        warehouse, given.reports, given.run_time, given.reload
    ).files


def load_manifest(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load the reports that a manifest CSV lists."""
    manifest = _read_manifest(spark, given.manifest)
    return csv_loading.load_listed_files(_warehouse(spark, given), manifest).files


def load_snapshots(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load the new reports under snapshot/, rotating the current table into the previous one."""
    return csv_loading.load_snapshot_folder(
        _warehouse(spark, given),
        given.reports,
        given.run_time,
        given.reload,
        given.resume,
    )


def resume(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Finish the stopped loads of reports under qid/ and r7/."""
    return csv_loading.resume_folder(_warehouse(spark, given), given.reports).files


def migrate(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Load the scans that a snapshot store holds and the warehouse's archive lacks."""
    store = Warehouse(spark, given.store, _layouts(given))
    warehouse = _warehouse(spark, given)
    return migration.migrate_snapshots(
        store, warehouse, given.run_time, store.layouts[0]
    ).files


def publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Upsert host names and vulnerability titles from the QID reports that a manifest lists."""
    manifest = _read_manifest(spark, given.manifest)
    publishing.publish_lookups(_warehouse(spark, given), manifest)


def reconcile(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Compare the ledger with what the QID archive and masters hold."""
    warehouse = _warehouse(spark, given)
    tables = (
        warehouse.ledger,
        warehouse.archive(QID),
        warehouse.assets(QID),
        warehouse.vulns(QID),
    )
    return audit.reconcile_loads(*(table.read() for table in tables))


def expire(spark: SparkSession, given: argparse.Namespace) -> None:
    """Drop the loads that are past retention from the archives."""
    warehouse = _warehouse(spark, given)
    for layout in warehouse.layouts:
        maintenance.expire_loads(warehouse, layout, given.days)


def purge_snapshots(spark: SparkSession, given: argparse.Namespace) -> None:
    """Delete the previous snapshots of one run date."""
    warehouse = _warehouse(spark, given)
    maintenance.purge_snapshots(warehouse, given.rundate, warehouse.layouts[0])


def sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run SQL over the warehouse's tables."""
    return _warehouse(spark, given).sql(given.text, given.parameters)


def split(spark: SparkSession, given: argparse.Namespace) -> None:
    """Split CSV files into numbered pieces."""
    shape = given.rows, given.template, given.headers, given.delimiter
    exports.split_csv(spark, given.source, given.target, *shape)


def write_inventory(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write an inventory CSV as indented text, nested JSON or sorted CSV."""
    _INVENTORY_WRITERS[given.format](spark, given.source, given.target)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scanlake", description=__doc__)
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=1000, metavar="ROWS", help="most rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for positional in positionals:
            options.add_argument(positional)
        if {"reports", "warehouse"}.intersection(positionals):
            _add_format_options(options)
        return options

    add(validate, "reports")
    add(date_formats, "reports")
    for command in (load, load_snapshots):
        options = add(command, "reports", "warehouse")
        options.add_argument(
            "--run-time", type=datetime.fromisoformat, default=datetime.now()
        )
        options.add_argument(
            "--reload", action="store_true", help="replace completed loads too"
        )
        if command is load_snapshots:
            options.add_argument(
                "--resume", action="store_true", help="finish stopped loads too"
            )
    add(load_manifest, "manifest", "warehouse")
    add(resume, "reports", "warehouse")
    options = add(migrate, "store", "warehouse")
    options.add_argument(
        "--run-time", type=datetime.fromisoformat, default=datetime.now()
    )
    add(publish, "manifest", "warehouse")
    add(reconcile, "warehouse")
    add(expire, "warehouse").add_argument(
        "--days", type=int, default=maintenance.RETENTION_DAYS
    )
    add(purge_snapshots, "warehouse").add_argument(
        "rundate", type=datetime.fromisoformat
    )
    add(sql, "warehouse", "text").add_argument(
        "--parameters",
        type=json.loads,
        help="a JSON object with the values of the :name markers",
    )
    options = add(split, "source", "target")
    options.add_argument(
        "--rows", type=int, default=exports.ROW_LIMIT, help="records per piece"
    )
    options.add_argument(
        "--template", default=exports.NAME_TEMPLATE, help="name of a piece"
    )
    options.add_argument(
        "--headers", action=argparse.BooleanOptionalAction, default=True
    )
    options.add_argument("--delimiter", default=",")
    options = add(write_inventory, "source", "target")
    options.add_argument("--format", choices=_INVENTORY_WRITERS, default="text")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print its first rows as JSON lines unless they are to be saved."""
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scanlake").setLevel(logging.INFO)
    result = given.command(build_session(), given)
    if result is None:
        return
    if given.save:
        result.write.parquet(given.save)
        return
    rows = result.take(given.show + 1)
    for row in rows[: given.show]:
        print(json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False))
    if len(rows) > given.show:
        print("There are more rows; use --save to get them all.", file=sys.stderr)


def _add_format_options(options: argparse.ArgumentParser) -> None:
    def column(text: str) -> tuple[str, ...]:
        if not (parts := re.fullmatch(r"(qid|r7)\.([\w ]+)=(.+)", text)):
            raise ValueError(text)
        return parts.groups()

    def date_format(text: str) -> str:
        date_format_to_regex(text)
        return text

    repeatable = partial(options.add_argument, action="append", default=[])
    repeatable(
        "--column",
        type=column,
        help="a further report column, as in r7.serviceport=int",
    )
    repeatable(
        "--date-format",
        type=date_format,
        help="a further date format, as in dd.MM.yyyy",
    )
    options.add_argument(
        "--infer-dates", action="store_true", help="infer formats file by file"
    )


def _layouts(given: argparse.Namespace) -> list[Layout]:
    return [
        layout.with_date_formats(*given.date_format)
        .with_inferred_dates(given.infer_dates)
        .with_columns(
            **{name: kind for owner, name, kind in given.column if owner == layout.name}
        )
        for layout in (QID, R7)
    ]


def _warehouse(spark: SparkSession, given: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, given.warehouse, _layouts(given))


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(
        spark.read.csv(path, header=True, escape='"'), schemas.MANIFEST
    )
