"""Publishing key-value lookup tables from QID reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scanlake.layouts import QID
from scanlake.operators.lookups import LOOKUPS, LookupSpec, build_lookup_items
from scanlake.session import run_concurrently
from scanlake.sources.csv_reports import read_listed_reports
from scanlake.sources.warehouse import Warehouse


def publish_lookups(
    warehouse: Warehouse, manifest: DataFrame, reports: DataFrame | None = None
) -> None:
    """Upsert the host names and vulnerability titles from the manifest's QID files.

    If ``reports`` is omitted, the files are read as CSV from the manifest's directories. Lookup
    tables are created if missing and stay readable during the upsert. Publishing is idempotent.
    """
    manifest = manifest.filter(col("layout") == QID.name)
    if reports is None:
        files = read_listed_reports(manifest, QID)
        files.report_refusals()
        reports = files.cells(QID)

    def publish(lookup: LookupSpec) -> None:
        warehouse.lookup(lookup).upsert(build_lookup_items(reports, manifest, lookup))

    run_concurrently(warehouse.spark, publish, LOOKUPS)
