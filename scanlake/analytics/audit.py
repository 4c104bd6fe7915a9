"""Reconciliation checks across the ledger, archive, master tables and incoming report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scanlake.functions.text import blanks_to_null, is_non_empty
from scanlake.functions.times import format_elapsed
from scanlake.layouts import Layout
from scanlake.operators.findings import FINDING_KEY
from scanlake.operators.frames import compare_counts_by_key, union_all
from scanlake.operators.ledger import COMPLETED
from scanlake.operators.reports import filter_nonempty_files


def count_rows_per_load(findings: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``loadid``."""
    return findings.groupBy("loadid").agg(count("*").alias("row_count"))


def compute_load_throughput(ledger: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each load's row count, duration, throughput and cumulative row count."""
    row_count = zeroifnull("row_count")
    seconds = col("timetaken")
    # An unpartitioned window is safe here: the input has one row per load, not per finding.
    cumulative_window = Window.orderBy("loadid")
    return ledger.join(count_rows_per_load(archive), "loadid", "left").select(
        "loadid",
        row_count.alias("row_count"),
        F.sum(row_count).over(cumulative_window).alias("running_rows"),
        format_elapsed(seconds).alias("elapsed"),
        format_elapsed(seconds, separator="").alias("elapsed_digits"),
        when(seconds > 0, row_count / seconds).alias("rows_per_second"),
    )


def reconcile_loads(
    ledger: DataFrame, archive: DataFrame, assets: DataFrame, vulns: DataFrame
) -> DataFrame:
    """Return each table's row count per load id, with a verdict on consistency with the ledger."""
    tables = {"archive_rows": archive, "asset_rows": assets, "vuln_rows": vulns}
    loads = ledger.withColumn(
        "registrations", count("*").over(Window.partitionBy("filename"))
    )
    verdict = (
        when(isnull("loadid"), "NO_LOADID")
        .when(isnull("registrations"), "ORPHAN")
        .when(col("status") != COMPLETED, "UNFINISHED")
        .when(col("registrations") > 1, "REGISTERED_TWICE")
        .when(col("archive_rows") == 0, "NO_ROWS")
        .otherwise("OK")
    )
    return (
        loads.join(compare_counts_by_key(["loadid"], **tables), "loadid", "full")
        .fillna(0, list(tables))
        .select("loadid", "status", *tables, verdict.alias("verdict"))
    )


def check_master_integrity(
    ledger: DataFrame, archive: DataFrame, assets: DataFrame, vulns: DataFrame
) -> DataFrame:
    """Keys that completed loads failed to register, or that a master holds more than once."""
    completed_rows = archive.join(
        ledger.filter(col("status") == COMPLETED), "loadid", "left_semi"
    )
    return union_all(
        [
            _find_key_violations(
                "assets", assets, completed_rows, "ip", ["dns", "os", "trackingmethod"]
            ),
            _find_key_violations(
                "vulns",
                vulns,
                completed_rows,
                "qid",
                ["title", "vulnstatus", "severity"],
            ),
        ]
    )


def _find_key_violations(
    master_name: str,
    master: DataFrame,
    completed_rows: DataFrame,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    master_counts = master.groupBy(key).agg(
        count("*").alias("master_rows"),
        count_distinct(struct(*attributes)).alias("variants"),
    )
    load_counts = completed_rows.groupBy(key).agg(
        count_distinct("loadid").alias("loads")
    )
    violation = (
        when(isnull("master_rows"), "MISSING")
        .when(col("variants") > 1, "CONFLICTING")
        .when(col("master_rows") > 1, "REPEATED")
    )
    return (
        master_counts.join(load_counts, key, "full")
        .select(
            lit(master_name).alias("master"),
            col(key).cast("string").alias("itemkey"),
            violation.alias("problem"),
            *(
                zeroifnull(name).alias(name)
                for name in ("master_rows", "variants", "loads")
            ),
        )
        .filter(is_non_empty("itemkey") & isnotnull("problem"))
    )


def find_duplicate_files(reports: DataFrame, layout: Layout) -> DataFrame:
    """Return, for each file, the smallest file name with identical rows and the number of copies.

    A file's fingerprint is its row count plus the sums of two independent 64-bit row hashes. The
    sums ignore row order but count duplicate rows, and only one row per file and task is shuffled.
    """
    data_cols = list(layout.columns)
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = [isnull(name) for name in data_cols]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *data_cols, *null_flags).cast("decimal(28, 0)"))
        for seed in (1, 2)
    ]
    fingerprint_window = Window.partitionBy("row_count", "fingerprint")
    return (
        reports.groupBy("filename")
        .agg(count("*").alias("row_count"), array(*hash_sums).alias("fingerprint"))
        .select(
            "filename",
            "row_count",
            F.min("filename").over(fingerprint_window).alias("original"),
            count("*").over(fingerprint_window).alias("copies"),
        )
    )


def preview_reload(
    ledger: DataFrame, archive: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the findings whose row count would change if the completed loads were reloaded."""
    key_cols = ["loadid", *FINDING_KEY, "vulnstatus", "severity"]
    completed_loads = ledger.filter(col("status") == COMPLETED).select(
        "loadid", "filename"
    )
    archived = archive.join(
        filter_nonempty_files(completed_loads, reports), "loadid", "left_semi"
    )
    incoming = reports.join(completed_loads, "filename")
    counts = compare_counts_by_key(
        key_cols,
        archived=blanks_to_null(archived.select(*key_cols)),
        delivered=blanks_to_null(incoming.select(*key_cols)),
    )
    change_type = (
        when(col("archived") == 0, "ADDED")
        .when(col("delivered") == 0, "REMOVED")
        .otherwise("RECOUNTED")
    )
    return counts.filter(col("archived") != col("delivered")).withColumn(
        "change", change_type
    )
