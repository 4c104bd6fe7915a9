"""Views of the QID archive shared by the reports.

Each view first deduplicates the archive, which allows partial aggregation before the shuffle. The
data per host is then bounded by the scanner's catalog of checks and the number of scans,
regardless of how many rows the host has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnotnull,
    sort_array,
    when,
)

from scanlake.functions.text import is_non_empty
from scanlake.operators.frames import skew_safe_join
from scanlake.operators.ledger import get_completed_scans
from scanlake.scratch import materialize

FINDING_KEY = ("ip", "qid", "port", "protocol")
STATUS_FIXED = "Fixed"
SEVERE_THRESHOLD = 4


def open_qid() -> Column:
    """Return the row's ``qid``, or null if its status is Fixed."""
    return when(~col("vulnstatus").eqNullSafe(STATUS_FIXED), col("qid"))


def get_latest_rows(
    archive: DataFrame, *columns: Column | str, host: str = "ip"
) -> DataFrame:
    """Return distinct ``host``, ``columns`` and ``loadid`` rows for each host's highest load id."""
    valid_df = archive.filter(is_non_empty(host) & isnotnull("loadid"))
    latest_loads = materialize(
        valid_df.groupBy(host).agg(F.max("loadid").alias("loadid")), "last_loads"
    )
    selected_df = valid_df.select(host, *columns, "loadid")
    latest_df = skew_safe_join(
        selected_df, latest_loads, [host, "loadid"], selected_df.columns, "left_semi"
    )
    return latest_df.select(*selected_df.columns).distinct()


def get_open_findings(archive: DataFrame, *columns: str) -> DataFrame:
    """Return distinct open findings (``ip``, ``qid``, ``columns``) at each host's highest load id."""
    return get_latest_rows(archive, open_qid().alias("qid"), *columns).filter(
        isnotnull("qid")
    )


def get_scanned_rows(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return rows from completed loads that have an ``ip``, with the load's ``scandate``."""
    return archive.filter(is_non_empty("ip")).join(
        get_completed_scans(ledger), "loadid"
    )


def aggregate_host_scans(
    archive: DataFrame, ledger: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return one row per (ip, scandate) with the set of ``open`` qids and any ``agg_exprs``."""
    grouped_scans = get_scanned_rows(archive, ledger).groupBy("ip", "scandate")
    return grouped_scans.agg(collect_set(open_qid()).alias("open"), *agg_exprs)


def get_host_vuln_pairs(archive: DataFrame) -> DataFrame:
    """Return the distinct (ip, qid) pairs across all loads and statuses."""
    return (
        archive.filter(is_non_empty("ip") & isnotnull("qid"))
        .select("ip", "qid")
        .distinct()
    )


def build_host_profiles(host_vuln_pairs: DataFrame) -> DataFrame:
    """Group the output of :func:`get_host_vuln_pairs` by ``ip`` into sorted ``qids`` arrays."""
    return host_vuln_pairs.groupBy("ip").agg(
        sort_array(collect_list("qid")).alias("qids")
    )
