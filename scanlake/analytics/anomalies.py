"""Anomaly detection for host scans, based on each host's own history and its peer group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    isnotnull,
    last,
    lit,
    percentile_approx,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from scanlake.analytics.history import host_scan_window
from scanlake.functions.text import cast_to_string
from scanlake.operators.findings import aggregate_host_scans
from scanlake.scratch import checkpoint

THRESHOLD = 3.0

# Weight of the scan-wide prior in a per-OS baseline, as an equivalent number of peer hosts.
_PRIOR_WEIGHT_PER_SCAN = 2
# Lower bound on the spread. Without it, any change on a stable host would be flagged.
_MIN_SPREAD = 0.1
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def detect_anomalous_host_scans(
    archive: DataFrame, ledger: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return host scans that are outliers against both the host's other scans and its peers.

    Each scan is compared with the host's previous two non-empty scans. A vulnerability has
    ``vanished`` if it was open in both and is no longer reported, not even as fixed. It has
    ``appeared`` if it is open now and was open in neither. The change ratio is the fraction of the
    host's vulnerabilities that vanished or appeared. ``own_score`` is its z-score against the
    host's other scans. ``peer_score`` is its robust z-score against hosts with the same OS in the
    same scan, so a new check or a patch day that affects all of them is not flagged. The fewer
    peers a host has, the more the peer baseline shrinks toward the scan-wide baseline.

    ``verdict`` is FINDINGS_LOST, which suggests a failed scan, FINDINGS_GAINED, which suggests new
    software, or FINDINGS_REPLACED, which suggests a rebuilt host or a reassigned IP address.
    """
    changes = checkpoint(_compute_scan_changes(archive, ledger))
    quartiles = percentile_approx("change", [0.25, 0.5, 0.75])
    os_stats = changes.groupBy("scandate", "os").agg(
        quartiles.alias("of_system"), (count("*") - 1).alias("peers")
    )
    scan_stats = changes.groupBy("scandate").agg(quartiles.alias("of_scan"))
    weight = col("peers") / (col("peers") + _PRIOR_WEIGHT_PER_SCAN)
    baseline = zip_with(
        "of_system",
        "of_scan",
        lambda os_q, scan_q: weight * os_q + (1 - weight) * scan_q,
    )
    vanished = col("vanished")
    appeared = col("appeared")
    verdict = (
        when(vanished > 3 * appeared, "FINDINGS_LOST")
        .when(appeared > 3 * vanished, "FINDINGS_GAINED")
        .otherwise("FINDINGS_REPLACED")
    )
    return (
        changes.filter(col("own_score") >= threshold)
        .join(scan_stats, "scandate")
        .join(os_stats, ["scandate", "os"], "left")
        .withColumn(
            "peer_score",
            _score(baseline[1], (baseline[2] - baseline[0]) / _IQR_PER_STDDEV),
        )
        .filter(col("peer_score") >= threshold)
        .select(*changes.drop("change").columns, "peer_score", verdict.alias("verdict"))
    )


def _score(center: Column, spread: Column) -> Column:
    return (col("change") - zeroifnull(center)) / greatest(spread, lit(_MIN_SPREAD))


def _compute_scan_changes(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute ``change`` and ``own_score`` for each host scan with an earlier non-empty scan."""

    def get_previous_nonempty_scan_value(col_name: str) -> Column:
        prior_scans = host_scan_window().rowsBetween(Window.unboundedPreceding, -1)
        return last(when(size("listed") > 0, col(col_name)), ignorenulls=True).over(
            prior_scans
        )

    listed_qids = collect_set("qid").alias("listed")
    host_os = F.max(cast_to_string("os")).alias("os")
    open_in_both = array_intersect("last", "before")
    open_in_either = array_union("last", "before")
    scans = (
        aggregate_host_scans(archive, ledger, listed_qids, host_os)
        .withColumns(
            {
                "last": get_previous_nonempty_scan_value("open"),
                "compared_with": get_previous_nonempty_scan_value("scandate"),
            }
        )
        .withColumn(
            "before", coalesce(get_previous_nonempty_scan_value("last"), "last")
        )
        .select(
            "ip",
            "scandate",
            "compared_with",
            "os",
            size("open").alias("open_vulns"),
            size(array_except(open_in_both, "listed")).alias("vanished"),
            size(array_except("open", open_in_either)).alias("appeared"),
        )
    )
    vanished = col("vanished")
    change_ratio = (vanished + col("appeared")) / (col("open_vulns") + vanished + 1)

    def leave_one_out_mean(value: Column) -> Column:
        host_window = Window.partitionBy("ip")
        return try_divide(
            F.sum(value).over(host_window) - value, count("*").over(host_window) - 1
        )

    mean = leave_one_out_mean(col("change"))
    stddev = sqrt(F.abs(leave_one_out_mean(col("change") ** 2) - mean**2))
    return (
        scans.filter(isnotnull("compared_with"))
        .withColumn("change", change_ratio)
        .withColumn("own_score", _score(mean, stddev))
    )
