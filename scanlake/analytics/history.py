"""Track how findings open and close across scans.

Scans are ordered by scan date, never by load order. Windows run over one row per host and scan
date, so partition size is bounded by the size of the ledger rather than by a host's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_set,
    count,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from scanlake.functions.text import null_to_empty_array
from scanlake.functions.times import SECONDS_PER_DAY, exact_seconds_between
from scanlake.operators.findings import (
    FINDING_KEY,
    STATUS_FIXED,
    SEVERE_THRESHOLD,
    aggregate_host_scans,
    open_qid,
    get_scanned_rows,
)
from scanlake.operators.frames import skew_safe_join
from scanlake.operators.ordering import add_running_sums
from scanlake.scratch import checkpoint, materialize


def host_scan_window() -> WindowSpec:
    return Window.partitionBy("ip").orderBy("scandate")


def get_latest_findings(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest record for each finding, with its first scan date and scan count."""
    sort_key = struct("scandate", "loadid", "lastdetected", "vulnstatus", "severity")
    return (
        get_scanned_rows(archive, ledger)
        .filter(isnotnull("qid"))
        .groupBy(*FINDING_KEY)
        .agg(F.max(sort_key).alias("latest"), collect_set("scandate").alias("dates"))
        .select(
            *FINDING_KEY,
            "latest.*",
            array_min("dates").alias("first_scandate"),
            size("dates").cast("bigint").alias("scans"),
        )
    )


def compute_scan_delta(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count vulnerabilities opened, closed and still open between consecutive scans of a host."""
    scans = aggregate_host_scans(archive, ledger).withColumns(
        {
            "previous_scandate": lag("scandate").over(host_scan_window()),
            "before": null_to_empty_array(lag("open").over(host_scan_window())),
        }
    )
    persisting = size(array_intersect("open", "before")).cast("bigint")
    return scans.select(
        "ip",
        "scandate",
        "previous_scandate",
        (size("open") - persisting).alias("opened"),
        (size("before") - persisting).alias("closed"),
        persisting.alias("persisting"),
    )


def compute_finding_episodes(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per run of consecutive host scans in which a vulnerability was open."""
    detections = (
        aggregate_host_scans(archive, ledger)
        .withColumns(
            {
                "scanno": row_number().over(host_scan_window()),
                "next_scandate": lead("scandate").over(host_scan_window()),
            }
        )
        .select(
            "ip", "scandate", "scanno", "next_scandate", explode("open").alias("qid")
        )
    )
    host_vuln_window = Window.partitionBy("ip", "qid")
    # Gaps and islands: the running count of scans without the vulnerability identifies each run.
    island_id = col("scanno") - row_number().over(host_vuln_window.orderBy("scanno"))
    return (
        detections.withColumn("misses", island_id)
        .groupBy("ip", "qid", "misses")
        .agg(
            F.min("scandate").alias("first_open"),
            F.max("scandate").alias("last_open"),
            count("*").alias("scans"),
            max_by("next_scandate", "scanno").alias("closed_at"),
        )
        .withColumn("episode", row_number().over(host_vuln_window.orderBy("misses")))
        .select("ip", "qid", "episode", "first_open", "last_open", "scans", "closed_at")
    )


def compute_backlog_trend(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return total open vulnerabilities per scan date, using each host's latest scan at that date.

    To avoid forward-filling hosts to every later date, each scan contributes only its delta from
    the host's previous scan. The deltas are then cumulatively summed over one row per date.
    """
    severe_qids = collect_set(
        when(col("severity") >= SEVERE_THRESHOLD, open_qid())
    ).alias("severe")
    metrics = {
        "known_hosts": lit(1),
        "open_vulns": size("open"),
        "severe_vulns": size("severe"),
    }
    deltas = {
        name: col(name) - lag(name, default=0).over(host_scan_window())
        for name in metrics
    }
    cumulative_window = Window.orderBy("scandate")
    return (
        aggregate_host_scans(archive, ledger, severe_qids)
        .withColumns(metrics)
        .withColumns(deltas)
        .groupBy("scandate")
        .agg(
            count("*").alias("scanned_hosts"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in metrics})
    )


def compute_time_to_fix(archive: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to fix, per team and severity.

    The percentiles are exact. They use cumulative counts over the distinct durations, bucketed by
    whole day, so a team's fixes never have to fit in a single partition.
    """
    seconds = exact_seconds_between("firstdetected", "datelastfixed")
    durations = checkpoint(
        archive.filter((col("vulnstatus") == STATUS_FIXED) & (seconds >= 0))
        .select("team", "severity", *FINDING_KEY, "firstdetected", "datelastfixed")
        .distinct()
        .groupBy(struct("team", "severity").alias("group"), seconds.alias("seconds"))
        .count()
        .withColumn("days", col("seconds").cast("double") / SECONDS_PER_DAY)
        .withColumn("whole_days", floor("days"))
    )
    totals = materialize(
        durations.groupBy("group").agg(F.sum("count").alias("fixes")), "fix_counts"
    )
    with_totals = skew_safe_join(durations, totals, ["group"], ["seconds"])
    ranked = add_running_sums(
        with_totals, ["group"], "whole_days", "seconds", rank=col("count")
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("fixes") * percent, col("days")))

    total_seconds = F.sum(col("seconds") * col("count")).cast("double")
    return ranked.groupBy("group.team", "group.severity", "fixes").agg(
        (total_seconds / col("fixes") / SECONDS_PER_DAY).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
