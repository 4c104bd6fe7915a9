"""Queries on finding history and currently open findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.analytics import anomalies, exposure, history, patching
from scanlake.queries.sql_fragments import LATEST_CTE, SCANNED_CTE
from scanlake.scratch import scratch_path
from scanlake.sources.dataset import Dataset
from scanlake.sources.tables import Table


def latest_findings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Overwrite the latest findings table with each finding's most recently scanned state."""
    dataset = Dataset(spark, data_dir)
    latest = history.get_latest_findings(dataset["qid_archive"], dataset["load_ledger"])
    path = path or scratch_path(spark, "latest_findings")
    return Table(spark, path, dict(latest.dtypes)).replace(latest)


LATEST_FINDINGS_SQL = f"""
WITH {SCANNED_CTE}
SELECT ip, qid, port, protocol, scandate, loadid, lastdetected, vulnstatus, severity,
    min(scandate) OVER w AS first_scandate, count(DISTINCT scandate) OVER w AS scans
FROM scanned WHERE qid IS NOT NULL
WINDOW w AS (PARTITION BY ip, qid, port, protocol)
QUALIFY row_number() OVER (w ORDER BY scandate DESC, loadid DESC, lastdetected DESC NULLS LAST,
    vulnstatus DESC NULLS LAST, severity DESC NULLS LAST) = 1
"""


def scan_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and persisting vulnerabilities between consecutive scans of a host."""
    dataset = Dataset(spark, data_dir)
    return history.compute_scan_delta(dataset["qid_archive"], dataset["load_ledger"])


SCAN_DELTA_SQL = f"""
WITH {SCANNED_CTE},
compared AS (
    SELECT s.ip, s.scandate, previous_scandate, qid, bool_or(o.scandate = s.scandate) AS now,
        bool_or(o.scandate < s.scandate) AS earlier
    FROM scans s LEFT JOIN open_in_scan o
        ON o.ip = s.ip AND o.scandate BETWEEN coalesce(previous_scandate, s.scandate) AND s.scandate
    GROUP BY ALL)
SELECT ip, scandate, previous_scandate, count(qid) FILTER (NOT earlier) AS opened,
    count(qid) FILTER (NOT now) AS closed, count(qid) FILTER (now AND earlier) AS persisting
FROM compared GROUP BY ALL
"""


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods during which each vulnerability was open on each host."""
    dataset = Dataset(spark, data_dir)
    return history.compute_finding_episodes(
        dataset["qid_archive"], dataset["load_ledger"]
    )


EPISODES_SQL = f"""
WITH {SCANNED_CTE},
marked AS (
    SELECT *, NOT EXISTS (FROM open_in_scan p
        WHERE p.ip = o.ip AND p.qid = o.qid AND p.scandate = s.previous_scandate) AS begins
    FROM open_in_scan o JOIN scans s USING (ip, scandate))
SELECT ip, qid, episode, min(scandate) AS first_open, max(scandate) AS last_open,
    count(*) AS scans, last(next_scandate ORDER BY scandate) AS closed_at
FROM (SELECT *, (sum(begins::INT) OVER (PARTITION BY ip, qid ORDER BY scandate))::INT AS episode
    FROM marked)
GROUP BY ip, qid, episode
"""


def time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile days to fix a finding, by team and severity."""
    return history.compute_time_to_fix(Dataset(spark, data_dir)["qid_archive"])


TIME_TO_FIX_SQL = """
SELECT team, severity, count(*) AS fixes, avg(days) AS mean_days,
    list(days ORDER BY days)[ceil(0.5 * count(*))::BIGINT] AS median_days,
    list(days ORDER BY days)[ceil(0.9 * count(*))::BIGINT] AS p90_days
FROM (SELECT DISTINCT team, severity, ip, qid, port, protocol, firstdetected, datelastfixed,
        epoch(datelastfixed - firstdetected) / 86400 AS days
    FROM qid_archive WHERE vulnstatus = 'Fixed' AND datelastfixed >= firstdetected)
GROUP BY team, severity
"""


def backlog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open vulnerabilities across all hosts as of each scan date."""
    dataset = Dataset(spark, data_dir)
    return history.compute_backlog_trend(dataset["qid_archive"], dataset["load_ledger"])


BACKLOG_SQL = f"""
WITH {SCANNED_CTE}
SELECT d.scandate, count(DISTINCT s.ip) FILTER (s.scandate = d.scandate) AS scanned_hosts,
    count(DISTINCT s.ip) AS known_hosts, count(qid) AS open_vulns,
    count(qid) FILTER (severity >= 4) AS severe_vulns
FROM (SELECT DISTINCT scandate FROM scans) d
JOIN scans s ON s.scandate <= d.scandate AND coalesce(next_scandate, 'infinity') > d.scandate
LEFT JOIN open_in_scan o ON o.ip = s.ip AND o.scandate = s.scandate
GROUP BY d.scandate
"""


def unusual_host_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scans in which a host deviates from both its own history and its peer group."""
    dataset = Dataset(spark, data_dir)
    return anomalies.detect_anomalous_host_scans(
        dataset["qid_archive"], dataset["load_ledger"]
    )


def open_finding_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open vulnerabilities by severity and age bucket."""
    return exposure.count_open_findings_by_age(Dataset(spark, data_dir)["qid_archive"])


OPEN_AGES_SQL = f"""
WITH {LATEST_CTE},
items AS (
    SELECT max(severity) AS severity,
        floor(epoch((SELECT max(rundate) FROM qid_archive) - min(firstdetected)) / 86400) AS age
    FROM open_rows GROUP BY ip, qid)
SELECT severity, count(*) FILTER (age <= 29) AS days_0_29,
    count(*) FILTER (age BETWEEN 30 AND 89) AS days_30_89,
    count(*) FILTER (age BETWEEN 90 AND 364) AS days_90_364,
    count(*) FILTER (age >= 365) AS days_365_up, count(*) FILTER (age IS NULL) AS undated
FROM items GROUP BY severity
"""


def top_hosts_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top ten hosts by number of severe open vulnerabilities."""
    return exposure.get_top_hosts_per_team(Dataset(spark, data_dir)["qid_archive"])


TOP_HOSTS_SQL = f"""
WITH {LATEST_CTE}
SELECT team, (row_number() OVER (
        PARTITION BY team ORDER BY severe_vulns DESC, open_vulns DESC, ip))::INT AS place,
    ip, severe_vulns, open_vulns
FROM (SELECT team, ip, count(DISTINCT qid) FILTER (severity >= 4) AS severe_vulns,
        count(DISTINCT qid) AS open_vulns
    FROM open_rows GROUP BY team, ip)
QUALIFY place <= 10
"""


def cve_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts currently exposed to each CVE."""
    return exposure.compute_cve_exposure(Dataset(spark, data_dir)["qid_archive"])


CVE_EXPOSURE_SQL = f"""
WITH {LATEST_CTE}
SELECT upper(trim(item, ' ')) AS cve, count(DISTINCT ip) AS hosts, count(DISTINCT qid) AS qids,
    max(severity) AS max_severity, min(firstdetected) AS first_detected
FROM (SELECT *, unnest(string_split(cveid, ',')) AS item FROM open_rows)
WHERE cve <> '' GROUP BY cve
"""


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hosts and open vulnerabilities by subnet, with subtotals and a grand total."""
    return exposure.roll_up_by_subnet(Dataset(spark, data_dir)["qid_archive"])


NETWORK_TOTALS_SQL = f"""
WITH {LATEST_CTE},
hosts AS (SELECT DISTINCT ip, string_split(ip, '.') AS o FROM latest),
placed AS (
    SELECT ip, unnest(CASE WHEN len(o) = 4 AND list_has_all([n::TEXT FOR n IN range(256)], o)
        THEN ['all', concat_ws('.', o[1], o[2], '0.0/16'), concat_ws('.', o[1], o[2], o[3], '0/24')]
        ELSE ['all', 'other'] END) AS network
    FROM hosts)
SELECT network, count(DISTINCT p.ip) AS hosts, count(DISTINCT v.ip) AS vulnerable_hosts,
    count(qid) AS open_vulns
FROM placed p LEFT JOIN (SELECT DISTINCT ip, qid FROM open_rows) v ON v.ip = p.ip GROUP BY network
"""


def patch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the twenty vendor advisories that close the most open findings."""
    return patching.build_patch_plan(Dataset(spark, data_dir)["qid_archive"])
