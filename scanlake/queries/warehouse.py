"""Queries for the load ledger, warehouse maintenance and auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanlake.analytics import audit
from scanlake.layouts import QID
from scanlake.operators import ledger
from scanlake.operators.frames import compare_counts_by_key, union_all
from scanlake.plans import maintenance
from scanlake.sources.dataset import Dataset


def admit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to load, reload or reject each pending file, and register it."""
    dataset = Dataset(spark, data_dir)
    decisions_df = maintenance.register_files(
        dataset.warehouse(), dataset["scan_manifest"]
    )
    return decisions_df.select(
        "filename", "decision", "loadid", "status", "loadstatus", "ledger_rows"
    )


ADMISSIONS_SQL = """
WITH decided AS (
    SELECT filename, m.rundate, count(l.loadid) AS ledger_rows, max(l.loadid) AS known_id,
        CASE WHEN count(l.loadid) = 0 THEN 'INSERTED'
            WHEN list(status) = ['C'] THEN if(reload, 'RELOADING', 'ALREADY LOADED')
            WHEN list(status) IN (['I'], ['S'], ['R']) THEN 'RELOADING ALREADY'
            WHEN list(status) IN (['L'], ['P']) THEN 'PARTIALLY LOADED'
            ELSE 'MANUAL INTERVENTION NEEDED' END AS decision
    FROM scan_manifest m LEFT JOIN load_ledger l USING (filename)
    GROUP BY filename, m.rundate, reload)
SELECT filename, decision,
    CASE decision WHEN 'RELOADING' THEN known_id
        WHEN 'INSERTED' THEN (SELECT coalesce(max(loadid), 0) FROM load_ledger)
            + count(*) FILTER (decision = 'INSERTED') OVER (ORDER BY rundate, filename)
        ELSE 0 END AS loadid,
    CASE decision WHEN 'INSERTED' THEN 'I' WHEN 'RELOADING' THEN 'R' END AS status,
    CASE decision WHEN 'INSERTED' THEN 'LS' WHEN 'RELOADING' THEN 'RS' END AS loadstatus,
    ledger_rows
FROM decided
"""


def ledger_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ledger records by file name for pending files and by ID for archived loads."""
    dataset = Dataset(spark, data_dir)
    filenames_df = dataset["scan_manifest"].select(col("filename").alias("asked_name"))
    load_ids_df = (
        dataset["qid_archive"]
        .filter(col("loadid") != 0)
        .select(col("loadid").alias("asked_id"))
    )
    return ledger.look_up_loads(
        dataset["load_ledger"], union_all([filenames_df, load_ids_df.distinct()])
    )


LEDGER_RECORDS_SQL = """
SELECT asked_name, asked_id, loadid, filename, rundate, scandate, status, loadstatus
FROM (SELECT filename AS asked_name, NULL AS asked_id FROM scan_manifest
    UNION SELECT NULL, loadid FROM qid_archive WHERE loadid <> 0)
LEFT JOIN load_ledger ON filename = asked_name OR loadid = asked_id
"""


def ledger_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending status updates into the stored ledger and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    maintenance.apply_ledger_updates(warehouse, dataset["ledger_updates"])
    return warehouse.ledger.read()


UPDATED_LEDGER_SQL = """
WITH states AS (FROM load_ledger UNION BY NAME FROM ledger_updates),
saved AS (
    SELECT *, CASE WHEN updateid IS NULL THEN {r: prevrundate, t: prevtimetaken, s: prevstatus}
        WHEN status = 'R' THEN lag({r: rundate, t: timetaken, s: status})
            OVER (PARTITION BY loadid ORDER BY updateid NULLS FIRST) END AS saves
    FROM states),
final AS (
    SELECT *, last_value(saves IGNORE NULLS)
        OVER (PARTITION BY loadid ORDER BY updateid NULLS FIRST) AS prev
    FROM saved
    QUALIFY row_number() OVER (PARTITION BY loadid ORDER BY updateid DESC NULLS LAST) = 1)
SELECT loadid, l.filename, f.rundate, f.scandate, f.status, f.loadstatus, f.timetaken,
    prev.r AS prevrundate, prev.t AS prevtimetaken, prev.s AS prevstatus
FROM load_ledger l JOIN final f USING (loadid)
"""


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's row count, elapsed time and throughput, with a running row total."""
    dataset = Dataset(spark, data_dir)
    return audit.compute_load_throughput(dataset["load_ledger"], dataset["qid_archive"])


THROUGHPUT_SQL = """
SELECT loadid, row_count, (sum(row_count) OVER (ORDER BY loadid))::BIGINT AS running_rows,
    CASE WHEN timetaken >= 0 THEN
        printf('%02d:%02d:%02d', timetaken // 3600, timetaken // 60 % 60, timetaken % 60)
    END AS elapsed,
    replace(elapsed, ':', '') AS elapsed_digits,
    CASE WHEN timetaken > 0 THEN row_count / timetaken END AS rows_per_second
FROM (SELECT *, (SELECT count(*) FROM qid_archive WHERE loadid = l.loadid) AS row_count
    FROM load_ledger l)
"""


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archive and master table row counts against the ledger, per load ID."""
    dataset = Dataset(spark, data_dir)
    return audit.reconcile_loads(
        dataset["load_ledger"],
        dataset["qid_archive"],
        dataset["asset_master"],
        dataset["vuln_master"],
    )


RECONCILIATION_SQL = """
WITH counts AS (
    SELECT loadid, count(*) FILTER (source = 1) AS archive_rows,
        count(*) FILTER (source = 2) AS asset_rows, count(*) FILTER (source = 3) AS vuln_rows
    FROM (SELECT loadid, 0 AS source FROM load_ledger UNION ALL SELECT loadid, 1 FROM qid_archive
        UNION ALL SELECT loadid, 2 FROM asset_master UNION ALL SELECT loadid, 3 FROM vuln_master)
    GROUP BY loadid)
SELECT c.loadid, status, archive_rows, asset_rows, vuln_rows,
    CASE WHEN c.loadid IS NULL THEN 'NO_LOADID' WHEN l.loadid IS NULL THEN 'ORPHAN'
        WHEN status <> 'C' THEN 'UNFINISHED'
        WHEN EXISTS (FROM load_ledger WHERE filename = l.filename AND loadid <> l.loadid)
            THEN 'REGISTERED_TWICE'
        WHEN archive_rows = 0 THEN 'NO_ROWS' ELSE 'OK' END AS verdict
FROM counts c LEFT JOIN load_ledger l ON c.loadid = l.loadid
"""


def expire_old_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge archived loads past retention and return before/after counts per load and run date."""
    warehouse = Dataset(spark, data_dir).warehouse()
    before_df = warehouse.archive(QID).read()
    maintenance.expire_loads(warehouse)
    after_df = warehouse.archive(QID).read()
    return compare_counts_by_key(
        ["loadid", "rundate"], rows_before=before_df, rows_after=after_df
    )


EXPIRED_ROWS_SQL = """
WITH cutoff AS (SELECT max(scandate) - INTERVAL 90 DAY FROM load_ledger)
SELECT a.loadid, a.rundate, count(*) AS rows_before,
    count(*) - count(*) FILTER (status = 'C' AND scandate < (FROM cutoff)
        OR a.loadid IS NULL AND a.rundate < (FROM cutoff)) AS rows_after
FROM qid_archive a LEFT JOIN load_ledger l ON a.loadid = l.loadid GROUP BY a.loadid, a.rundate
"""


def dedupe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive and return duplicate statistics per load."""
    return maintenance.deduplicate_archive(Dataset(spark, data_dir).warehouse())


ARCHIVE_DUPLICATES_SQL = """
SELECT loadid, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    min(copies) AS min_copies, max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM qid_archive GROUP BY ALL) GROUP BY loadid
"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pending QID file to the first file, by name, with identical content."""
    return audit.find_duplicate_files(Dataset(spark, data_dir).reports(QID), QID)


DUPLICATE_DELIVERIES_SQL = f"""
SELECT filename, row_count, min(filename) OVER (PARTITION BY content) AS original,
    count(*) OVER (PARTITION BY content) AS copies
FROM (SELECT filename, count(*) AS row_count,
        list_sort(list(json_array({", ".join(QID.columns)})::TEXT)) AS content
    FROM qid_reports GROUP BY filename)
"""


def reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings that would change if completed loads were reloaded from pending files."""
    dataset = Dataset(spark, data_dir)
    return audit.preview_reload(
        dataset["load_ledger"], dataset["qid_archive"], dataset.reports(QID)
    )


RELOAD_CHANGES_SQL = """
WITH loads AS (
    SELECT loadid, filename FROM load_ledger SEMI JOIN qid_reports USING (filename)
    WHERE status = 'C'),
counts AS (
    SELECT loadid, nullif(ip, '') AS ip, qid, port, nullif(protocol, '') AS protocol,
        nullif(vulnstatus, '') AS vulnstatus, severity,
        count(*) FILTER (old) AS archived, count(*) FILTER (NOT old) AS delivered
    FROM (SELECT loadid, ip, qid, port, protocol, vulnstatus, severity, true AS old
            FROM qid_archive JOIN loads USING (loadid)
        UNION ALL SELECT loadid, ip, qid, port, protocol, vulnstatus, severity, false
            FROM qid_reports JOIN loads USING (filename))
    GROUP BY ALL)
SELECT *, CASE WHEN archived = 0 THEN 'ADDED' WHEN delivered = 0 THEN 'REMOVED'
    ELSE 'RECOUNTED' END AS change
FROM counts WHERE archived <> delivered
"""

SEVERE_FINDINGS_QUERY_TEMPLATE = """
SELECT filename, category, count(*) AS findings, count(DISTINCT ip) AS hosts,
    max(lastdetected) AS last_detected
FROM qid_archive JOIN ledger USING (loadid)
WHERE status = :status AND severity >= :min_severity
GROUP BY filename, category
"""


def warehouse_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe findings per completed file and category with a parameterized SQL query."""
    warehouse = Dataset(spark, data_dir).warehouse()
    return warehouse.sql(
        SEVERE_FINDINGS_QUERY_TEMPLATE, {"status": "C", "min_severity": 4}
    )


SEVERE_FINDINGS_SQL = """
SELECT filename, category, count(*) AS findings, count(DISTINCT ip) AS hosts,
    max(lastdetected) AS last_detected
FROM qid_archive JOIN load_ledger USING (loadid) WHERE status = 'C' AND severity >= 4 GROUP BY ALL
"""
