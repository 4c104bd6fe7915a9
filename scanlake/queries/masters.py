"""Queries that maintain the asset and vulnerability masters and report on registered hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scanlake.analytics import audit, hosts
from scanlake.layouts import QID, R7, Layout, Master
from scanlake.operators import assets, ledger, masters
from scanlake.operators.reports import filter_nonempty_files, add_load_metadata
from scanlake.plans import maintenance
from scanlake.queries.sql_fragments import LATEST_CTE, new_loads_cte, sorted_list_sql
from scanlake.scratch import save, scratch_path, materialize
from scanlake.sources.dataset import Dataset


def _admit_new_files(dataset: Dataset, layout: Layout) -> DataFrame:
    """Return a load record for each non-empty pending file that is not yet in the ledger."""
    files = filter_nonempty_files(dataset.manifest(layout), dataset.reports(layout))
    decisions = ledger.admit(files, dataset["load_ledger"])
    loads = decisions.filter(col("decision") == ledger.INSERTED)
    return materialize(
        loads.withColumns({"turn": col("loadid"), "is_reload": lit(False)}), "loads"
    )


def _merge_pending_loads(dataset: Dataset, layout: Layout, master: Master) -> DataFrame:
    loads = _admit_new_files(dataset, layout)
    table = dataset.warehouse().master(layout, master)
    existing_keys = table.keys()
    findings = add_load_metadata(dataset.reports(layout), loads)
    new_rows = masters.new_rows(
        findings, existing_keys, master, loads.select("loadid", "turn", "rundate")
    )
    updated_ledger = ledger.register_loads(dataset["load_ledger"], loads)
    load_ids = ledger.collect_load_ids(loads)
    return table.update_new_rows(
        lambda df: masters.merge_loads(df, new_rows, updated_ledger, loads, load_ids)
    )


def _blanks_to_null_sql(layout: Layout, master: Master) -> str:
    return ", ".join(
        f"nullif({name}, '') AS {name}" if layout.columns[name] == "string" else name
        for name in master.report_columns
    )


def _additions_sql(layout: Layout, master: Master, master_table: str) -> str:
    return f"""
WITH {new_loads_cte(layout.name)},
old AS (
    SELECT {_blanks_to_null_sql(layout, master)}, rundate, loadid, nullif(status, '') AS status,
        scandate
    FROM {master_table}),
seen AS (
    SELECT DISTINCT {_blanks_to_null_sql(layout, master)}, rundate, loadid
    FROM {layout.name}_reports JOIN loads USING (filename)),
added AS (
    FROM seen s
    WHERE ({master.registers_missing_key} OR {master.key} IS NOT NULL)
        AND NOT EXISTS (FROM old WHERE old.{master.key} IS NOT DISTINCT FROM s.{master.key})
    QUALIFY loadid = min(loadid) OVER (PARTITION BY {master.key}))"""


def _merged_sql(layout: Layout, master: Master, master_table: str) -> str:
    return f"""{_additions_sql(layout, master, master_table)},
followed AS (
    SELECT loadid, scandate FROM (FROM load_ledger UNION ALL BY NAME FROM loads)
    WHERE loadid < (SELECT max(loadid) FROM loads))
SELECT m.* REPLACE (if(f.loadid IS NULL, m.status, 'Reported') AS status,
    if(f.loadid IS NULL, m.scandate, f.scandate) AS scandate)
FROM (FROM old UNION ALL SELECT *, 'New', NULL FROM added) m
LEFT JOIN followed f ON m.loadid = f.loadid AND m.status = 'New'
"""


def _preview_additions(dataset: Dataset, layout: Layout, master: Master) -> DataFrame:
    existing_keys = dataset.warehouse().master(layout, master).keys()
    loads = _admit_new_files(dataset, layout).select(
        "loadid", "turn", "filename", "rundate", "scandate"
    )
    new_rows = masters.new_rows(
        add_load_metadata(dataset.reports(layout), loads), existing_keys, master, loads
    )
    return new_rows.select(*master.report_columns, "filename", "scandate")


def _preview_sql(layout: Layout, master: Master, master_table: str) -> str:
    return f"""{_additions_sql(layout, master, master_table)}
SELECT {", ".join(master.report_columns)}, filename, scandate FROM added JOIN loads USING (loadid)
"""


def new_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the hosts that pending QID reports would add, each with its first source file."""
    return _preview_additions(Dataset(spark, data_dir), QID, QID.assets)


NEW_ASSETS_SQL = _preview_sql(QID, QID.assets, "asset_master")


def new_vulns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview vulnerabilities pending QID reports would add, each with its first source file."""
    return _preview_additions(Dataset(spark, data_dir), QID, QID.vulns)


NEW_VULNS_SQL = _preview_sql(QID, QID.vulns, "vuln_master")


def merge_asset_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all new QID reports into the asset master and return the updated table."""
    return _merge_pending_loads(Dataset(spark, data_dir), QID, QID.assets)


ASSET_MASTER_SQL = _merged_sql(QID, QID.assets, "asset_master")


def merge_vuln_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all new QID reports into the vulnerability master and return the updated table."""
    return _merge_pending_loads(Dataset(spark, data_dir), QID, QID.vulns)


VULN_MASTER_SQL = _merged_sql(QID, QID.vulns, "vuln_master")


def build_r7_vuln_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the R7 vulnerability master from the new R7 reports."""
    return _merge_pending_loads(Dataset(spark, data_dir), R7, R7.vulns)


R7_VULN_MASTER_SQL = _merged_sql(
    R7, R7.vulns, "(FROM r7_reports JOIN load_ledger USING (filename) WHERE false)"
)


def new_asset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts with status New and a summary of findings from the load that added them."""
    dataset = Dataset(spark, data_dir)
    return hosts.build_new_asset_report(dataset["asset_master"], dataset["qid_archive"])


NEW_ASSET_FINDINGS_SQL = f"""
SELECT m.ip, m.loadid, {sorted_list_sql("m.dns", "m.dns <> ''")} AS names,
    count(DISTINCT qid) AS vulns, max(severity) AS max_severity
FROM asset_master m
LEFT JOIN qid_archive a ON a.ip = m.ip AND a.loadid = m.loadid AND qid IS NOT NULL
WHERE status = 'New' AND m.ip IS NOT NULL AND m.loadid IS NOT NULL GROUP BY m.ip, m.loadid
"""


def assign_asset_ids(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Generate and save a stable surrogate key for each IP address in the asset master."""
    asset_ids = assets.generate_asset_ids(Dataset(spark, data_dir)["asset_master"])
    return save(asset_ids, path or scratch_path(spark, "asset_ids"))


ASSET_IDS_SQL = """
SELECT ip, row_number() OVER (ORDER BY min(rundate) NULLS LAST, ip) AS assetid,
    min(rundate) AS first_rundate, count(*) AS master_rows
FROM asset_master WHERE ip <> '' GROUP BY ip
"""


def repair_stuck_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing load IDs in the asset master and return the affected rows."""
    repaired_df = maintenance.repair_stuck_assets(Dataset(spark, data_dir).warehouse())
    return repaired_df.select("ip", "dns", "rundate", "loadid", "status", "scandate")


REPAIRED_ASSETS_SQL = """
WITH linked AS (
    SELECT * REPLACE ((SELECT l.loadid FROM load_ledger l
        WHERE l.rundate BETWEEN m.rundate - INTERVAL 1 HOUR AND m.rundate
        ORDER BY l.rundate DESC, l.loadid DESC LIMIT 1) AS loadid)
    FROM asset_master m WHERE m.status = 'New' AND m.loadid IS NULL),
followed AS (
    FROM load_ledger l WHERE EXISTS (FROM load_ledger WHERE loadid > l.loadid AND status = 'C'))
SELECT ip, dns, m.rundate, m.loadid, if(f.loadid IS NULL, m.status, 'Reported') AS status,
    if(f.loadid IS NULL, m.scandate, f.scandate) AS scandate
FROM linked m LEFT JOIN followed f ON m.loadid = f.loadid
"""


def master_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts and vulnerabilities that a master lacks, or holds more than once."""
    dataset = Dataset(spark, data_dir)
    return audit.check_master_integrity(
        dataset["load_ledger"],
        dataset["qid_archive"],
        dataset["asset_master"],
        dataset["vuln_master"],
    )


MASTER_PROBLEMS_SQL = """
WITH loaded AS (FROM qid_archive JOIN load_ledger USING (loadid) WHERE status = 'C'),
counts AS (
    SELECT master, itemkey, count(variant) AS master_rows, count(DISTINCT variant) AS variants,
        count(DISTINCT loadid) AS loads
    FROM (SELECT 'assets' AS master, ip AS itemkey,
            json_array(dns, os, trackingmethod)::TEXT AS variant, NULL AS loadid FROM asset_master
        UNION ALL SELECT 'vulns', qid::TEXT, json_array(title, vulnstatus, severity)::TEXT, NULL
            FROM vuln_master
        UNION ALL SELECT 'assets', ip, NULL, loadid FROM loaded
        UNION ALL SELECT 'vulns', qid::TEXT, NULL, loadid FROM loaded)
    WHERE itemkey <> '' GROUP BY master, itemkey)
SELECT master, itemkey, CASE WHEN master_rows = 0 THEN 'MISSING'
    WHEN variants > 1 THEN 'CONFLICTING' ELSE 'REPEATED' END AS problem,
    master_rows, variants, loads
FROM counts WHERE master_rows <> 1
"""


def asset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered hosts whose latest hostname, OS or tracking method is not in the master."""
    dataset = Dataset(spark, data_dir)
    return hosts.detect_asset_drift(dataset["asset_master"], dataset["qid_archive"])


ASSET_DRIFT_SQL = f"WITH {LATEST_CTE}" + "UNION ALL".join(f"""
SELECT ip, '{name}' AS attribute, l.{name} AS scanned,
    {sorted_list_sql(f"m.{name}", f"length(m.{name}) > 0")} AS registered, l.loadid
FROM latest l JOIN asset_master m USING (ip) WHERE l.{name} <> ''
GROUP BY ip, l.{name}, l.loadid HAVING bool_and(m.{name} IS DISTINCT FROM l.{name})
""" for name in QID.assets.attributes)


def asset_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build and save the SCD Type 2 history of each host's name and operating system."""
    dataset = Dataset(spark, data_dir)
    history = hosts.build_asset_history(dataset["qid_archive"], dataset["load_ledger"])
    return save(history, path or scratch_path(spark, "asset_history"))


ASSET_VERSIONS_SQL = """
WITH seen AS (
    SELECT ip, scandate, max(nullif(dns, '')) AS dns, max(nullif(os, '')) AS os
    FROM qid_archive JOIN load_ledger USING (loadid)
    WHERE ip <> '' AND scandate IS NOT NULL GROUP BY ip, scandate),
starts AS (
    FROM seen WINDOW w AS (PARTITION BY ip ORDER BY scandate)
    QUALIFY row_number() OVER w = 1 OR dns IS DISTINCT FROM lag(dns) OVER w
        OR os IS DISTINCT FROM lag(os) OVER w),
versions AS (
    SELECT ip, (row_number() OVER w)::INT AS version, dns, os, scandate AS valid_from,
        lead(scandate) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY ip ORDER BY scandate))
SELECT *, (SELECT count(*) FROM seen WHERE ip = v.ip AND scandate >= valid_from
    AND (valid_to IS NULL OR scandate < valid_to)) AS scans
FROM versions v
"""


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered hosts that have not been scanned for more than 60 days."""
    dataset = Dataset(spark, data_dir)
    return hosts.find_stale_assets(
        dataset["asset_master"], dataset["qid_archive"], dataset["load_ledger"]
    )


STALE_ASSETS_SQL = """
WITH completed AS (FROM load_ledger WHERE status = 'C'),
reached AS (
    SELECT ip, max(scandate) AS last_scanned,
        epoch((SELECT max(scandate) FROM completed) - max(scandate)) / 86400 AS days
    FROM (SELECT DISTINCT ip FROM asset_master WHERE ip <> '')
    LEFT JOIN qid_archive USING (ip) LEFT JOIN completed USING (loadid) GROUP BY ip)
SELECT ip, last_scanned, floor(days)::BIGINT AS days_unseen FROM reached
WHERE days IS NULL OR days > 60
"""
