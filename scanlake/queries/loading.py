"""Queries that load scan reports into a warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
)

from scanlake.functions.text import blank_to_null, blanks_to_null
from scanlake.layouts import QID, R7, SNAPSHOT, Master
from scanlake.operators.findings import FINDING_KEY
from scanlake.operators.frames import skew_safe_join, union_all
from scanlake.operators.ledger import LoadStage
from scanlake.plans import csv_loading, loading, maintenance, migration, snapshots
from scanlake.queries.sql_fragments import (
    CSV_RECORDS_CTE,
    cell_sql,
    parse_date_sql,
    new_loads_cte,
)
from scanlake.sources.dataset import Dataset
from scanlake.sources.warehouse import Warehouse


def _disable_reloads(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("reload", lit(False))


def load_report_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw QID and R7 CSV reports into a new warehouse and return one row per file."""
    dataset = Dataset(spark, data_dir)
    folder = dataset.csv_folder([QID, R7])
    result = csv_loading.load_folder(dataset.empty_warehouse(), folder, datetime.now())
    return result.files.select(
        col("filename").alias("filepath"),
        *(
            "decision",
            "loadid",
            "status",
            "archived",
            "quarantined",
            "new_hosts",
            "new_vulns",
        ),
    )


FOLDER_OUTCOMES_SQL = f"""
WITH {CSV_RECORDS_CTE},
loaded AS (
    SELECT filepath, folder,
        coalesce({cell_sql("ip")}, {cell_sql("assetipaddress")}) AS host,
        coalesce({cell_sql("qid", "bigint")}::TEXT, {cell_sql("rapidid")}) AS vuln
    FROM data_rows WHERE valid AND folder IN ('qid', 'r7')),
loads AS (
    SELECT filepath, row_number() OVER (ORDER BY filepath) AS loadid, 'C' AS status,
        count(*) AS archived
    FROM loaded GROUP BY filepath),
hosts AS (SELECT min(filepath) AS added_by FROM loaded GROUP BY folder, host),
vulns AS (SELECT min(filepath) AS added_by FROM loaded WHERE vuln NOT NULL GROUP BY folder, vuln)
SELECT f.filepath, if(loadid IS NULL, 'REJECTED', 'INSERTED') AS decision, loadid, status,
    coalesce(archived, 0) AS archived,
    (SELECT count(*) FROM body WHERE overlong AND filepath = l.filepath) AS quarantined,
    (SELECT count(*) FROM hosts WHERE added_by = f.filepath) AS new_hosts,
    (SELECT count(*) FROM vulns WHERE added_by = f.filepath) AS new_vulns
FROM faults f LEFT JOIN loads l ON f.filepath = l.filepath WHERE folder IN ('qid', 'r7')
"""


def load_qid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new QID reports into the existing warehouse and return one row per pending file."""
    dataset = Dataset(spark, data_dir)
    manifest = _disable_reloads(dataset.manifest(QID))
    result = loading.load_reports(
        dataset.warehouse(), manifest, {QID: dataset.reports(QID)}
    )
    return result.files.select(
        *("filename", "decision", "loadid", "archived"),
        col("new_asset_rows").alias("new_assets"),
        col("new_vulns").alias("new_qids"),
    )


QID_LOAD_OUTCOMES_SQL = f"""
WITH {new_loads_cte("qid")},
loaded AS (
    SELECT loadid, nullif(ip, '') AS ip, nullif(dns, '') AS dns, nullif(os, '') AS os,
        nullif(trackingmethod, '') AS trackingmethod, qid
    FROM qid_reports JOIN loads USING (filename)),
assets AS (
    SELECT DISTINCT loadid, ip, dns, os, trackingmethod FROM loaded r
    WHERE NOT EXISTS (FROM asset_master m WHERE nullif(m.ip, '') IS NOT DISTINCT FROM r.ip)
    QUALIFY loadid = min(loadid) OVER (PARTITION BY ip)),
qids AS (
    SELECT min(loadid) AS loadid FROM loaded ANTI JOIN vuln_master USING (qid)
    WHERE qid IS NOT NULL GROUP BY qid),
known AS (SELECT filename, list(status) AS statuses FROM load_ledger GROUP BY filename)
SELECT filename,
    CASE WHEN filename NOT IN (SELECT filename FROM qid_reports) THEN 'REJECTED'
        WHEN statuses IS NULL THEN 'INSERTED'
        WHEN statuses = ['C'] THEN 'ALREADY LOADED'
        WHEN statuses IN (['I'], ['S'], ['R']) THEN 'RELOADING ALREADY'
        WHEN statuses IN (['L'], ['P']) THEN 'PARTIALLY LOADED'
        ELSE 'MANUAL INTERVENTION NEEDED' END AS decision,
    l.loadid,
    (SELECT count(*) FROM loaded WHERE loadid = l.loadid) AS archived,
    (SELECT count(*) FROM assets WHERE loadid = l.loadid) AS new_assets,
    (SELECT count(*) FROM qids WHERE loadid = l.loadid) AS new_qids
FROM scan_manifest LEFT JOIN known USING (filename) LEFT JOIN loads l USING (filename)
WHERE layout = 'qid'
"""


def load_r7_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new R7 reports using the shared ledger and return the R7 asset master."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    loading.load_reports(
        warehouse, _disable_reloads(dataset.manifest(R7)), {R7: dataset.reports(R7)}
    )
    return warehouse.assets(R7).read()


R7_ASSET_MASTER_SQL = f"""
WITH {new_loads_cte("r7")},
seen AS (
    SELECT DISTINCT nullif(assetipaddress, '') AS assetipaddress,
        nullif(assetname, '') AS assetname, nullif(assetosname, '') AS assetosname,
        rundate, loadid, scandate
    FROM r7_reports JOIN loads USING (filename))
SELECT * EXCLUDE (scandate),
    if(loadid = (SELECT max(loadid) FROM loads), 'New', 'Reported') AS status,
    if(loadid = (SELECT max(loadid) FROM loads), NULL, scandate) AS scandate
FROM seen QUALIFY loadid = min(loadid) OVER (PARTITION BY assetipaddress)
"""


def reload_qid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace completed loads flagged for reload and return the ledger with archive counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    registered_files = dataset.manifest(QID).join(
        warehouse.ledger.read(), "filename", "left_semi"
    )
    loading.load_reports(warehouse, registered_files, {QID: dataset.reports(QID)})
    archive_counts = (
        warehouse.archive(QID)
        .read()
        .groupBy("loadid")
        .agg(
            count("*").alias("archive_rows"),
            count_distinct(blank_to_null("ip")).alias("archive_hosts"),
        )
    )
    loads = warehouse.ledger.read().drop("timetaken")
    return loads.join(archive_counts, "loadid", "left").fillna(
        0, ["archive_rows", "archive_hosts"]
    )


RELOADED_LEDGER_SQL = """
WITH reloads AS (
    SELECT l.loadid, filename, m.rundate, m.scandate, 'C' AS status, 'FL' AS loadstatus,
        l.rundate AS prevrundate, l.timetaken AS prevtimetaken, l.status AS prevstatus
    FROM scan_manifest m JOIN load_ledger l USING (filename)
    WHERE layout = 'qid' AND reload AND filename IN (SELECT filename FROM qid_reports)
    QUALIFY count(*) OVER (PARTITION BY filename) = 1 AND l.status = 'C'),
ledger AS (
    FROM reloads
    UNION ALL SELECT * EXCLUDE (timetaken) FROM load_ledger ANTI JOIN reloads USING (loadid)),
archive AS (
    SELECT loadid, ip FROM qid_archive ANTI JOIN reloads USING (loadid)
    UNION ALL SELECT loadid, ip FROM qid_reports JOIN reloads USING (filename))
SELECT l.*, count(a.loadid) AS archive_rows, count(DISTINCT nullif(ip, '')) AS archive_hosts
FROM ledger l LEFT JOIN archive a ON a.loadid = l.loadid GROUP BY ALL
"""


def load_delivery_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full manifest in one run, including reloads; return all four masters' keys."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    reports = {layout: dataset.reports(layout) for layout in warehouse.layouts}
    loading.load_reports(warehouse, dataset["scan_manifest"], reports).report_decisions(
        f"{warehouse.path}/decisions"
    )
    master_entries = union_all(
        warehouse.master(layout, master)
        .read()
        .select(
            lit(master.key).alias("master"),
            col(master.key).cast("string").alias("itemkey"),
            *("loadid", "status", "scandate"),
        )
        for layout in warehouse.layouts
        for master in layout.masters
    )
    return blanks_to_null(master_entries).distinct()


MASTER_ENTRIES_SQL = """
WITH reported AS (
    SELECT 'qid' AS layout, filename, unnest(['ip', 'qid']) AS master,
        unnest([nullif(ip, ''), qid::TEXT]) AS itemkey FROM qid_reports
    UNION SELECT 'r7', filename, unnest(['assetipaddress', 'rapidid']),
        unnest([nullif(assetipaddress, ''), nullif(rapidid, '')]) FROM r7_reports),
known AS (
    SELECT filename, list(status) AS statuses, max(loadid) AS loadid FROM load_ledger GROUP BY 1),
turns AS (
    SELECT layout, filename, scandate, row_number() OVER w AS turn,
        coalesce(loadid, (SELECT coalesce(max(loadid), 0) FROM load_ledger)
            + count(*) FILTER (loadid IS NULL) OVER w) AS loadid
    FROM scan_manifest SEMI JOIN reported USING (layout, filename) LEFT JOIN known USING (filename)
    WHERE statuses IS NULL OR reload AND statuses = ['C']
    WINDOW w AS (ORDER BY rundate, filename)),
entries AS (
    SELECT 'qid' AS layout, 'ip' AS master, nullif(ip, '') AS itemkey, loadid,
        nullif(status, '') AS status, scandate, 0 AS turn FROM asset_master
    UNION SELECT 'qid', 'qid', qid::TEXT, loadid, nullif(status, ''), scandate, 0 FROM vuln_master
    UNION SELECT layout, master, itemkey, loadid, 'New', NULL, turn
    FROM reported JOIN turns USING (layout, filename)
    WHERE itemkey IS NOT NULL OR master IN ('ip', 'assetipaddress')),
registered AS (FROM entries QUALIFY turn = min(turn) OVER (PARTITION BY master, itemkey)),
promotions AS (
    SELECT e.*, l.scandate AS old_date, own.scandate AS new_date, own.turn AS own_turn,
        (SELECT min(t.turn) FROM turns t
            WHERE e.status = 'New' AND t.layout = e.layout AND t.turn > e.turn
                AND t.loadid <> e.loadid AND (l.loadid IS NOT NULL OR own.turn < t.turn)) AS due
    FROM registered e LEFT JOIN load_ledger l ON e.loadid = l.loadid
    LEFT JOIN turns own ON e.loadid = own.loadid)
SELECT DISTINCT master, itemkey, loadid, if(due IS NULL, status, 'Reported') AS status,
    CASE WHEN due IS NULL THEN scandate WHEN own_turn < due THEN new_date ELSE old_date END
        AS scandate
FROM promotions
"""


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV snapshots that start with a banner; return all stored rows with new keys flagged."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    folder = dataset.csv_folder([SNAPSHOT])
    csv_loading.load_snapshot_folder(warehouse, folder, datetime.now())

    def flag_new_keys(df: DataFrame, master: Master, flag_col: str) -> DataFrame:
        join_key = struct(master.key, "loadid")
        master_keys = (
            warehouse.master(QID, master)
            .read()
            .select(join_key.alias("entry"))
            .distinct()
        )
        keyed_df = df.withColumn("entry", join_key)
        flags_df = master_keys.withColumn(flag_col, lit(True))
        return skew_safe_join(
            keyed_df, flags_df, ["entry"], FINDING_KEY, "left"
        ).fillna({flag_col: False})

    snapshot_df = snapshots.read_snapshot_rows(warehouse)
    snapshot_df = flag_new_keys(
        flag_new_keys(snapshot_df, QID.assets, "new_host"), QID.vulns, "new_qid"
    )
    return snapshot_df.select(
        "tablename", "rundate", "ip", "dns", "qid", "title", "new_host", "new_qid"
    )


SNAPSHOT_ROWS_SQL = rf"""
WITH {CSV_RECORDS_CTE},
loaded AS (
    SELECT filepath, {cell_sql("ip")} AS ip, {cell_sql("dns")} AS dns, {cell_sql("qid", "bigint")} AS qid,
        {cell_sql("title")} AS title
    FROM data_rows WHERE valid AND folder = 'snapshot')
SELECT if(filepath = max(filepath) OVER (), 'current', 'previous') AS tablename,
    try_strptime(regexp_extract(filepath, '\d{{8}}'), '%Y%m%d') AS rundate, ip, dns, qid, title,
    filepath = min(filepath) OVER (PARTITION BY ip) AS new_host,
    qid IS NOT NULL AND filepath = min(filepath) OVER (PARTITION BY qid) AS new_qid
FROM loaded
"""


def reload_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load QID reports as snapshots, reload flagged files and return counts by table and date."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    manifest = dataset.manifest(QID)
    reports = dataset.reports(QID)
    snapshots.load_snapshots(warehouse, manifest, reports)
    snapshots.load_snapshots(warehouse, manifest.filter("reload"), reports)
    return (
        snapshots.read_snapshot_rows(warehouse)
        .groupBy("tablename", "rundate")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ip").alias("hosts"),
            count_distinct("qid").alias("qids"),
        )
    )


SNAPSHOT_SIZES_SQL = """
WITH files AS (FROM scan_manifest SEMI JOIN qid_reports USING (filename) WHERE layout = 'qid'),
turns AS (
    SELECT *, row_number() OVER (ORDER BY again, rundate, filename) AS turn
    FROM (SELECT *, false AS again FROM files UNION ALL SELECT *, true FROM files WHERE reload))
SELECT if(turn = (SELECT max(turn) FROM turns), 'current', 'previous') AS tablename,
    scandate AS rundate, count(*) AS row_count, count(DISTINCT nullif(ip, '')) AS hosts,
    count(DISTINCT qid) AS qids
FROM turns t JOIN qid_reports USING (filename)
WHERE NOT EXISTS (FROM turns u WHERE u.again AND u.turn > t.turn AND u.scandate = t.scandate)
GROUP BY 1, 2
"""


def purge_snapshot_date(
    spark: SparkSession, data_dir: str, rundate: datetime = datetime(2024, 6, 17, 2)
) -> DataFrame:
    """Delete one run date's previous snapshots; return row counts per date before and after."""
    store = Dataset(spark, data_dir).snapshot_store()
    group_cols = ["tablename", "rundate"]
    before_df = snapshots.read_snapshot_rows(store).select(*group_cols)
    maintenance.purge_snapshots(store, rundate)
    after_df = snapshots.read_snapshot_rows(store).select(
        *group_cols, "ip", lit(True).alias("remains")
    )
    return (
        union_all([before_df, after_df])
        .groupBy(*group_cols)
        .agg(
            count_if(isnull("remains")).alias("rows_before"),
            count("remains").alias("rows_after"),
            count_distinct(blank_to_null("ip")).alias("hosts_after"),
        )
    )


PURGED_SNAPSHOTS_SQL = """
SELECT tablename, rundate, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    count(DISTINCT nullif(ip, '')) FILTER (stays) AS hosts_after
FROM (SELECT 'current' AS tablename, rundate, ip, true AS stays FROM snapshot_current
    UNION ALL SELECT 'previous', rundate, ip, rundate IS DISTINCT FROM '2024-06-17 02:00:00'
    FROM snapshot_previous)
GROUP BY tablename, rundate
"""


def migrate_snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate snapshot store scans missing from the warehouse; return one row per scan date."""
    dataset = Dataset(spark, data_dir)
    result = migration.migrate_snapshots(
        dataset.snapshot_store(), dataset.warehouse(), datetime.now()
    )
    return result.files.select(
        *("scandate", "decision", "loadid", "superseded", "archived", "new_hosts"),
        col("new_vulns").alias("new_qids"),
    )


MIGRATED_SCANS_SQL = """
WITH held AS (
    SELECT rundate AS scandate, nullif(ip, '') AS ip, qid, false AS superseded FROM snapshot_current
    UNION ALL SELECT rundate, nullif(ip, ''), qid,
        EXISTS (FROM snapshot_current c WHERE c.rundate = p.rundate) FROM snapshot_previous p),
scans AS (
    SELECT scandate, CASE WHEN scandate IS NULL THEN 'UNDATED'
        WHEN scandate IN (
            SELECT scandate FROM load_ledger SEMI JOIN qid_archive USING (loadid)
            WHERE status = 'C') THEN 'ALREADY LOADED'
        ELSE 'INSERTED' END AS decision, count(*) FILTER (superseded) AS superseded
    FROM held GROUP BY scandate),
loads AS (
    SELECT scandate, (SELECT coalesce(max(loadid), 0) FROM load_ledger)
        + row_number() OVER (ORDER BY scandate) AS loadid
    FROM scans WHERE decision = 'INSERTED'),
loaded AS (SELECT loadid, ip, qid FROM held JOIN loads USING (scandate) WHERE NOT superseded),
hosts AS (
    SELECT min(loadid) AS loadid FROM loaded h
    WHERE NOT EXISTS (FROM asset_master m WHERE nullif(m.ip, '') IS NOT DISTINCT FROM h.ip)
    GROUP BY ip),
qids AS (
    SELECT min(loadid) AS loadid FROM loaded ANTI JOIN vuln_master USING (qid)
    WHERE qid IS NOT NULL GROUP BY qid)
SELECT scandate, decision, loadid, superseded,
    (SELECT count(*) FROM loaded WHERE loadid = l.loadid) AS archived,
    (SELECT count(*) FROM hosts WHERE loadid = l.loadid) AS new_hosts,
    (SELECT count(*) FROM qids WHERE loadid = l.loadid) AS new_qids
FROM scans LEFT JOIN loads l USING (scandate)
"""


def resume_stopped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the ledger's interrupted loads where possible; return one row per interrupted load."""
    dataset = Dataset(spark, data_dir)
    return loading.resume_loads(
        dataset.warehouse(), {QID: dataset.reports(QID)}
    ).files.select(
        *("loadid", "action", "status", "loadstatus"),
        col("archived").alias("archive_rows"),
        "new_hosts",
        col("new_vulns").alias("new_qids"),
    )


RESUMED_LOADS_SQL = """
WITH stopped AS (
    SELECT *, CASE WHEN loadstatus = 'AE' THEN 'MASTERS'
        WHEN (SELECT count(*) FROM load_ledger WHERE filename = l.filename) = 1
            AND filename IN (SELECT filename FROM qid_reports) THEN 'REDO'
        ELSE 'BLOCKED' END AS action
    FROM load_ledger l WHERE status IN ('I', 'S', 'R', 'L', 'P')),
held AS (
    SELECT loadid, action, nullif(ip, '') AS ip, qid
    FROM qid_archive JOIN stopped USING (loadid) WHERE action <> 'REDO'
    UNION ALL SELECT loadid, action, nullif(ip, ''), qid
    FROM qid_reports JOIN stopped USING (filename) WHERE action = 'REDO'),
hosts AS (
    SELECT min(loadid) AS loadid FROM held h WHERE action <> 'BLOCKED'
        AND NOT EXISTS (FROM asset_master m WHERE nullif(m.ip, '') IS NOT DISTINCT FROM h.ip)
    GROUP BY ip),
qids AS (
    SELECT min(loadid) AS loadid FROM held ANTI JOIN vuln_master USING (qid)
    WHERE action <> 'BLOCKED' AND qid IS NOT NULL GROUP BY qid)
SELECT loadid, action, if(action = 'BLOCKED', status, 'C') AS status,
    if(action = 'BLOCKED', loadstatus, 'FL') AS loadstatus,
    (SELECT count(*) FROM held WHERE loadid = s.loadid) AS archive_rows,
    (SELECT count(*) FROM hosts WHERE loadid = s.loadid) AS new_hosts,
    (SELECT count(*) FROM qids WHERE loadid = s.loadid) AS new_qids
FROM stopped s
"""


def backfill_with_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from all QID reports in the manifest, restarting after every stage."""
    dataset = Dataset(spark, data_dir)
    path = dataset.empty_warehouse().path
    for stop_after in LoadStage:
        warehouse = Warehouse(spark, path)
        loading.backfill(
            warehouse, dataset.manifest(QID), {QID: dataset.reports(QID)}, stop_after
        )
    output_cols = (
        "loadid",
        "rundate",
        "ip",
        "dns",
        "qid",
        "port",
        "vulnstatus",
        *QID.date_columns,
    )
    return warehouse.archive(QID).read().select(*output_cols)


BACKFILLED_ARCHIVE_SQL = f"""
SELECT dense_rank() OVER (ORDER BY rundate, filename) AS loadid, rundate, nullif(ip, '') AS ip,
    nullif(dns, '') AS dns, qid, port, nullif(vulnstatus, '') AS vulnstatus,
    {", ".join(f"{parse_date_sql(name)} AS {name}" for name in QID.date_columns)}
FROM qid_reports JOIN scan_manifest USING (filename) WHERE layout = 'qid'
"""
