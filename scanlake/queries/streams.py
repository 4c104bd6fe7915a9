"""Queries that run a streaming job over all available input and read its output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from scanlake.operators.frames import union_all
from scanlake.operators.lookups import HOST_LOOKUP
from scanlake.queries.sql_fragments import parse_date_sql
from scanlake.scratch import scratch_path
from scanlake.sources.dataset import Dataset
from scanlake.streaming import findings, reports, scanners
from scanlake.streaming.runner import StreamRunConfig


def _create_stream_run(spark: SparkSession) -> StreamRunConfig:
    return StreamRunConfig(scratch_path(spark, "progress"))


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream report rows into the raw or quarantine table and return per-file statistics."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "ingested")
    stream_df = dataset.stream("qid_reports")
    reports.ingest_reports(
        stream_df, dataset["scan_manifest"], output_dir, _create_stream_run(spark)
    ).awaitTermination()
    count_aggs = [
        count("*").alias("row_count"),
        count_if(isnull("qid")).alias("keyless"),
    ]
    date_aggs = [
        count_if(isnull("lastdetected")).alias("undated"),
        F.max("lastdetected").alias("last_detected"),
    ]
    aggs_by_target = {
        reports.RAW: count_aggs + date_aggs,
        reports.QUARANTINE: count_aggs,
    }
    return union_all(
        df.groupBy("filename", lit(target).alias("target")).agg(*aggs_by_target[target])
        for target, df in reports.read_ingested(spark, output_dir).items()
    )


INGESTED_FILES_SQL = f"""
SELECT filename, if(layout = 'qid', 'raw', 'quarantine') AS target, count(*) AS row_count,
    count(*) - count(qid) AS keyless, if(layout = 'qid', count(*) - count(seen), NULL) AS undated,
    if(layout = 'qid', max(seen), NULL) AS last_detected
FROM (SELECT *, {parse_date_sql("lastdetected")} AS seen FROM qid_reports)
LEFT JOIN scan_manifest USING (filename) GROUP BY filename, layout
"""


def stream_new_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each host and each vulnerability missing from the master tables."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "alerts")
    stream_df = dataset.stream("qid_reports")
    assets_df = dataset["asset_master"]
    vulns_df = dataset["vuln_master"]
    reports.alert_on_new_keys(
        stream_df, assets_df, vulns_df, output_dir, _create_stream_run(spark)
    ).awaitTermination()
    return reports.read_alerts(spark, output_dir)


ALERTS_SQL = """
SELECT 'host' AS kind, ip AS itemkey
FROM qid_reports ANTI JOIN asset_master USING (ip) WHERE ip <> ''
UNION SELECT 'vuln', qid::TEXT FROM qid_reports ANTI JOIN vuln_master USING (qid) WHERE qid NOT NULL
"""


def stream_host_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hostname lookup from report rows that may arrive out of order, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    reports.track_host_names(
        dataset.stream("qid_reports"),
        dataset["scan_manifest"],
        warehouse,
        _create_stream_run(spark),
    ).awaitTermination()
    return warehouse.lookup(HOST_LOOKUP).read()


HOST_NAMES_SQL = """
WITH winners AS (
    SELECT ip AS ip_addr, coalesce(nullif(dns, ''), 'nan') AS hostname, filename
    FROM qid_reports JOIN scan_manifest USING (filename) WHERE layout = 'qid' AND ip <> ''
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY rundate DESC, filename DESC, rowno) = 1)
FROM winners UNION ALL SELECT *, NULL FROM host_names ANTI JOIN winners USING (ip_addr)
"""


def stream_finding_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the state of each finding (open, fixed or reopened) from a stream."""
    table = findings.finding_state_table(spark, scratch_path(spark, "finding_state"))
    stream_df = Dataset(spark, data_dir).stream("qid_archive")
    findings.track_finding_state(
        stream_df, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


FINDING_STATE_SQL = """
SELECT ip, qid, port, protocol, min(firstdetected) AS first_detected,
    max(lastdetected) AS last_detected, max(datelastfixed) AS last_fixed,
    CASE WHEN last_fixed IS NULL THEN 'OPEN' WHEN last_detected > last_fixed THEN 'REOPENED'
        ELSE 'FIXED' END AS state
FROM qid_archive WHERE ip <> '' AND qid IS NOT NULL GROUP BY ip, qid, port, protocol
"""


def stream_daily_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct detections per day and severity from a stream that contains duplicates."""
    table = findings.daily_detections_table(
        spark, scratch_path(spark, "daily_detections")
    )
    stream_df = Dataset(spark, data_dir).stream("qid_archive")
    findings.count_daily_detections(
        stream_df, table, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


DAILY_DETECTIONS_SQL = """
SELECT lastdetected::DATE AS day, severity, count(*) AS detections
FROM (SELECT DISTINCT ip, qid, port, protocol, severity, lastdetected FROM qid_archive)
WHERE qid IS NOT NULL AND lastdetected IS NOT NULL GROUP BY ALL
"""


def stream_scanner_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both scanners' streams to find scans of the same host within a day of each other."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "sightings")
    scanners.match_host_scans(
        dataset.stream("qid_reports"),
        dataset.stream("r7_reports"),
        output_dir,
        _create_stream_run(spark),
    ).awaitTermination()
    return scanners.read_matches(spark, output_dir)


SCANNER_MATCHES_SQL = f"""
SELECT ip, qid_time, r7_time, epoch(r7_time - qid_time)::BIGINT AS gap_seconds
FROM (SELECT DISTINCT ip, {parse_date_sql("lastdetected")} AS qid_time FROM qid_reports)
JOIN (SELECT DISTINCT assetipaddress AS ip, {parse_date_sql("vulnerabilitytestdate")} AS r7_time
    FROM r7_reports) USING (ip)
WHERE ip <> '' AND abs(gap_seconds) <= 86400
"""
