"""Queries that publish and read the key-value lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scanlake.layouts import QID, R7
from scanlake.operators import lookups
from scanlake.operators.frames import union_all
from scanlake.operators.masters import STATUS_NEW
from scanlake.plans import publishing
from scanlake.queries.sql_fragments import sorted_list_sql
from scanlake.sources.dataset import Dataset


def publish_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hostnames and titles from pending QID reports and return all lookup entries."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    publishing.publish_lookups(warehouse, dataset.manifest(QID), dataset.reports(QID))
    return union_all(
        warehouse.lookup(lookup)
        .read()
        .select(lit(lookup.name), lookup.key, lookup.value)
        .toDF("lookup", "itemkey", "itemvalue")
        for lookup in lookups.LOOKUPS
    )


LOOKUP_ITEMS_SQL = """
WITH listed AS (FROM qid_reports JOIN scan_manifest USING (filename) WHERE layout = 'qid'),
offers AS (
    SELECT 'hosts' AS lookup, ip AS itemkey, coalesce(nullif(dns, ''), 'nan') AS itemvalue,
        rundate, filename, rowno FROM listed WHERE ip <> ''
    UNION ALL SELECT 'titles', qid::TEXT, coalesce(nullif(title, ''), 'nan'),
        rundate, filename, rowno FROM listed WHERE qid IS NOT NULL
    UNION ALL SELECT 'hosts', ip_addr, hostname, NULL, NULL, NULL FROM host_names)
SELECT lookup, itemkey, itemvalue FROM offers
QUALIFY row_number() OVER (
    PARTITION BY lookup, itemkey ORDER BY rundate DESC NULLS LAST, filename DESC, rowno) = 1
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IPs and QIDs in each pending QID file, ranked by first occurrence."""
    return lookups.get_distinct_keys(Dataset(spark, data_dir).reports(QID))


KEYS_IN_ORDER_SQL = """
SELECT filename, keytype,
    row_number() OVER (PARTITION BY filename, keytype ORDER BY min(rowno)) AS position,
    keyvalue, min(rowno) AS first_rowno, count(*) AS row_count
FROM (SELECT filename, rowno, 'ip' AS keytype, nullif(ip, '') AS keyvalue FROM qid_reports
    UNION ALL SELECT filename, rowno, 'qid', qid::TEXT FROM qid_reports)
GROUP BY filename, keytype, keyvalue
"""


def unresolved_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published hosts that have no hostname, with candidates from pending reports."""
    dataset = Dataset(spark, data_dir)
    return lookups.find_unresolved_hosts(dataset["host_names"], dataset.reports(QID))


UNRESOLVED_HOSTS_SQL = f"""
SELECT ip_addr, count(ip) AS report_rows,
    {sorted_list_sql("dns", "dns NOT IN ('', 'nan')")} AS candidates
FROM host_names LEFT JOIN qid_reports ON ip = ip_addr WHERE hostname = 'nan' GROUP BY ip_addr
"""


def host_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the published hostname for each IP address in the R7 reports."""
    dataset = Dataset(spark, data_dir)
    return lookups.look_up_hosts(
        dataset["host_names"], dataset.reports(R7).select(R7.assets.key)
    )


R7_HOST_NAMES_SQL = """
SELECT DISTINCT assetipaddress AS ip_addr, h.ip_addr IS NOT NULL AS found,
    nullif(hostname, 'nan') AS hostname
FROM r7_reports LEFT JOIN host_names h ON assetipaddress = h.ip_addr WHERE assetipaddress <> ''
"""


def findings_for_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived findings whose host or vulnerability still has status New."""
    dataset = Dataset(spark, data_dir)
    is_new = col("status") == STATUS_NEW
    output_cols = ("loadid", "ip", "qid", "port", "title", "vulnstatus", "severity")
    return lookups.filter_findings(
        dataset["qid_archive"].select(*output_cols),
        hosts=dataset["asset_master"].filter(is_new).select("ip"),
        vulns=dataset["vuln_master"].filter(is_new).select("qid"),
    )


FINDINGS_OF_NEW_KEYS_SQL = """
SELECT * FROM (
    SELECT loadid, ip, qid, port, title, vulnstatus, severity,
        EXISTS (FROM asset_master m WHERE status = 'New' AND m.ip = a.ip AND m.ip <> '') AS by_host,
        EXISTS (FROM vuln_master m WHERE status = 'New' AND m.qid = a.qid) AS by_vuln
    FROM qid_archive a)
WHERE by_host OR by_vuln
"""
