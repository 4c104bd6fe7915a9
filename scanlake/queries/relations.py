"""Queries for cross-scanner entity resolution, host similarity and vulnerability co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.analytics import check_matching, scanners, similarity
from scanlake.layouts import QID, R7
from scanlake.queries.sql_fragments import ascii_lower_sql, extract_cve_ids_sql
from scanlake.sources.dataset import Dataset

# Given links (member, token), label each member with the smallest one reachable via shared tokens.
_CONNECTED_COMPONENTS_CTE = """reach(member, other) AS (
    SELECT member, member FROM links
    UNION SELECT r.member, b.member
    FROM reach r JOIN links a ON a.member = r.other JOIN links b ON b.token = a.token),
grouped AS (
    FROM links
    JOIN (SELECT member, min(other) AS root FROM reach GROUP BY member) USING (member))"""


def scanner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which scanners report each host and how many CVE IDs they agree on."""
    dataset = Dataset(spark, data_dir)
    return scanners.compute_scanner_agreement(dataset.reports(QID), dataset.reports(R7))


AGREEMENT_SQL = f"""
WITH q AS (
    SELECT ip, list_distinct(flatten(list({extract_cve_ids_sql("cveid")}))) AS ids
    FROM qid_reports GROUP BY ip),
r AS (
    SELECT assetipaddress AS ip,
        list_distinct(flatten(list({extract_cve_ids_sql("vulnerabilityreference")}))) AS ids
    FROM r7_reports GROUP BY assetipaddress)
SELECT ip,
    CASE WHEN r.ids IS NULL THEN 'qid' WHEN q.ids IS NULL THEN 'r7' ELSE 'both' END AS seen_by,
    coalesce(len(list_intersect(q.ids, r.ids)), 0) AS shared_cves,
    coalesce(len(q.ids), 0) - shared_cves AS qid_only_cves,
    coalesce(len(r.ids), 0) - shared_cves AS r7_only_cves
FROM q FULL JOIN r USING (ip) WHERE ip <> ''
"""


def host_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses from both scanners into identities connected by shared hostnames."""
    dataset = Dataset(spark, data_dir)
    return scanners.resolve_host_identities(dataset["qid_archive"], dataset.reports(R7))


IDENTITIES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT ip AS member, nullif({ascii_lower_sql("trim(dns, ' ')")}, '') AS token
    FROM (SELECT ip, dns FROM qid_archive UNION SELECT assetipaddress, assetname FROM r7_reports)
    WHERE ip <> ''),
{_CONNECTED_COMPONENTS_CTE}
SELECT DISTINCT member AS ip, root AS identity, count(DISTINCT member) OVER w AS addresses,
    count(DISTINCT token) OVER w AS names
FROM grouped WINDOW w AS (PARTITION BY root)
"""


def vuln_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group checks from both scanners into families connected by shared CVE IDs."""
    dataset = Dataset(spark, data_dir)
    return scanners.group_vuln_families(dataset["qid_archive"], dataset.reports(R7))


FAMILIES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT [scanner, checkid] AS member,
        unnest(list_append({extract_cve_ids_sql("text")}, NULL)) AS token
    FROM (SELECT 'qid' AS scanner, qid::TEXT AS checkid, cveid AS text FROM qid_archive
        UNION SELECT 'r7', rapidid, vulnerabilityreference FROM r7_reports)
    WHERE checkid <> ''),
{_CONNECTED_COMPONENTS_CTE}
SELECT DISTINCT member[1] AS scanner, member[2] AS checkid, min(token) OVER w AS family,
    count(DISTINCT member) OVER w AS checks, count(DISTINCT token) OVER w AS cves
FROM grouped WINDOW w AS (PARTITION BY root)
"""


def match_scanner_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each R7 check to the QID check most likely to test for the same vulnerability."""
    dataset = Dataset(spark, data_dir)
    return check_matching.match_checks(dataset.reports(QID), dataset.reports(R7))


def vuln_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of vulnerabilities that co-occur on at least five hosts."""
    return similarity.compute_vuln_cooccurrence(Dataset(spark, data_dir)["qid_archive"])


COOCCURRENCE_SQL = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY qid) AS hosts
    FROM (SELECT DISTINCT ip, qid FROM qid_archive WHERE ip <> '' AND qid IS NOT NULL))
SELECT a.qid AS qid_a, b.qid AS qid_b, count(*) AS shared_hosts, a.hosts AS hosts_a,
    b.hosts AS hosts_b, count(*) / (a.hosts + b.hosts - count(*)) AS jaccard
FROM seen a JOIN seen b ON a.ip = b.ip AND a.qid < b.qid
GROUP BY a.qid, b.qid, a.hosts, b.hosts HAVING count(*) >= 5
"""


def similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each host to another host with a near-identical set of vulnerabilities."""
    return similarity.find_similar_hosts(Dataset(spark, data_dir)["qid_archive"])
