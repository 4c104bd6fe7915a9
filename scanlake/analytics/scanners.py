"""Cross-scanner comparison and entity resolution for hosts and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from scanlake.functions.identifiers import cve_ids, normalize_hostname
from scanlake.functions.text import blank_to_null, is_non_empty
from scanlake.operators.components import find_connected_components
from scanlake.operators.frames import skew_safe_join
from scanlake.scratch import materialize


def union_scanner_findings(qid_rows: DataFrame, r7_rows: DataFrame) -> DataFrame:
    """Union both layouts into the common schema (scanner, ip, name, checkid, public_ids)."""
    qid_df = qid_rows.select(
        lit("qid"), "ip", "dns", col("qid").cast("string"), "cveid"
    )
    r7_df = r7_rows.select(
        lit("r7"), "assetipaddress", "assetname", "rapidid", "vulnerabilityreference"
    )
    return qid_df.union(r7_df).toDF("scanner", "ip", "name", "checkid", "public_ids")


def compute_scanner_agreement(qid_rows: DataFrame, r7_rows: DataFrame) -> DataFrame:
    """Return which scanners report each IP, with counts of shared and scanner-specific CVEs."""
    by_qid = col("by_qid")
    by_r7 = col("by_r7")
    has_cve = isnotnull("cve")
    seen_by = (
        when(~bool_or(by_r7), "qid").when(~bool_or(by_qid), "r7").otherwise("both")
    )
    return (
        union_scanner_findings(qid_rows, r7_rows)
        .filter(is_non_empty("ip"))
        .select("scanner", "ip", "public_ids")
        .distinct()
        .withColumn("cve", explode_outer(cve_ids("public_ids")))
        .groupBy("ip", "cve")
        .agg(
            bool_or(col("scanner") == "qid").alias("by_qid"),
            bool_or(col("scanner") == "r7").alias("by_r7"),
        )
        .groupBy("ip")
        .agg(
            seen_by.alias("seen_by"),
            count_if(has_cve & by_qid & by_r7).alias("shared_cves"),
            count_if(has_cve & ~by_r7).alias("qid_only_cves"),
            count_if(has_cve & ~by_qid).alias("r7_only_cves"),
        )
    )


def resolve_host_identities(qid_rows: DataFrame, r7_rows: DataFrame) -> DataFrame:
    """Group IPs connected by shared hostnames, labeling each group with its minimum IP."""
    ip_hostnames = (
        union_scanner_findings(qid_rows, r7_rows)
        .filter(is_non_empty("ip"))
        .select("ip", "name")
        .distinct()
    )
    edges = find_connected_components(
        ip_hostnames.select("ip", blank_to_null(normalize_hostname("name"))).toDF(
            "member", "token"
        )
    )
    return _label_components_with_sizes(edges, named_by="member").toDF(
        "ip", "identity", "addresses", "names"
    )


def group_vuln_families(qid_rows: DataFrame, r7_rows: DataFrame) -> DataFrame:
    """Group checks connected by shared CVE ids, labeling each family with its minimum CVE id."""
    check_references = (
        union_scanner_findings(qid_rows, r7_rows)
        .filter(is_non_empty("checkid"))
        .select(struct("scanner", "checkid").alias("member"), "public_ids")
        .distinct()
    )
    edges = find_connected_components(
        check_references.withColumn("token", explode_outer(cve_ids("public_ids")))
    )
    families = _label_components_with_sizes(edges, named_by="token").toDF(
        "check", "family", "checks", "cves"
    )
    return families.select("check.*", "family", "checks", "cves")


def _label_components_with_sizes(edges: DataFrame, named_by: str) -> DataFrame:
    """Return each member with its component's minimum ``named_by``, member count and token count."""
    component_stats = edges.groupBy("group").agg(
        F.min(named_by).alias("name"),
        count_distinct("member").alias("members"),
        count_distinct("token").alias("tokens"),
    )
    members = edges.select("member", "group").distinct()
    members_with_stats = skew_safe_join(
        members, materialize(component_stats, "groups"), ["group"], ["member"]
    )
    return members_with_stats.select("member", "name", "members", "tokens")
