"""Reports on currently open vulnerabilities, based on the latest load containing each host."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    row_number,
    when,
)

from scanlake.functions.identifiers import host_label, networks_of
from scanlake.functions.text import (
    ascii_upper,
    blank_to_null,
    nulls_to_blanks,
    list_items,
)
from scanlake.functions.times import days_between
from scanlake.operators.findings import (
    SEVERE_THRESHOLD,
    get_latest_rows,
    open_qid,
    get_open_findings,
)


def count_open_findings_by_age(archive: DataFrame) -> DataFrame:
    """Count open (host, vulnerability) pairs by severity and age bucket, as of the latest run."""
    latest_rundate = archive.agg(F.max("rundate")).scalar()
    host_vulns = (
        get_open_findings(archive, "severity", "firstdetected")
        .groupBy("ip", "qid")
        .agg(F.max("severity").alias("severity"), F.min("firstdetected").alias("since"))
        .withColumn("age", days_between("since", latest_rundate))
    )
    age = col("age")
    return host_vulns.groupBy("severity").agg(
        count_if(age < 30).alias("days_0_29"),
        count_if(age.between(30, 89)).alias("days_30_89"),
        count_if(age.between(90, 364)).alias("days_90_364"),
        count_if(age >= 365).alias("days_365_up"),
        count_if(age.isNull()).alias("undated"),
    )


def get_top_hosts_per_team(archive: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's top hosts, ranked by severe and then total open vulnerability count.

    Spark applies the limit in every task before the shuffle, so large teams do not cause skew.
    """
    host_counts = (
        get_open_findings(archive, "team", "severity")
        .groupBy("team", "ip", "qid")
        .agg(F.max("severity").alias("severity"))
        .groupBy("team", "ip")
        .agg(
            count_if(col("severity") >= SEVERE_THRESHOLD).alias("severe_vulns"),
            count("*").alias("open_vulns"),
        )
    )
    rank_window = Window.partitionBy("team").orderBy(
        desc("severe_vulns"), desc("open_vulns"), "ip"
    )
    rank = row_number().over(rank_window).alias("place")
    return host_counts.select("team", rank, "ip", "severe_vulns", "open_vulns").filter(
        col("place") <= top_n
    )


def compute_cve_exposure(archive: DataFrame) -> DataFrame:
    """Count the distinct hosts and checks with open findings for each CVE id."""
    return (
        get_open_findings(archive, "cveid", "severity", "firstdetected")
        .withColumn("cve", explode(list_items(ascii_upper("cveid"))))
        .groupBy("cve")
        .agg(
            count_distinct("ip").alias("hosts"),
            count_distinct("qid").alias("qids"),
            F.max("severity").alias("max_severity"),
            F.min("firstdetected").alias("first_detected"),
        )
    )


def roll_up_by_subnet(archive: DataFrame) -> DataFrame:
    """Count hosts and open vulnerabilities per /24 and /16 subnet, plus an 'all' total row."""
    host_counts = (
        get_latest_rows(archive, open_qid().alias("qid"))
        .groupBy("ip")
        .agg(count("qid").alias("vulns"))
    )
    return (
        host_counts.withColumn(
            "network", explode(array_append(networks_of("ip"), "all"))
        )
        .groupBy("network")
        .agg(
            count("*").alias("hosts"),
            count_if(col("vulns") > 0).alias("vulnerable_hosts"),
            F.sum("vulns").alias("open_vulns"),
        )
    )


def compute_database_exposure(inventory: DataFrame, archive: DataFrame) -> DataFrame:
    """Summarize the open vulnerabilities in each database host's latest scan.

    ``loadid`` is null for unscanned hosts. The inventory has no IP addresses, so the join key is
    the first label of the hostname.
    """
    labeled_findings = (
        archive.groupBy("dns", open_qid().alias("qid"), "severity")
        .agg(F.max("loadid").alias("loadid"))
        .withColumn("label", host_label("dns"))
    )
    latest_scans = (
        get_latest_rows(labeled_findings, "qid", "severity", host="label")
        .groupBy("label", "loadid")
        .agg(
            count_distinct("qid").alias("open_vulns"),
            F.max(when(isnotnull("qid"), col("severity"))).alias("max_severity"),
        )
    )
    db_hosts = (
        nulls_to_blanks(inventory)
        .groupBy("env", "hostname")
        .agg(count_distinct(blank_to_null("sid")).alias("databases"))
    )
    return (
        db_hosts.join(latest_scans, host_label("hostname") == col("label"), "left")
        .fillna(0, ["open_vulns"])
        .select("env", "hostname", "databases", "loadid", "open_vulns", "max_severity")
    )
