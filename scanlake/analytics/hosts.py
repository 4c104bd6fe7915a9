"""Reports on new, changed and stale hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lead,
    sort_array,
    struct,
)

from scanlake.functions.text import blank_to_null, is_non_empty
from scanlake.functions.times import days, days_between
from scanlake.layouts import QID
from scanlake.operators.findings import get_latest_rows, get_scanned_rows
from scanlake.operators.frames import unpivot_columns
from scanlake.operators.ledger import get_completed_scans
from scanlake.operators.masters import STATUS_NEW
from scanlake.scratch import materialize

STALE_AFTER_DAYS = 60


def build_new_asset_report(assets: DataFrame, archive: DataFrame) -> DataFrame:
    """Return hosts marked New, with DNS names and finding stats from the load that added them."""
    new_assets = (
        assets.filter(col("status") == STATUS_NEW)
        .dropna(subset=["ip", "loadid"])
        .groupBy("ip", "loadid")
        .agg(sort_array(collect_set(blank_to_null("dns"))).alias("names"))
    )
    new_assets = materialize(new_assets, "new_assets")
    vuln_stats = (
        archive.filter(isnotnull("qid"))
        .join(new_assets, ["ip", "loadid"], "left_semi")
        .groupBy("ip", "loadid")
        .agg(
            count_distinct("qid").alias("vulns"),
            F.max("severity").alias("max_severity"),
        )
    )
    return new_assets.join(vuln_stats, ["ip", "loadid"], "left").fillna(0, ["vulns"])


def detect_asset_drift(assets: DataFrame, archive: DataFrame) -> DataFrame:
    """Find attribute values in a registered host's latest load that match none of its master rows."""
    attributes = {name: name for name in QID.assets.attributes}
    latest_rows = get_latest_rows(archive, *attributes)
    scanned_values = unpivot_columns(
        latest_rows, ["ip", "loadid"], "attribute", "scanned", **attributes
    )
    master_values = (
        unpivot_columns(assets, ["ip"], "attribute", "value", **attributes)
        .groupBy("ip", "attribute")
        .agg(sort_array(collect_set(blank_to_null("value"))).alias("registered"))
    )
    return (
        scanned_values.filter(is_non_empty("scanned"))
        .distinct()
        .join(master_values, ["ip", "attribute"])
        .filter(~array_contains("registered", col("scanned")))
        .select("ip", "attribute", "scanned", "registered", "loadid")
    )


def build_asset_history(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each host's DNS name and OS, versioned in scan order.

    The windows run over one row per host and scan date, and share a single shuffle.
    """
    scans = ledger.filter(isnotnull("scandate")).select("loadid", "scandate")
    attributes = struct(
        *(F.max(blank_to_null(name)).alias(name) for name in ("dns", "os"))
    )
    observations = (
        archive.filter(is_non_empty("ip"))
        .select("ip", "loadid", "dns", "os")
        .join(scans, "loadid")
        .groupBy("ip", "scandate")
        .agg(attributes.alias("looks"))
    )
    scan_window = Window.partitionBy("ip").orderBy("scandate")
    has_changed = ~col("looks").eqNullSafe(lag("looks").over(scan_window))
    valid_to = lead("valid_from").over(Window.partitionBy("ip").orderBy("version"))
    return (
        observations.withColumn("changed", has_changed)
        .withColumn("version", count_if("changed").over(scan_window).cast("int"))
        .groupBy("ip", "version", "looks")
        .agg(F.min("scandate").alias("valid_from"), count("*").alias("scans"))
        .select(
            "ip",
            "version",
            "looks.*",
            "valid_from",
            valid_to.alias("valid_to"),
            "scans",
        )
    )


def find_stale_assets(
    assets: DataFrame,
    archive: DataFrame,
    ledger: DataFrame,
    after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return registered hosts with no completed scan within ``after_days`` of the latest scan."""
    latest_scandate = get_completed_scans(ledger).agg(F.max("scandate")).scalar()
    last_scan_per_host = (
        get_scanned_rows(archive, ledger)
        .groupBy("ip")
        .agg(F.max("scandate").alias("last_scanned"))
    )
    last_scanned = col("last_scanned")
    return (
        assets.filter(is_non_empty("ip"))
        .select("ip")
        .distinct()
        .join(last_scan_per_host, "ip", "left")
        .filter(
            last_scanned.isNull() | (last_scanned < latest_scandate - days(after_days))
        )
        .withColumn("days_unseen", days_between(last_scanned, latest_scandate))
    )
