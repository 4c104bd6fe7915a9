"""Approximate aggregations that use mergeable sketches to avoid shuffling the full archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from scanlake.functions.text import blank_to_null, is_non_empty
from scanlake.functions.times import SECONDS_PER_DAY, exact_seconds_between
from scanlake.layouts import TIMESTAMP, ColumnTypes
from scanlake.operators.frames import unpivot_columns
from scanlake.operators.ledger import COMPLETED, get_completed_scans, collect_load_ids
from scanlake.sources.tables import Table

COVERAGE_SUMMARY_COLUMNS: ColumnTypes = {
    "loadid": "bigint",
    "rundate": TIMESTAMP,
    "hosts": "binary",
    "host_vulns": "binary",
}

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MICROSECONDS_PER_SECOND = 1_000_000


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch, independently of insertion order.

    An unmerged sketch uses an order-dependent estimator, so the sketch is first merged with
    itself.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_hosts_per_vuln(archive: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and approximate number of distinct ``hosts`` per qid."""
    host_count = _estimate_distinct_count(
        hll_sketch_agg(blank_to_null("ip"), _HLL_LG_CONFIG_K)
    )
    return (
        archive.filter(isnotnull("qid"))
        .groupBy("qid")
        .agg(count("*").alias("row_count"), host_count.alias("hosts"))
    )


def update_load_summaries(
    summaries: Table, archive: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Incrementally update the table of per-load sketches and return its contents.

    Reads only completed loads that are new or have been reloaded since they were summarized.
    """
    completed_loads = ledger.filter(col("status") == COMPLETED).select(
        "loadid", "rundate"
    )
    valid_summaries = summaries.read().join(
        completed_loads, ["loadid", "rundate"], "left_semi"
    )
    missing_load_ids = collect_load_ids(
        completed_loads.join(valid_summaries, "loadid", "left_anti")
    )
    host_vuln_hash = when(isnotnull("qid"), xxhash64("ip", "qid"))
    new_summaries = (
        archive.filter(is_non_empty("ip") & col("loadid").isin(missing_load_ids))
        .groupBy("loadid")
        .agg(
            hll_sketch_agg("ip", _HLL_LG_CONFIG_K).alias("hosts"),
            hll_sketch_agg(host_vuln_hash, _HLL_LG_CONFIG_K).alias("host_vulns"),
        )
    )
    return summaries.replace(
        valid_summaries.unionByName(new_summaries.join(completed_loads, "loadid"))
    )


def estimate_rolling_coverage(
    summaries: DataFrame, ledger: DataFrame, window_days: int = 28
) -> DataFrame:
    """Return rolling load counts and distinct host and (host, qid) estimates per scan date."""
    epoch_seconds = exact_seconds_between(lit("1970-01-01").cast(TIMESTAMP), "scandate")
    window_micros = window_days * SECONDS_PER_DAY * _MICROSECONDS_PER_SECOND
    # An unpartitioned window is safe here: the input has one row per load, not per finding.
    trailing_window = Window.orderBy(
        (epoch_seconds * _MICROSECONDS_PER_SECOND).cast("bigint")
    ).rangeBetween(1 - window_micros, 0)
    return (
        summaries.join(get_completed_scans(ledger), "loadid")
        .select(
            "scandate",
            count("*").over(trailing_window).alias("loads"),
            *(
                _estimate_distinct_count(
                    hll_union_agg(name).over(trailing_window)
                ).alias(name)
                for name in ("hosts", "host_vulns")
            ),
        )
        .distinct()
    )


def estimate_age_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate finding age percentiles in seconds per load and severity, within 0.1% rank error."""
    age = exact_seconds_between("firstdetected", "lastdetected")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        age.cast("bigint"), list(probabilities.values()), accuracy=1000
    )
    return (
        archive.filter(age >= 0)
        .groupBy("loadid", "severity")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_frequent_keys(archive: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the IPs and qids found in at least ``min_support`` of all rows, with their counts.

    The first pass uses a fixed number of counters per task to find a superset of these heavy
    hitters. The second pass counts only those candidates, so the many rare keys are never shuffled.
    """
    candidates = archive.freqItems(["ip", "qid"], min_support / 2).first()
    candidate_cols = {
        name: when(
            col(name).isin([key for key in keys if key not in (None, "")]), col(name)
        )
        for name, keys in zip(("ip", "qid"), candidates)
    }
    total_rows = F.sum("row_count").over(Window.partitionBy("keytype"))
    return (
        unpivot_columns(archive, [], "keytype", "keyvalue", **candidate_cols)
        .groupBy("keytype", "keyvalue")
        .agg(count("*").alias("row_count"))
        .withColumn("share", col("row_count") / total_rows)
        .filter(isnotnull("keyvalue") & (col("share") >= min_support))
        .drop("share")
    )
