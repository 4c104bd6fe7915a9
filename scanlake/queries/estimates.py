"""Approximate metrics computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.analytics import estimates
from scanlake.scratch import scratch_path
from scanlake.sources.dataset import Dataset
from scanlake.sources.tables import Table


def approx_hosts_per_vuln(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts that each vulnerability has ever affected."""
    return estimates.estimate_hosts_per_vuln(Dataset(spark, data_dir)["qid_archive"])


def approx_rolling_coverage(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Estimate the distinct hosts and host vulnerabilities in each rolling four-week scan window.

    Rerunning with the same ``path`` is incremental: only new loads are read.
    """
    dataset = Dataset(spark, data_dir)
    path = path or scratch_path(spark, "coverage")
    table = Table(spark, path, estimates.COVERAGE_SUMMARY_COLUMNS)
    summaries = estimates.update_load_summaries(
        table, dataset["qid_archive"], dataset["load_ledger"]
    )
    return estimates.estimate_rolling_coverage(summaries, dataset["load_ledger"])


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of finding age by load and severity."""
    return estimates.estimate_age_quantiles(Dataset(spark, data_dir)["qid_archive"])


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts and vulnerabilities that each account for at least 1% of archive rows."""
    return estimates.find_frequent_keys(Dataset(spark, data_dir)["qid_archive"])
