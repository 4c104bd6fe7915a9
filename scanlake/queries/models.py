"""Model training and scoring queries. Pass a path to save a model for scoring later reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.layouts import QID
from scanlake.models import fixes, owners, segments, severity
from scanlake.scratch import scratch_path
from scanlake.sources.dataset import Dataset


def predict_fix(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Predict the probability that each newly detected vulnerability is fixed within 30 days."""
    archive = Dataset(spark, data_dir)["qid_archive"]
    return fixes.predict_fixes(archive, path or scratch_path(spark, "model"))


def predict_owner_team(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Predict each host's owner team using a model trained on hosts with a known team."""
    archive = Dataset(spark, data_dir)["qid_archive"]
    return owners.predict_owners(archive, path or scratch_path(spark, "model"))


def predict_severity(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Predict each vulnerability's severity using a model trained on labeled descriptions."""
    dataset = Dataset(spark, data_dir)
    model_path = path or scratch_path(spark, "model")
    return severity.predict_severities(
        dataset["vuln_master"], dataset.reports(QID), model_path
    )


def cluster_hosts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Group hosts into 20 clusters by vulnerability similarity."""
    archive = Dataset(spark, data_dir)["qid_archive"]
    return segments.cluster_hosts(archive, path or scratch_path(spark, "centres"))
