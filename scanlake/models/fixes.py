"""Predict whether newly detected vulnerabilities will be fixed within 30 days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, struct

from scanlake.functions.times import days
from scanlake.models.classifier import (
    NUM_FEATURES,
    TokenClassifier,
    is_holdout_host,
    make_feature_token,
)
from scanlake.scratch import checkpoint

DEADLINE_DAYS = 30
OBSERVATION_WINDOW_DAYS = 60
"""Days after first detection by which an item's outcome is assumed to be in the archive."""

# Use only features known at first detection; statuses, dates and counts would leak the label.
FEATURES = ("team", "os", "type", "severity", "category", "pcivuln")


def items(findings: DataFrame) -> DataFrame:
    """Return one row per (ip, qid) with its first detection (``start``) and feature ``tokens``."""
    tokens = array(
        make_feature_token("qid", "qid"),
        *(make_feature_token(name, F.max(name)) for name in FEATURES),
    )
    return (
        findings.dropna(subset=["ip", "qid"])
        .groupBy("ip", "qid")
        .agg(F.min("firstdetected").alias("start"), tokens.alias("tokens"))
    )


def get_labeled_items(archive: DataFrame) -> DataFrame:
    """Return items whose observation window the archive covers, labeled with ``fixed_in_time``."""
    rundate_range_df = archive.agg(
        struct(F.min("rundate").alias("first"), F.max("rundate").alias("last"))
    )
    rundate_range = rundate_range_df.scalar()
    start = col("start")
    observed_items = items(archive).filter(
        start.between(
            rundate_range["first"],
            rundate_range["last"] - days(OBSERVATION_WINDOW_DAYS),
        )
    )
    fixes = archive.select("ip", "qid", "datelastfixed").dropna().distinct()
    is_fixed_in_time = col("datelastfixed").between(start, start + days(DEADLINE_DAYS))
    return (
        observed_items.join(fixes, ["ip", "qid"], "left")
        .groupBy("ip", "qid", "tokens")
        .agg((count_if(is_fixed_in_time) > 0).alias("fixed_in_time"))
    )


def score(model: TokenClassifier, features_df: DataFrame) -> DataFrame:
    """Add the ``probability`` of a fix within the deadline to the output of :func:`items`."""
    return model.probability(features_df, "true", "probability")


def predict_fixes(
    archive: DataFrame, model_path: str, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Train on labeled items outside the holdout set, save the model and score all labeled items.

    If there is no training data, no model is saved and every probability is 0.5.
    """
    examples = checkpoint(
        get_labeled_items(archive).withColumn("held_out", is_holdout_host())
    )
    model = TokenClassifier.train(examples, "fixed_in_time", model_path, num_features)
    if model is None:
        return examples.drop("tokens").withColumn("probability", lit(0.5))
    return score(model, examples)
