"""Predict a vulnerability's severity from its description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode_outer,
    isnotnull,
    lit,
    when,
)

from scanlake.functions.text import words
from scanlake.models.classifier import NUM_FEATURES, TokenClassifier
from scanlake.operators.frames import union_all
from scanlake.scratch import checkpoint

TEXT_COLUMNS = ("title", "threat", "impact", "solution")
DEFAULT_SEVERITY = 3


def build_vuln_features(*sources: DataFrame) -> DataFrame:
    """Return one row per ``qid`` in any source, with its ``severity`` and word ``tokens``."""
    valid_severity = when(col("severity").between(1, 5), col("severity"))
    return (
        union_all(df.select("qid", "severity", *TEXT_COLUMNS) for df in sources)
        .filter(isnotnull("qid"))
        .distinct()
        .select(
            "qid",
            "severity",
            explode_outer(words(concat_ws(" ", *TEXT_COLUMNS))).alias("word"),
        )
        .groupBy("qid")
        .agg(
            F.max(valid_severity).alias("severity"), collect_set("word").alias("tokens")
        )
    )


def score(model: TokenClassifier, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_severity`` to the output of :func:`build_vuln_features`."""
    predictions = model.predict(features_df, "predicted_severity")
    return predictions.withColumn(
        "predicted_severity", col("predicted_severity").cast("int")
    )


def predict_severities(
    vulns: DataFrame,
    reports: DataFrame,
    model_path: str,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on labeled qids outside the holdout set, save the model and score every qid.

    If there is no training data, no model is saved and every qid gets ``DEFAULT_SEVERITY``.
    """
    is_holdout = col("qid") % 5 == 0
    examples = checkpoint(
        build_vuln_features(vulns, reports).withColumn("held_out", is_holdout)
    )
    model = TokenClassifier.train(examples, "severity", model_path, num_features)
    if model is None:
        return examples.drop("tokens").withColumn(
            "predicted_severity", lit(DEFAULT_SEVERITY)
        )
    return score(model, examples)
