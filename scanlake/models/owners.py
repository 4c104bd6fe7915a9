"""Predict which team owns a host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_replace,
    struct,
)

from scanlake.functions.identifiers import normalize_hostname, networks_of
from scanlake.functions.text import is_non_empty
from scanlake.models.classifier import (
    NUM_FEATURES,
    TokenClassifier,
    is_holdout_host,
    make_feature_token,
)
from scanlake.scratch import checkpoint


def hosts(findings: DataFrame) -> DataFrame:
    """Return one row per ``ip`` with ``tokens`` for its networks, hostname patterns, OS and qids.

    Digits in hostnames are masked so that ``db-12.east`` and ``db-97.east`` share a pattern.
    """
    hostname_pattern = regexp_replace(normalize_hostname("dns"), "[0-9]+", "#")
    feature_tokens = array(
        make_feature_token("name", hostname_pattern),
        make_feature_token("os", "os"),
        make_feature_token("qid", "qid"),
    )
    return (
        findings.filter(is_non_empty("ip"))
        .select("ip", "dns", "os", "qid")
        .distinct()
        .select("ip", explode(feature_tokens).alias("trait"))
        .groupBy("ip")
        .agg(concat(networks_of("ip"), collect_set("trait")).alias("tokens"))
    )


def get_majority_teams(findings: DataFrame) -> DataFrame:
    """Return the most frequent ``team`` for each ``ip``, breaking ties by code point order."""
    team_counts = findings.filter(is_non_empty("team")).groupBy("ip", "team").count()
    majority_team = F.min(struct(-col("count"), "team"))["team"]
    return team_counts.groupBy("ip").agg(majority_team.alias("team"))


def score(model: TokenClassifier, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_team`` to the output of :func:`hosts`."""
    return model.predict(features_df, "predicted_team")


def predict_owners(
    archive: DataFrame, model_path: str, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Train on labeled hosts outside the holdout set, save the model and score every host.

    If there is no training data, no model is saved and every prediction is null.
    """
    labeled_hosts = hosts(archive).join(get_majority_teams(archive), "ip", "left")
    examples = checkpoint(labeled_hosts.withColumn("held_out", is_holdout_host()))
    model = TokenClassifier.train(examples, "team", model_path, num_features)
    if model is None:
        return examples.drop("tokens").withColumn(
            "predicted_team", lit(None).cast("string")
        )
    return score(model, examples)
