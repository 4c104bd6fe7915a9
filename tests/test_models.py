"""Model tests, with predictions evaluated on held-out hosts and vulnerabilities."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from scanlake import QID
from scanlake.models import fixes, owners, segments, severity
from scanlake.models.classifier import TokenClassifier
from scanlake.queries import models
from scanlake.sources.dataset import Dataset
from tests.support import (
    get_data_dir,
    connect_duckdb,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

KNOWN_OUTCOMES_SQL = """
SELECT ip, qid, bool_or(coalesce(datelastfixed BETWEEN start AND start + INTERVAL 30 DAY, false)),
    right(ip, 1) IN ('0', '5')
FROM (SELECT *, min(firstdetected) OVER (PARTITION BY ip, qid) AS start,
    min(rundate) OVER () AS first_run, max(rundate) OVER () AS last_run FROM qid_archive)
WHERE ip IS NOT NULL AND qid IS NOT NULL AND start BETWEEN first_run AND last_run - INTERVAL 60 DAY
GROUP BY ip, qid
"""


def accuracy_gain_over_baseline(predictions_df, label):
    predictions = predictions_df.toPandas()
    assert predictions[f"predicted_{label}"].notna().all()
    labeled = predictions.dropna(subset=label)
    majority_class = labeled[~labeled.held_out][label].mode()[0]
    held_out = labeled[labeled.held_out]
    y_true = held_out[label]
    return (y_true == held_out[f"predicted_{label}"]).mean() - (
        y_true == majority_class
    ).mean()


def test_fix_model_ranks_timely_fixes_above_late_fixes(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    model_path = str(tmp_path / "model")
    result = models.predict_fix(spark, data_dir, model_path)
    expected = sort_rows(connect_duckdb(data_dir).sql(KNOWN_OUTCOMES_SQL).fetchall())
    assert collect_sorted_rows(result.drop("probability")) == expected

    held_out = result.where("held_out").toPandas()
    timely_scores = held_out[held_out.fixed_in_time].probability
    late_scores = held_out[~held_out.fixed_in_time].probability
    assert (
        np.greater.outer(timely_scores.to_numpy(), late_scores.to_numpy()).mean() >= 0.7
    )

    all_items_df = fixes.items(Dataset(spark, data_dir)["qid_archive"])
    rescored_df = fixes.score(TokenClassifier.load(model_path), all_items_df)
    assert set(collect_sorted_rows(result, "ip", "qid", "probability")) < set(
        collect_sorted_rows(rescored_df.drop("start"))
    )


def test_owner_model_beats_majority_class_baseline(spark):
    assert (
        accuracy_gain_over_baseline(
            models.predict_owner_team(spark, get_data_dir("sf0.01")), "team"
        )
        >= 0.15
    )


def test_severity_model_beats_majority_class_baseline(spark):
    result = models.predict_severity(spark, get_data_dir("sf0.01"))
    assert accuracy_gain_over_baseline(result, "severity") >= 0.25


def test_classifier_uses_rare_tokens_when_vocabulary_exceeds_feature_count(
    spark, tmp_path
):
    common_tokens = [f"common{n}" for n in range(1000)]
    rows = [(common_tokens[n % 50 :: 50], "a", False) for n in range(1000)] + [
        (["rare"], "b", False)
    ] * 15
    rows += [(["rarer"], "c", False)] * 10
    train_df = spark.createDataFrame(
        rows, "tokens array<string>, team string, held_out boolean"
    )
    model = TokenClassifier.train(train_df, "team", str(tmp_path / "model"), slots=256)
    assert model.model.stages[0].getNumFeatures() == 256
    assert model.predict(train_df, "guess").where("guess != team").isEmpty()


def test_owner_model_excludes_held_out_hosts_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    host_teams = [
        ("h1", "b"),
        ("h1", "a"),
        ("h1", ""),
        ("h1", ""),
        ("h5", "secret"),
        ("h2", None),
    ]
    archive_df = create_df(
        spark,
        QID.finding_columns,
        [{"ip": ip, "team": team} for ip, team in host_teams],
    )
    assert collect_sorted_rows(
        owners.predict_owners(archive_df, str(tmp_path / "model"))
    ) == [
        ("h1", "a", False, "a"),
        ("h2", None, False, "a"),
        ("h5", "secret", True, "a"),
    ]
    untrained_result = owners.predict_owners(
        archive_df.where("ip = 'h5'"), str(tmp_path / "none")
    )
    assert collect_sorted_rows(untrained_result) == [("h5", "secret", True, None)]


def test_predicts_severity_for_vulnerabilities_without_text(spark, tmp_path):
    ratings = [(1, 2), (1, 4), (1, 9), (2, 0), (5, 1), (None, 3)]
    df = create_df(
        spark,
        QID.columns,
        [{"qid": qid, "severity": rating} for qid, rating in ratings],
    )
    assert collect_sorted_rows(
        severity.predict_severities(df, df, str(tmp_path / "model"))
    ) == [
        (1, 4, False, 4),
        (2, None, False, 4),
        (5, 1, True, 4),
    ]


def test_fix_model_handles_edge_case_and_empty_input(spark, awkward_dir, empty_dir):
    result = models.predict_fix(spark, awkward_dir)
    expected = sort_rows(connect_duckdb(awkward_dir).sql(KNOWN_OUTCOMES_SQL).fetchall())
    assert (
        collect_sorted_rows(
            result.where(col("probability").between(0, 1)).drop("probability")
        )
        == expected
    )
    assert models.predict_fix(spark, empty_dir).isEmpty()


def test_assigns_hosts_to_nearest_centroid(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    centroids_path = str(tmp_path / "centres")
    hosts = (
        models.cluster_hosts(spark, data_dir, centroids_path)
        .toPandas()
        .set_index("ip")
        .sort_index()
    )
    sql = "SELECT DISTINCT ip, qid FROM qid_archive WHERE ip <> '' AND qid IS NOT NULL"
    pairs = connect_duckdb(data_dir).sql(sql).df()
    indicator_matrix = pd.crosstab(pairs.ip, pairs.qid)
    vectors = indicator_matrix.div(np.sqrt(indicator_matrix.sum(axis=1)), axis=0)
    centroids = vectors.groupby(hosts.cluster).mean()
    distances = np.square(vectors.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assigned_distances = distances[
        range(len(hosts)), centroids.index.get_indexer(hosts.cluster)
    ]

    assert hosts.vulns.tolist() == indicator_matrix.sum(axis=1).tolist()
    assert hosts.cluster.between(0, 19).all() and np.allclose(
        hosts.distance, assigned_distances
    )
    assert np.isclose(assigned_distances, distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.7 * np.square(vectors - vectors.mean()).to_numpy().sum()
    )
    saved_centroids = pd.read_parquet(centroids_path).pivot(
        index="cluster", columns="qid", values="weight"
    )
    assert np.allclose(saved_centroids.fillna(0), centroids)


def test_clustering_handles_fewer_hosts_than_clusters(spark, tmp_path):
    archive_df = create_df(
        spark, QID.finding_columns, [{"ip": "h", "qid": 1}, {"ip": "", "qid": 2}]
    )
    assert collect_sorted_rows(
        segments.cluster_hosts(archive_df, str(tmp_path / "one"))
    ) == [("h", 1, 0, 0.0)]
    assert segments.cluster_hosts(archive_df.limit(0), str(tmp_path / "none")).isEmpty()
