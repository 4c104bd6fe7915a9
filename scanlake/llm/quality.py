"""Text quality classification using Bradley-Terry ranking and a quantile threshold.

Each text has a latent strength, and one text is preferred to another with probability
``sigmoid(difference of strengths)`` (Bradley and Terry, 1952). Strength is linear in features
derived only from the text, so it is fitted with logistic loss on the feature differences of
preference pairs. Pairs define only a relative order, so the decision threshold is set separately,
at a quantile of all strengths in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from scanlake.functions.text import ColumnOrName
from scanlake.llm.text_statistics import (
    STATISTIC_NAMES,
    build_character_class_table,
    measure,
    compute_text_statistics,
)
from scanlake.llm.texts import apply_text_udf, use_small_arrow_batches, stage_texts

# Knots of each statistic's piecewise linear effect. Denser in the tails, where low-quality text is.
KNOT_QUANTILES = (0.0, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 1.0)
BINS_PER_UNIT = 1024
PAIRS_PER_BATCH = 20_000
PAIRS_PER_EXAMPLE = 10


@dataclass(frozen=True)
class RampFeatures:
    """Piecewise linear features, each rising from 0 to 1 over one interval of a text statistic."""

    statistic: np.ndarray
    low: np.ndarray
    width: np.ndarray

    @classmethod
    def between_quantiles(cls, statistics: np.ndarray) -> RampFeatures:
        knots = (
            np.quantile(statistics, KNOT_QUANTILES, axis=0)
            if len(statistics)
            else statistics
        )
        widths = np.diff(knots, axis=0)
        interval_idx, statistic_idx = np.nonzero(widths > 1e-9)
        return cls(
            statistic_idx,
            knots[interval_idx, statistic_idx],
            widths[interval_idx, statistic_idx],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics[..., self.statistic] - self.low) / self.width, 0, 1)


@dataclass(frozen=True)
class Ranker:
    """A linear model of text strength, bounded in magnitude by the L1 norm of its weights."""

    features: RampFeatures
    weights: np.ndarray

    def strength(self, text: ColumnOrName) -> Column:
        """Return the text's strength (higher is better), treating null as an empty string."""
        features, weights = self.features, self.weights

        def make_scorer() -> Callable[[str], float]:
            char_classes = build_character_class_table()
            return lambda text: math.fsum(
                features(np.array(measure(char_classes, text))) * weights
            )

        return apply_text_udf(text, pa.float64(), make_scorer)


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker, its threshold (``cut``) and the materialized ``strengths`` of its ``corpus``."""

    ranker: Ranker
    reject_share: float
    cut: float
    corpus: DataFrame
    strengths: DataFrame

    def corpus_scores(self, pass_score: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``score`` and ``accepted`` for each corpus row.

        The score increases with strength from 0 to 1 and equals ``pass_score`` at the threshold.
        """
        log_odds = math.log(pass_score / (1 - pass_score)) + col("strength") - self.cut
        return self.strengths.drop("row").withColumns(
            {"score": 1 / (1 + exp(-log_odds)), "accepted": col("strength") >= self.cut}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter any documents to the rows at or above the threshold, without a shuffle.

        If ``docs`` is the fitted corpus and its rows were stored, their strengths are reused.
        """
        if "row" in self.strengths.columns and docs.sameSemantics(self.corpus):
            return self.strengths.filter(col("strength") >= self.cut).select("row.*")
        return docs.filter(self.ranker.strength("text") >= self.cut)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 10_000,
    store_rows: bool = False,
) -> QualityClassifier:
    """Fit a ranker on ``labels`` (``doc_id``, ``quality`` 0 or 1) and a threshold on ``docs``.

    The ranker is trained on at most ``max_examples`` documents per class. The quantile is computed
    over all of ``docs``; by default it minimizes misclassifications across all labels. Set
    ``store_rows`` to avoid scoring the corpus twice if it will be filtered afterwards.

    Null labels, labels for unknown documents and ids with conflicting labels are ignored. Unless
    both classes have documents, nothing can be learned and no rows are rejected. Null text is
    scored as an empty string, long texts are not truncated, and duplicate rows are each scored.
    Empty input gives no scores.
    """
    valid_labels = (
        labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .drop("highest")
    )
    ranker = fit_ranker(
        docs,
        build_preference_pairs(valid_labels, max_examples),
        PAIRS_PER_EXAMPLE * max_examples,
    )
    return fit_threshold(docs, ranker, reject_share, valid_labels, store_rows)


def build_preference_pairs(
    labels: DataFrame,
    max_examples: int = 10_000,
    pairs_per_example: int = PAIRS_PER_EXAMPLE,
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from up to ``max_examples`` ids per class.

    Each majority-class id is paired with ``pairs_per_example`` ids from the other class. Sampling
    is deterministic and depends only on the ids.
    """
    positive_ids, negative_ids = (
        _sample_by_hash(
            labels.filter(col("quality") == label).select("doc_id"), max_examples
        )[:, 0]
        for label in (1, 0)
    )
    num_pairs = (
        pairs_per_example * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    pairs = {
        "winner_id": np.resize(positive_ids, num_pairs),
        "loser_id": np.random.default_rng(0).permutation(
            np.resize(negative_ids, num_pairs)
        ),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    l2_penalty: float = 8.0,
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` preference pairs (``winner_id``, ``loser_id``).

    Pairs with a null or unknown id are ignored. ``l2_penalty`` is scaled by the ratio of pairs to
    distinct documents, so it is relative to a loss with one pair per document.
    """
    pairs = _sample_by_hash(
        preferences.select("winner_id", "loser_id").dropna(), max_pairs
    )
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    examples = (
        docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select("doc_id", compute_text_statistics("text").alias("statistics"))
        .groupBy("doc_id")
        .agg(F.min("statistics").alias("statistics"))
    )
    with use_small_arrow_batches(docs):
        examples = examples.toArrow().sort_by("doc_id")
    ids = examples["doc_id"].to_numpy()
    statistics = np.array(examples["statistics"].to_pylist()).reshape(
        len(ids), len(STATISTIC_NAMES)
    )
    ramp_features = RampFeatures.between_quantiles(statistics)
    pair_indices = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)])
    scaled_penalty = l2_penalty * max(1, len(pair_indices)) / max(1, len(ids))
    return Ranker(
        ramp_features,
        _minimise_pair_loss(ramp_features(statistics), pair_indices, scaled_penalty),
    )


def fit_threshold(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None,
    labels: DataFrame | None = None,
    store_rows: bool = False,
) -> QualityClassifier:
    """Score all of ``docs`` and set a threshold that rejects the lowest ``reject_share`` of them.

    Ties are never split. If ``reject_share`` is None, the fraction that best fits ``labels`` (one
    row per id) is used. Strength is bounded, so its histogram over the whole corpus is small
    enough to collect to the driver.
    """
    row_columns = [struct("*").alias("row")] if store_rows else []
    scored = docs.select(
        "doc_id", ranker.strength("text").alias("strength"), *row_columns
    )
    strengths = stage_texts(scored, "strengths")
    binned = strengths.select(
        "doc_id", floor(col("strength") * BINS_PER_UNIT).alias("bin")
    )
    if labels is None:
        binned = binned.withColumn("quality", lit(None).cast("int"))
    else:
        binned = binned.join(labels.select("doc_id", "quality"), "doc_id", "left")
    counts = binned.groupBy("bin").agg(
        count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0)
    )
    histogram = np.array(sorted(counts.collect()), np.int64).reshape(-1, 4)
    bins, row_counts, positive_counts, negative_counts = histogram.T
    if not len(bins):
        return QualityClassifier(ranker, 0.0, -math.inf, docs, strengths)

    # Threshold i is the midpoint of the gap below bin i and rejects reject_shares[i] of the corpus.
    thresholds = (
        np.append(bins[0] - BINS_PER_UNIT, (bins[:-1] + 1 + bins[1:]) / 2)
        / BINS_PER_UNIT
    )
    reject_shares = (np.cumsum(row_counts) - row_counts) / row_counts.sum()
    if reject_share is None:
        reject_share = (
            reject_shares[
                _find_robust_threshold(bins, positive_counts, negative_counts)
            ]
            if negative_counts.any()
            else 0.0
        )
    threshold_idx = max(
        0, np.searchsorted(reject_shares, reject_share, side="right") - 1
    )
    actual_share = float(reject_shares[threshold_idx])
    threshold = float(thresholds[threshold_idx])
    return QualityClassifier(ranker, actual_share, threshold, docs, strengths)


def _find_robust_threshold(
    bins: np.ndarray, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> int:
    """Return the threshold index with the fewest errors, smoothed over a margin for label noise."""
    errors = (np.cumsum(positive_counts) - positive_counts) + (
        negative_counts.sum() - np.cumsum(negative_counts) + negative_counts
    )
    threshold_indices = np.searchsorted(bins, np.arange(bins[0], bins[-1] + 1))
    margin = BINS_PER_UNIT // 4
    padded = np.pad(errors[threshold_indices], margin, "edge")
    smoothed_errors = np.convolve(padded, np.ones(2 * margin + 1, np.int64), "valid")
    minima = np.flatnonzero(smoothed_errors == smoothed_errors.min())
    return threshold_indices[minima[len(minima) // 2]]


def _sample_by_hash(ids: DataFrame, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` rows of id columns by hash, independently of partitioning."""
    sample = ids.orderBy(xxhash64(*ids.columns), *ids.columns).limit(max_rows).toArrow()
    return np.column_stack([column.to_numpy() for column in sample.columns]).astype(
        np.int64
    )


def _minimise_pair_loss(
    features: np.ndarray, pair_indices: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimize the L2-regularized logistic loss on (winner - loser) using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for start in range(0, len(pair_indices), PAIRS_PER_BATCH):
            winners, losers = pair_indices[start : start + PAIRS_PER_BATCH].T
            differences = features[winners] - features[losers]
            misrank_prob = 1 / (1 + np.exp(differences @ weights))
            gradient -= differences.T @ misrank_prob
            hessian += (
                differences.T * (misrank_prob * (1 - misrank_prob))
            ) @ differences
        # Use lstsq() because solve() calls OpenBLAS's threaded LU, which can hang after a fork.
        step = np.linalg.lstsq(hessian, gradient)[0]
        weights -= step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return weights
