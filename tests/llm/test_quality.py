import math
from itertools import pairwise

import numpy as np
import pytest

from scanlake.llm.quality import (
    KNOT_QUANTILES,
    fit_threshold,
    fit_classifier,
    fit_ranker,
)
from scanlake.llm.text_statistics import build_character_class_table, measure
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


def generate_low_quality_text(seed):
    """Generate synthetic text that is pipe-delimited, uppercased or repetitive."""
    words = generate_words(seed, 40 + seed % 90)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)][
        seed % 3
    ]


def corpus():
    return [
        (
            n,
            (
                generate_low_quality_text(n)
                if n % 5 == 0
                else generate_prose(n, 40 + n % 90)
            ),
        )
        for n in range(400)
    ]


def test_rejects_unlabelled_low_quality_documents_despite_noisy_labels(spark):
    labels = [(n, int((n % 5 != 0) != (n % 37 == 1))) for n in range(200)]
    labels += [(None, 1), (300, None), (301, 0), (301, 1), (7, 1), (10**6, 0)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, corpus() + make_edge_case_rows())
    )
    classifier = fit_classifier(
        docs_df, create_df(spark, LABEL_COLUMNS, labels), store_rows=True
    )

    scores = classifier.corpus_scores(pass_score=0.3).collect()
    assert len(scores) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3) for row in scores
    )
    unseen_rows = [row for row in scores if row.doc_id in range(200, 400)]
    assert all(row.accepted == (row.doc_id % 5 != 0) for row in unseen_rows)
    assert len({row.score for row in scores if row.doc_id in (-7, 9001, 9002)}) == 1

    filtered_df = classifier.keep(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    accepted_df = classifier.corpus_scores().filter("accepted")
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        accepted_df, "doc_id"
    )


def test_ranks_from_pairwise_preferences_and_thresholds_at_quantile(spark):
    def make_noisy_text(num_symbols):
        return " ".join(generate_words(0, 100 - num_symbols) + ["###"] * num_symbols)

    docs_df = create_documents_df(spark, [(n, make_noisy_text(n)) for n in range(100)])
    pairs = [(a, b) for a in range(0, 100, 3) for b in range(0, 100, 3) if a < b]
    columns = {"winner_id": "bigint", "loser_id": "bigint"}
    ranker = fit_ranker(
        docs_df, create_df(spark, columns, [*pairs, (None, 3), (3, 555)])
    )
    classifier = fit_threshold(docs_df, ranker, reject_share=0.25)
    assert classifier.reject_share == 0.25
    assert collect_sorted_rows(classifier.keep(docs_df), "doc_id") == [
        (n,) for n in range(75)
    ]


def test_threshold_does_not_split_tied_documents(spark):
    docs_df = create_documents_df(
        spark,
        [
            (0, generate_low_quality_text(0)),
            *((n, generate_prose(1, 50)) for n in range(1, 10)),
        ],
    )
    classifier = fit_classifier(
        docs_df, create_df(spark, LABEL_COLUMNS, [(0, 0), (1, 1)]), reject_share=0.5
    )
    assert collect_sorted_rows(classifier.keep(docs_df), "doc_id") == [
        (n,) for n in range(1, 10)
    ]


def test_scores_do_not_depend_on_partitioning(spark):
    docs_df = create_documents_df(spark, corpus())
    labels_df = create_df(
        spark, LABEL_COLUMNS, [(n, int(n % 5 != 0)) for n in range(400)]
    )
    single_partition_model, multi_partition_model = (
        fit_classifier(
            docs_df.repartition(n), labels_df.repartition(n), max_examples=30
        )
        for n in (1, 5)
    )
    assert collect_sorted_rows(
        single_partition_model.corpus_scores()
    ) == collect_sorted_rows(multi_partition_model.corpus_scores())


def test_strengths_and_threshold_match_gradient_descent_reference(spark):
    rows = corpus()[:40]
    char_classes = build_character_class_table()
    pairs = [
        (winner, loser)
        for winner in range(40)
        for loser in range(0, 40, 5)
        if winner % 5
    ]
    docs_df = create_documents_df(spark, rows)
    columns = {"winner_id": "bigint", "loser_id": "bigint"}
    classifier = fit_threshold(
        docs_df, fit_ranker(docs_df, create_df(spark, columns, pairs)), reject_share=0.2
    )

    ramp_features = [
        np.interp(statistic, knot_interval, [0, 1])
        for statistic in np.transpose([measure(char_classes, text) for _, text in rows])
        for knot_interval in pairwise(np.quantile(statistic, KNOT_QUANTILES))
        if knot_interval[1] - knot_interval[0] > 1e-9
    ]
    features = np.transpose(ramp_features)
    weights = np.zeros(len(ramp_features))
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    for _ in range(4000):
        gradient = 8 / len(rows) * weights - (
            feature_diffs.T / (1 + np.exp(feature_diffs @ weights))
        ).mean(axis=1)
        weights -= 0.05 * gradient
    scores = collect_sorted_rows(
        classifier.corpus_scores(), "doc_id", "strength", "accepted"
    )
    assert [strength for _, strength, _ in scores] == pytest.approx(
        features @ weights, abs=1e-5
    )
    assert {doc_id for doc_id, _, accepted in scores if not accepted} == {
        *np.argsort(features @ weights)[:8]
    }


def test_computes_expected_text_statistics():
    ratios = [0.7, 1 / 7, 0.1, 0.1, 0, 0.1, math.log(2), 0.8, 0.2, 0.2, 0, 0, 0.5]
    expected = [math.log(5), *ratios, math.log(2.5)]
    assert measure(build_character_class_table(), "Go to to\n#1 a.") == pytest.approx(
        expected
    )


def test_filters_stored_corpus_without_rescoring(spark):
    docs_df = create_documents_df(spark, corpus()[:50])
    labels_df = create_df(
        spark, LABEL_COLUMNS, [(n, int(n % 5 > 0)) for n in range(50)]
    )
    classifier = fit_classifier(docs_df, labels_df, store_rows=True)
    stored_df = classifier.keep(docs_df)
    rescored_df = classifier.keep(docs_df.filter("doc_id >= 0"))
    assert "ArrowEval" not in get_physical_plan(
        stored_df
    ) and "ArrowEval" in get_physical_plan(rescored_df)
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(rescored_df)
        == [row for row in corpus()[:50] if row[0] % 5]
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 1)], [(5, 0)], [(777, 1), (778, 0)]]
)
def test_rejects_nothing_without_examples_of_both_classes(spark, labels):
    docs_df = create_documents_df(spark, corpus()[:20])
    assert (
        fit_classifier(docs_df, create_df(spark, LABEL_COLUMNS, labels))
        .keep(docs_df)
        .count()
        == 20
    )


def test_handles_empty_corpus(spark):
    classifier = fit_classifier(
        create_documents_df(spark, []),
        create_df(spark, LABEL_COLUMNS, [(1, 1), (2, 0)]),
    )
    assert classifier.corpus_scores().collect() == []
