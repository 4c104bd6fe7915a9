import math
import random
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from scanlake.llm import search
from scanlake.llm.search import (
    VectorSummary,
    compute_segment_statistics,
    filter_pairs_by_bounds,
    search_top_k,
)
from tests.event_log import moved_rows
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import collect_sorted_rows


def vectors(spark, rows, element_type="bigint"):
    return spark.createDataFrame(rows, f"vec_id bigint, vector array<{element_type}>")


def brute_force_top_k(queries, candidates, k, metric):
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            a * b if metric == "inner_product" else (a - b) ** 2 for a, b in pairs
        )

    sign = -1 if metric == "inner_product" else 1
    for query_id, query in queries:
        scored = [
            (n, score(query, vector)) for n, vector in candidates if n != query_id
        ]
        top_k = sorted(scored, key=lambda pair: (sign * pair[1], pair[0]))[:k]
        yield from ((query_id, rank, *pair) for rank, pair in enumerate(top_k, 1))


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("block_values", [2_000, 10**6])
def test_results_match_brute_force_with_many_ties(spark, metric, block_values):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-2, 2) if n % 3 else 2 for _ in range(17)])
        for n in range(1300)
    ]
    result_df = search_top_k(
        vectors(spark, rows[::10]), vectors(spark, rows), 5, metric, block_values
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(rows[::10], rows, 5, metric)
    )
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_pilot_search_preserves_results_and_shuffles_candidates_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "PILOT_BYTES", 0)
    rng = random.Random(2)
    rows = [(n, [rng.randint(-3, 3) for _ in range(9)]) for n in range(4000)]
    with moved_rows(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(
            search_top_k(
                vectors(spark, rows[:9]), vectors(spark, rows), 3, block_values=30
            )
        )
    assert actual == list(brute_force_top_k(rows[:9], rows, 3, "inner_product"))
    assert metrics.shuffled < 1.2 * len(rows)


def test_ignores_invalid_vectors_and_duplicate_ids(spark):
    valid = [
        (1, [0.5, -1.0]),
        (2, [2.0]),
        (3, []),
        (4, [0.0, 0.0, 8.0]),
        (5, [-1.0, 4.0]),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
    ]
    duplicates = [(1, [0.5, -1.0]), (2, [3.0])]
    df = with_conflicting_columns(
        vectors(spark, valid + invalid + duplicates, "double")
    )
    assert collect_sorted_rows(search_top_k(df, df, 9)) == list(
        brute_force_top_k(valid, valid, 9, "inner_product")
    )


def test_large_integer_scores_are_exact_or_raise_on_overflow(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    result_df = search_top_k(vectors(spark, rows[:1]), vectors(spark, rows), 1)
    assert collect_sorted_rows(result_df) == [(1, 1, 3, 2**60 + 3)]
    overflow_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PySparkException, match="may not fit"):
        search_top_k(overflow_df, overflow_df, 1).collect()


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = vectors(spark, [])
    one_row_df = vectors(spark, [(1, [1])])
    for queries_df, candidates_df in [
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert search_top_k(queries_df, candidates_df, 3).collect() == []


def test_finer_segments_give_tighter_lower_bounds():
    pair = np.random.default_rng(0).normal(size=(2, 64))
    bounds = [
        np.square(np.subtract(*compute_segment_statistics(pair, n))).sum()
        for n in (2, 8, 32)
    ]
    assert (
        bounds == sorted(bounds) and bounds[-1] <= np.square(np.subtract(*pair)).sum()
    )


def test_bounds_prune_most_pairs_of_smooth_vectors():
    random_walks = np.random.default_rng(0).normal(size=(400, 64)).cumsum(axis=1)
    summary = VectorSummary.of(
        pa.table({"vec_id": range(400), "vector": random_walks.tolist()}), 64
    )
    distances = np.square(random_walks[:, None] - random_walks).sum(axis=2)
    row_indices, _ = filter_pairs_by_bounds(
        summary, summary, -np.sort(distances)[:, 5], by_distance=True
    )
    assert (
        np.bincount(row_indices).min() >= 5 and len(row_indices) < 0.03 * distances.size
    )
