import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from scanlake.llm import max_sketch
from scanlake.llm.lexical_search import rank_documents
from scanlake.llm.max_sketch import Impacts, SketchSearch
from scanlake.session import defaults
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from tests.llm.test_decontamination import create_benchmark_df
from tests.support import sort_rows, collect_sorted_rows


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_ranking(docs, items, k):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freq = Counter(term for _, terms in doc_terms for term in terms)

    def compute_score(terms, query_terms):
        length_norm = 10 + 90 * terms.total() * num_docs // total_terms
        weights = (
            math.floor(1000 * math.log((num_docs + 1) / (doc_freq[term] + 0.5)))
            for term in query_terms
        )
        impacts = (
            10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm)
            for term in query_terms
        )
        return math.sumprod(weights, impacts)

    ranking = []
    for item_id, text in items:
        scored = [
            (-compute_score(terms, count_terms(text)), doc_id)
            for doc_id, terms in doc_terms
            if doc_id is not None
        ]
        top_k = sorted(pair for pair in scored if pair[0])[:k]
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        ]
    return sort_rows(ranking)


@pytest.mark.parametrize("slots, block_bytes", [(1024, 1 << 20), (3, 600)])
def test_rankings_match_brute_force_for_any_sketch_and_block_size(
    spark, slots, block_bytes
):
    rng = Random(2)
    vocabulary = [*generate_words(1, 150), "Ünï", "ünï", "A1", "a1", "日本"]

    def generate_text(max_words):
        weights = [1 / n for n in range(len(vocabulary), 0, -1)]
        words = rng.choices(vocabulary, weights, k=rng.randint(1, max_words))
        return "".join(word + rng.choice(" _,\n~") for word in words)

    docs = list(
        enumerate([generate_text(60) for _ in range(250)] + [generate_text(9)] * 40)
    )
    rng.shuffle(docs)
    items = list(
        enumerate([generate_text(8) for _ in range(20)] + [dict(docs)[280], "unknown"])
    )
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        ranking_df = rank_documents(
            create_documents_df(spark, docs),
            create_benchmark_df(spark, items),
            5,
            slots=slots,
            block_bytes=block_bytes,
        )
    assert collect_sorted_rows(ranking_df) == reference_ranking(docs, items, 5)


def test_upper_bounds_prune_most_documents_before_exact_scoring():
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, 10**6, (3000, 2000)) * (rng.random((3000, 2000)) < 0.02)
    weights = rng.integers(0, 9000, 2000)
    queries = list(rng.permutation(2000).reshape(-1, 20))
    search = SketchSearch(queries, weights, k=10, slots=512)
    search.add(Impacts(np.arange(3000), *np.nonzero(impacts), impacts[impacts > 0]))
    for terms, ids in zip(queries, search.ids):
        scores = impacts[:, terms] @ weights[terms]
        assert list(ids) == list(np.argsort(-scores, stable=True)[:10])
    assert search.rescored < 0.1 * len(impacts) * len(queries)


def test_handles_edge_case_rows(spark):
    items = [
        (1, generate_prose(9004, 5)),
        (None, f"{generate_prose(9007, 5)} 𝔘 {generate_prose(9003, 3)}"),
    ]
    items += [(3, None), (4, "")]
    duplicate_id_items = [
        (5, generate_prose(9005, 3)),
        (5, generate_prose(9006, 3)),
        items[0],
    ]
    docs_df = create_documents_df(spark, make_edge_case_rows())
    queries_df = create_benchmark_df(spark, items + duplicate_id_items)
    actual = collect_sorted_rows(
        rank_documents(
            with_conflicting_columns(docs_df), with_conflicting_columns(queries_df)
        )
    )
    assert actual == reference_ranking(
        make_edge_case_rows(),
        [*items, (5, f"{duplicate_id_items[0][1]} {duplicate_id_items[1][1]}")],
        10,
    )
    assert {doc_id for _, _, doc_id, _ in actual} == {9003, 9004, 9005, 2**62}


def test_handles_empty_inputs(spark):
    rows = [(1, "some words")]
    for docs, items in [([], rows), (rows, []), ([(1, None)], rows)]:
        ranking_df = rank_documents(
            create_documents_df(spark, docs), create_benchmark_df(spark, items)
        )
        assert ranking_df.collect() == [] and ranking_df.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]


@pytest.mark.parametrize(
    "lookups, most_steps", [(max_sketch.LOOKUPS_PER_STEP, 10), (4, 3000)]
)
def test_rescores_duplicates_in_few_batches_of_bounded_size(
    monkeypatch, lookups, most_steps
):
    monkeypatch.setattr(max_sketch, "LOOKUPS_PER_STEP", lookups)
    rows, terms = np.divmod(np.arange(3000 * 5), 5)
    search = SketchSearch([np.arange(5)], np.full(5, 7), 3, 16)
    batch_sizes = []
    original_keep_best = search._keep_best
    search._keep_best = lambda *args: batch_sizes.append(
        len(args[1])
    ) or original_keep_best(*args)
    search.add(Impacts(np.arange(3000)[::-1], rows, terms, terms + 1))
    assert (
        search.ids[0].tolist() == [0, 1, 2] and search.scores[0].tolist() == [105] * 3
    )
    assert len(batch_sizes) <= most_steps and max(batch_sizes) <= max(1, lookups // 5)
