import random
from itertools import combinations

import pytest

from scanlake.llm import decontamination
from scanlake.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    decontaminate,
    find_overlaps,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows


def create_benchmark_df(spark, rows):
    return create_df(spark, {"item_id": "bigint", "text": "string"}, rows)


def has_overlap(doc, item):
    """Return whether any alignment has at least 11 matching words in a 13-word window."""
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= pos < len(doc) and doc[pos] == word
            for pos, word in enumerate(item, shift)
        ]
        if any(sum(matches[start : start + 13]) >= 11 for start in range(len(item))):
            return True
    return False


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join(
            [
                *generate_words(2, 5),
                *("zz" if pos in positions else w for pos, w in enumerate(item)),
            ]
        )
        for positions in substitutions
    )
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_benchmark_df(spark, [(1, " ".join(item))])
    report = collect_sorted_rows(
        build_contamination_report(docs_df, benchmark_df), "doc_id", "contaminated"
    )
    assert report == [
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    ]


@pytest.mark.parametrize("sieve_bits", [64, 2**20])
def test_overlaps_match_brute_force_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(3)
    items = [rng.choices("abc", k=rng.randint(11, 30)) for _ in range(12)]
    texts = [rng.choices("abc", k=rng.randint(0, 80)) for _ in range(60)]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap(text, item)
    ]
    assert 20 < len(expected) < 300
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(
        docs_df, create_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert (
        collect_sorted_rows(overlaps_df.select("doc_id", "item_id").distinct())
        == expected
    )


def test_finds_span_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = generate_words(4, 30)
    text = f"{generate_prose(5, 50_000)}\n“{', '.join(item).upper()}”"
    overlaps_df = find_overlaps(
        create_documents_df(spark, [(1, text)]),
        create_benchmark_df(spark, [(7, " ".join(item))]),
    )
    assert collect_sorted_rows(overlaps_df) == [(1, 7, 50_000, 50_030, 30)]


def test_finds_items_of_any_length_and_reports_short_items_separately(spark):
    items = {size: [f"item{size}word{n}" for n in range(size)] for size in range(1, 13)}
    texts = {size: ["a", *item, "b"] for size, item in items.items()}
    texts |= {-size: ["a", *item[:-1], "b"] for size, item in items.items()}
    docs_df = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in texts.items()]
    )
    benchmark_df = create_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in items.items()]
    )
    report = collect_sorted_rows(
        build_contamination_report(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_short_items",
    )
    assert report == [(n, n >= 8 or n == -12, int(0 < n < 8)) for n in sorted(texts)]
    clean_df = decontaminate(docs_df, benchmark_df, OverlapRule(min_words=1))
    assert collect_sorted_rows(clean_df, "doc_id") == [(n,) for n in range(-11, 0)]


def reference_alignments(doc, item):
    for shift in range(-len(item), len(doc)):
        matches = [
            pos
            for pos, w in enumerate(item, shift)
            if 0 <= pos < len(doc) and doc[pos] == w
        ]
        windows = (
            [pos for pos in matches if start <= pos < start + 13] for start in matches
        )
        if overlap_positions := {
            pos for window in windows if len(window) >= 11 for pos in window
        }:
            yield min(overlap_positions), max(overlap_positions) + 1, len(
                overlap_positions
            )


def test_merges_alignments_of_repetitive_texts_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "STRETCH_WORDS", 16)
    rng = random.Random(5)
    items, texts = (
        [rng.choices("00001", k=size) for size in (14, 33, 70)] for _ in range(2)
    )
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    overlaps_df = find_overlaps(
        docs_df, create_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert collect_sorted_rows(overlaps_df) == sorted(
        (doc_id, item_id, *alignment)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for alignment in reference_alignments(text, item)
    )


def test_handles_single_repeated_word_in_document_and_item(spark):
    docs_df = create_documents_df(spark, [(1, "0 " * 100_000)])
    benchmark_df = create_benchmark_df(spark, [(1, "0 " * 400)])
    assert collect_sorted_rows(build_contamination_report(docs_df, benchmark_df)) == [
        (1, True, 1, 400, 0)
    ]


def test_evaluates_edge_case_rows_independently(spark):
    leaked_items = [
        (1, generate_prose(9004, 20)),
        (1, generate_prose(9004, 20)),
        (None, generate_prose(9006, 20)),
    ]
    benchmark_df = create_benchmark_df(
        spark, [*leaked_items, (2, generate_prose(9007, 20)), (3, None), (4, "")]
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    report_df = build_contamination_report(
        docs_df, with_conflicting_columns(benchmark_df)
    )
    assert report_df.count() == len(make_edge_case_rows())
    assert collect_sorted_rows(report_df.filter("contaminated")) == [
        (doc_id, True, 1, 20, 0) for doc_id in (None, 9004, 9004, 9005)
    ]
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (-7,),
        (9001,),
        (9002,),
        (9003,),
        (9005,),
        (2**62,),
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, generate_prose(1, 30))]
    assert (
        build_contamination_report(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        collect_sorted_rows(
            decontaminate(
                create_documents_df(spark, rows), create_benchmark_df(spark, [])
            )
        )
        == rows
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("11111",))


def test_finds_every_occurrence_of_item_repeated_thousands_of_times(spark):
    item = " ".join(generate_words(1, 40))
    docs_df = create_documents_df(spark, [(1, " ".join([item] * 6000))])
    assert collect_sorted_rows(
        find_overlaps(docs_df, create_benchmark_df(spark, [(5, item)]))
    ) == [(1, 5, start, start + 40, 40) for start in range(0, 240_000, 40)]


def test_handles_document_containing_entire_large_benchmark(spark):
    items = [(n, " ".join(generate_words(n, 40))) for n in range(6000)]
    docs_df = create_documents_df(spark, [(1, "\n".join(text for _, text in items))])
    assert collect_sorted_rows(
        build_contamination_report(docs_df, create_benchmark_df(spark, items))
    ) == [(1, True, 6000, 40, 0)]
