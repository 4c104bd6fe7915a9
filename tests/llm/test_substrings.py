import random
import re

import pytest

from scanlake.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize("window", [1, 10, 20, 50])
def test_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    source_words = generate_prose(0, 40 * window).split()

    def generate_passage():
        start = rng.randrange(len(source_words))
        excerpt = source_words[start : start + window + rng.randint(-2, 2)]
        return rng.choice(
            [excerpt, ["ha", "Ha"] * window, generate_prose(rng.random(), 7).split()]
        )

    word_lists = (
        [word for _ in range(rng.randint(0, 4)) for word in generate_passage()]
        for _ in range(400)
    )
    rows = [
        (200 - n, rng.choice([" ", "\n", " \t"]).join(words))
        for n, words in enumerate(word_lists)
    ]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows).repartition(5), window
    )
    actual = collect_sorted_rows(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    assert [(*row[:3], split_words(row[3])) for row in actual] == list(
        brute_force_deduplicate(rows, window)
    )


def test_detects_duplicate_window_at_every_offset_pair(spark):
    rows = [
        (
            2 * n + copy_index,
            f"{generate_prose(5000 + 2 * n + copy_index, offset)} {generate_prose(n, 20)}",
        )
        for n in range(13 * 13)
        for copy_index, offset in enumerate(divmod(n, 13))
    ]
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows), 20)
    assert collect_sorted_rows(cleaned_df, "doc_id", "n_removed") == [
        (n, n % 2 * 20) for n, _ in rows
    ]


def test_difference_covers_are_complete_and_sparse():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(AnchorScheme(20).anchors(13_000)) < 4_000


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc y\n")]
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), 3), "removed", "text"
    ) == [
        ([], "a b c"),
        ([(1, 4)], " x\n\ny\n"),
    ]


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *[(9004, generate_prose(9004, 60))] * 3,
        (None, generate_prose(9004, 60)),
        (8, "ha " * 9999),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).coalesce(1)
    cleaned_df = remove_repeated_passages(docs_df, 20)
    assert cleaned_df.count() == len(rows)
    modified_df = cleaned_df.filter("n_removed > 0")
    assert collect_sorted_rows(modified_df, "doc_id", "n_removed") == [
        (None, 60),
        (8, 9998),
    ]
    assert collect_sorted_rows(cleaned_df.filter("doc_id = -7")) == [(-7, 0, 0, [], "")]


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
