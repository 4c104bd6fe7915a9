from itertools import combinations
from random import Random

import pytest

from scanlake.llm import spelling
from scanlake.llm.spelling import group_variants, vocabulary, extract_word_occurrences
from scanlake.session import defaults
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def create_word_counts_df(spark, rows):
    return create_df(spark, {"word": "string", "n": "bigint"}, rows)


def is_one_deletion_apart(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_variants(word_counts, pairs=None):
    neighbours = {word: [] for word in word_counts}
    for left, right in (
        combinations(sorted(word_counts, key=len), 2) if pairs is None else pairs
    ):
        if is_one_deletion_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)

    def find_form(word):
        best = min(
            neighbours[word],
            key=lambda other: (-word_counts[other], other),
            default=None,
        )
        return best if word_counts.get(best, 0) >= 10 * word_counts[word] else None

    def find_root(word):
        return word if find_form(word) is None else find_root(find_form(word))

    return [
        (
            word,
            find_form(word),
            find_root(word),
            n,
            len(neighbours[word]),
            word_counts.get(find_form(word)),
        )
        for word, n in sorted(word_counts.items())
    ]


@pytest.mark.parametrize("shard_letters", [spelling.SHARD_LETTERS, 40])
def test_groups_match_brute_force_across_shard_sizes(spark, monkeypatch, shard_letters):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", shard_letters)
    rng = Random(1)
    # The letters "a" and "n" map to the same trie bucket.
    words = ("".join(rng.choices("aanbé𝔘\0", k=rng.randrange(7))) for _ in range(1500))
    word_counts = {word: 4 ** rng.randrange(8) for word in words}
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert collect_sorted_rows(
            group_variants(create_word_counts_df(spark, word_counts.items()))
        ) == reference_variants(word_counts)


def test_common_prefix_does_not_cause_shard_skew(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", 3000)
    words_df = create_word_counts_df(
        spark, [(f"counterrevolution{n:04d}", 1) for n in range(3000)]
    )
    shard_sizes = [
        size
        for _, size in spelling._assign_shards(words_df)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert max(shard_sizes) <= 150 and sum(shard_sizes) < 12 * 3000


def test_forms_resolve_to_root_and_ties_break_alphabetically(spark):
    word_counts = {
        "speling": 2,
        "spelling": 20,
        "spellings": 200,
        "smellings": 2000,
        "swellings": 2000,
    }
    assert collect_sorted_rows(
        group_variants(create_word_counts_df(spark, word_counts.items())),
        "word",
        "form",
        "root",
    ) == [
        ("smellings", None, "smellings"),
        ("speling", "spelling", "smellings"),
        ("spelling", "spellings", "smellings"),
        ("spellings", "smellings", "smellings"),
        ("swellings", None, "swellings"),
    ]


def test_group_variants_edge_cases(spark):
    long_word = "xy" * 150_000
    rows = [(None, 5), ("b", None), ("c", 0), ("", 1), ("a", 5), ("a", 5)]
    rows += [(long_word, 10), (long_word[1:], 1)]
    assert collect_sorted_rows(
        group_variants(with_conflicting_columns(create_word_counts_df(spark, rows)))
    ) == [
        ("", "a", "a", 1, 1, 10),
        ("a", None, "a", 10, 1, None),
        (long_word, None, long_word, 10, 1, None),
        (long_word[1:], long_word, long_word, 1, 1, 10),
    ]
    assert group_variants(create_word_counts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="circles"):
        group_variants(create_word_counts_df(spark, rows), ratio=1)


def test_vocabulary_counts_maximal_letter_sequences(spark):
    rows = [
        (1, "ÉCLAIRCISSEMENT-Éclaircissement2éclaircissement"),
        (1, "uncopyrightable"),
    ]
    rows += make_edge_case_rows()
    occurrences_df = extract_word_occurrences(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_sorted_rows(vocabulary(occurrences_df, min_length=9)) == [
        ("Éclaircissement", 2)
    ]
    assert (
        vocabulary(extract_word_occurrences(create_documents_df(spark, []))).collect()
        == []
    )
