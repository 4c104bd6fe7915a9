import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from scanlake.llm.hamming import plan_segments, group_by_hamming_distance
from scanlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from scanlake.session import defaults
from tests.event_log import moved_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def reference_groups(fingerprints, max_distance):
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def corpus():
    near_duplicates = [
        (100 + n, f"{generate_prose(n % 4, 900)} {'extra ' * (n // 4)}")
        for n in range(24)
    ]
    short_docs = [
        (1, "One"),
        (2, "ONE"),
        (3, "a b c"),
        (4, "É b"),
        (5, "é b"),
        (6, "a b c d e"),
    ]
    return [
        *near_duplicates,
        *short_docs,
        (None, generate_prose(0, 900)),
        *make_edge_case_rows(),
    ]


def test_components_match_brute_force(spark):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in corpus()]
    groups = reference_groups([value for _, value in fingerprints], 4)
    assert any(len(group) > 2 for group in groups.values())

    def get_min_doc_id(value):
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in groups[value] and doc_id is not None
        )
        return min(ids, default=None)

    result_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, corpus()))
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, get_min_doc_id(row[1])) for row in fingerprints
    )


def test_deduplication_keeps_only_first_row_per_group(spark):
    rows = sorted(corpus(), key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 4)
    first_row_by_group = {
        groups[value]: row for row, value in reversed(list(zip(rows, fingerprints)))
    }
    docs_df = with_conflicting_columns(create_documents_df(spark, corpus()))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        first_row_by_group.values()
    )


@pytest.mark.parametrize(("segments", "block"), [(2, 2048), (3, 2048), (4, 8)])
def test_groups_match_brute_force_across_segment_counts_and_block_sizes(
    spark, segments, block
):
    rng = random.Random(segments)

    def flip_bits(value, num_bits, positions=range(64)):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
        )

    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(300)]
    neighbours = [flip_bits(centre, 3 + i % 3) for i, centre in enumerate(centres)]
    dense_cluster = [flip_bits(-1, 7, range(40)) for _ in range(300)]
    chain = [0]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], 4))
    fingerprints = [*centres, *neighbours, *dense_cluster, *chain, *chain]

    fingerprints_df = create_df(spark, {"fingerprint": "bigint"}, zip(fingerprints))
    actual = {}
    for value, group in group_by_hamming_distance(
        fingerprints_df, 4, segments, block
    ).collect():
        actual.setdefault(group, set()).add(value)
    expected = {
        group for group in reference_groups(fingerprints, 4).values() if len(group) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_shuffles_only_duplicate_candidates_and_only_once(spark, tmp_path):
    rows = [(n, generate_prose(n % 180, 20)) for n in range(200)]
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
        with moved_rows(spark, tmp_path) as metrics:
            assert collect_sorted_rows(deduplicated_df) == rows[:180]
    # The join shuffles the 20 duplicate rows and their 20 join keys.
    assert 40 <= metrics.shuffled < 45


def test_segment_radii_satisfy_pigeonhole_bound():
    for distance in range(12):
        for num_segments in range(1, 9):
            assert (
                sum(
                    segment.radius + 1
                    for segment in plan_segments(num_segments, distance)
                )
                == distance + 1
            )


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
