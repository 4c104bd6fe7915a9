import math
import random
import struct
import subprocess
import sys
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest

from scanlake.llm.linear_grouping import (
    solve_configuration_lp,
    pack_best_fit_decreasing,
    plan_sequences,
    build_linear_groups,
    find_best_packing_plan,
)
from scanlake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import library
from tests.support import create_df, sort_rows, collect_sorted_rows

TOKENIZER = "word_bpe_49k.json"
PIECE_COLUMNS = {
    "doc_id": "bigint",
    "piece": "int",
    "length": "bigint",
    "offset": "string",
    "rank": "int",
}


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the count."""
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    count = 0
    for _, pieces in groupby(placements, key=lambda placement: placement[0]):
        end, count = 0, count + 1
        for _, offset, length in pieces:
            assert offset == end
            end += length
        assert end <= capacity
    return count


def count_planned_sequences(plan):
    return sum(pattern.sequences for pattern in plan)


def test_plans_place_every_piece_exactly_once():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.choice([1, 2, 7, 40, 300])
        histogram = {
            rng.randint(1, capacity): rng.choice([1, 2, 50, 10**10])
            for _ in range(rng.randint(0, 40))
        }
        placed_counts = Counter()
        for free_space, runs, num_sequences in plan_sequences(
            histogram, capacity, rng.choice([1, 5, 64])
        ):
            assert num_sequences > 0 and 0 <= free_space == capacity - sum(
                n * length for length, n in runs
            )
            for length, repeats in runs:
                placed_counts[length] += repeats * num_sequences
        assert placed_counts == histogram


def test_linear_groups_have_equal_size_and_round_lengths_up():
    assert build_linear_groups({9: 1, 8: 3, 7: 1, 5: 3}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 7: 1, 5: 1},
        5: {5: 2},
    }


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert (
        count_planned_sequences(pack_best_fit_decreasing([], histogram, 1000)) == 11_000
    )
    assert (
        count_planned_sequences(
            plan_sequences(histogram, 1000, groups=100, small_share=1 / 16)
        )
        == 9000
    )


def test_plan_for_billions_of_pieces_is_close_to_lower_bound():
    rng = random.Random(1)
    sample = Counter(int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(100_000))
    histogram = {length: count * 10**5 for length, count in sample.items()}
    lower_bound = sum(length * count for length, count in histogram.items()) / 2048
    assert (
        count_planned_sequences(plan_sequences(histogram, 2048)) < 1.004 * lower_bound
    )


def test_small_piece_threshold_adapts_to_length_distribution():
    without_short_pieces = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert (
        count_planned_sequences(find_best_packing_plan(without_short_pieces, 1000))
        < 9050
    )
    rng = random.Random(2)
    mostly_short = Counter(
        int(rng.lognormvariate(5.8, 1.2)) % 2048 + 1 for _ in range(100_000)
    )
    lower_bound = sum(length * count for length, count in mostly_short.items()) / 2048
    assert (
        count_planned_sequences(find_best_packing_plan(mostly_short, 2048))
        < 1.0005 * lower_bound
    )


def test_planning_does_not_hang_after_fork_in_fresh_process():
    # Starting a Spark session forks in the same way.
    script = """
import subprocess
from scanlake.llm.linear_grouping import plan_sequences
subprocess.run(["true"], preexec_fn=lambda: None)
plan_sequences(dict.fromkeys(range(1, 2049), 10), 2048)
"""
    repo_root = Path(__file__).parents[2]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, timeout=60
    )


def test_sequences_match_reference_tokenizer_ids(spark):
    rows = [
        *((n, generate_prose(n, n * 7 % 200)) for n in range(150)),
        *make_edge_case_rows(),
    ]
    rows += [(1000 + n, "a " * n) for n in (254, 255, 256, 511)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, TOKENIZER, 256, end_id=0), 256
    )
    sequences = {
        row.sequence_id: [token_id for (token_id,) in struct.iter_unpack("<I", row.ids)]
        for row in assemble_sequences(packed_df).collect()
    }
    actual = (
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    encoded = [(doc_id, [*library(TOKENIZER)(text or ""), 0]) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, piece, start, ids[start : start + 256])
        for doc_id, ids in encoded
        for piece, start in enumerate(range(0, len(ids), 256))
    )
    lower_bound = sum(len(ids) for _, ids in encoded) / 256
    assert validate_and_count_sequences(packed_df, 256) <= math.ceil(lower_bound * 1.01)


def test_handles_skewed_null_and_zero_lengths(spark):
    rows = [(n % 5000, 0, 30 if n % 3 else 40, "theirs", -1) for n in range(9000)]
    packed_df = pack_pieces(
        create_df(
            spark, PIECE_COLUMNS, [*rows, (1, 1, None, "", -1), (1, 2, 0, "", -1)]
        ),
        100,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed_df.groupBy("rank").count()) == [(-1, 9002)]
    assert (
        collect_sorted_rows(packed_df.filter("piece > 0"), "sequence_id", "offset")
        == [(None, None)] * 2
    )
    assert validate_and_count_sequences(packed_df.filter("piece = 0"), 100) == 3000


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(create_df(spark, PIECE_COLUMNS, [(1, 0, 5000)]), 100)


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), TOKENIZER, 64, 0), 64
        ).collect()
        == []
    )


def brute_force_min_sequences(lengths, capacity, bin_loads=()):
    """Return the minimum number of sequences by trying every placement of every piece."""
    if not lengths:
        return len(bin_loads)
    length, *rest = lengths
    candidates = {(*bin_loads, length)} | {
        tuple(sorted([*bin_loads[:i], load + length, *bin_loads[i + 1 :]]))
        for i, load in enumerate(bin_loads)
        if load + length <= capacity
    }
    return min(
        brute_force_min_sequences(rest, capacity, candidate) for candidate in candidates
    )


def test_small_plans_are_nearly_always_optimal():
    rng = random.Random(4)
    cases = ([rng.randint(8, 60) for _ in range(rng.randint(1, 9))] for _ in range(200))
    optimality_gaps = [
        count_planned_sequences(find_best_packing_plan(Counter(lengths), 100))
        - brute_force_min_sequences(lengths, 100)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 4


def test_solver_logs_optimality_gap_when_stopped_early(caplog):
    demands = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        sum(count for _, count in solve_configuration_lp(demands, 100)) < 901
        and not caplog.text
    )
    solve_configuration_lp(demands, 100, max_pricings=0)
    assert "the best takes at least 900.0" in caplog.text


def test_assembling_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(
                tokenize_into_pieces(create_documents_df(spark, []), TOKENIZER, 8, 0), 8
            )
        ).collect()
        == []
    )
