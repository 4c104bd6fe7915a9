"""Bin packing plans for training sequences, computed from a histogram of piece lengths alone.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Large lengths are
sorted into groups of equal cardinality and rounded up to each group's maximum. A linear program
chooses the best mix of configurations of these few sizes. The actual lengths then replace the
rounded ones, and the small pieces are added by best fit. Runtime depends on the capacity and the
number of groups, not on the number of pieces.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

log = logging.getLogger(__name__)

# The linear program stops once its relative optimality gap is proven to be within this tolerance.
TOLERANCE = 2e-4
MAX_PRICINGS = 2000
SMALL_PIECE_FRACTIONS = (1 / 3, 1 / 4, 1 / 8)
# Rounding more pieces wastes about this fraction, so it cannot improve a plan that wastes less.
ROUNDING_WASTE = 1e-3


class PackingPattern(NamedTuple):
    """A layout of (length, repeats) ``runs`` used by ``sequences`` sequences, each with ``room`` free."""

    room: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, num_sequences: int) -> PackingPattern:
        return PackingPattern(
            self.room - length * repeats, (*self.runs, (length, repeats)), num_sequences
        )


def find_best_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Try several small-piece thresholds and return the plan with the fewest sequences.

    A high threshold rounds fewer pieces, which works best when there are enough short pieces to
    fill the gaps. A low threshold optimises more pieces, which works best otherwise.
    """
    lower_bound = math.ceil(
        sum(length * n for length, n in histogram.items()) / capacity
    )
    plans: dict[int, list[PackingPattern]] = {}
    for small_share in SMALL_PIECE_FRACTIONS:
        plan = plan_sequences(histogram, capacity, small_share=small_share)
        plans.setdefault(sum(pattern.sequences for pattern in plan), plan)
        if min(plans) <= lower_bound * (1 + ROUNDING_WASTE):
            break
    return plans[min(plans)]


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 256,
    small_share: float = 1 / 4,
) -> list[PackingPattern]:
    """Return patterns that pack exactly the pieces in ``histogram``, which maps length to count.

    Pieces of up to ``small_share * capacity`` are considered small. Rounding wastes about
    ``1 / groups`` of the space, part of which is filled by small pieces. Leftover large pieces are
    fewer, so they are regrouped more finely for as long as each pass at least halves their count.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    small_threshold = int(capacity * small_share)
    # Pieces too long to share a sequence with a large piece do not need optimising.
    large_pieces = {
        size: n
        for size, n in histogram.items()
        if small_threshold < size < capacity - small_threshold
    }
    deferred_pieces = Counter(
        {size: n for size, n in histogram.items() if size not in large_pieces}
    )

    patterns: list[PackingPattern] = []
    unplaced = Counter(large_pieces)
    previous_count = math.inf
    while 0 < 2 * unplaced.total() <= previous_count:
        previous_count = unplaced.total()
        new_patterns, unplaced = _pack_large_pieces(unplaced, capacity, groups)
        patterns += new_patterns
    return pack_best_fit_decreasing(patterns, deferred_pieces + unplaced, capacity)


def _pack_large_pieces(
    large_pieces: Counter[int], capacity: int, groups: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Round lengths up, solve the linear program and substitute the actual lengths back in.

    Return the patterns that cannot fit another large piece, and the pieces left unplaced.
    """
    group_members = build_linear_groups(large_pieces, groups)
    demands = {size: lengths.total() for size, lengths in group_members.items()}
    patterns = []
    unplaced = large_pieces.copy()
    min_length = min(large_pieces)
    for sizes, usage in solve_configuration_lp(demands, capacity):
        candidates = [PackingPattern(capacity, (), math.floor(usage))]
        for size in sizes:
            candidates = [
                variant
                for pattern in candidates
                for variant in _substitute_actual_lengths(pattern, group_members[size])
            ]
        patterns += [pattern for pattern in candidates if pattern.room < min_length]
    for pattern in patterns:
        for length, repeats in pattern.runs:
            unplaced[length] -= repeats * pattern.sequences
    return patterns, +unplaced


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter[int]]:
    """Split the sorted pieces into groups of equal cardinality, keyed by their maximum length."""
    cardinality = math.ceil(sum(histogram.values()) / groups)
    group_members: dict[int, Counter[int]] = defaultdict(Counter)
    rounded_size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            group_members[rounded_size][length] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return dict(group_members)


def solve_configuration_lp(
    demands: Mapping[int, int], capacity: int, max_pricings: int = MAX_PRICINGS
) -> list[tuple[list[int], float]]:
    """Return the configurations and fractional usage counts that meet the demands at minimum cost.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961). Logs
    a warning with the remaining gap if it has not converged after ``max_pricings`` pricing rounds.
    """
    if not demands:
        return []
    sizes = np.array(list(demands))
    # Perturb the demands, since equal values make the simplex method stall.
    perturbed_demands = np.array(list(demands.values())) * np.random.default_rng(
        0
    ).uniform(1, 1 + 1e-6, len(sizes))
    basis, inverse, usage = _build_initial_basis(sizes, perturbed_demands, capacity)
    lower_bound = perturbed_demands @ sizes / capacity
    for _ in range(max_pricings):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (candidates @ dual_prices).max())
        if usage.sum() <= lower_bound * (1 + TOLERANCE) + 0.5:
            break
        for _ in range(len(sizes)):
            candidate_values = candidates @ dual_prices
            entering = candidates[candidate_values.argmax()]
            if candidate_values.max() <= 1 + TOLERANCE / 2:
                break
            direction = inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = usage[leaving] / direction[leaving]
            pivot = inverse[leaving] / direction[leaving]
            usage = np.maximum(0, usage - step * direction)
            dual_prices = dual_prices - (direction.sum() - 1) * pivot
            inverse -= np.outer(direction, pivot)
            usage[leaving], inverse[leaving], basis[leaving] = step, pivot, entering
    else:
        log.warning(
            "After %d pricings the plan takes %.1f sequences; the best takes at least %.1f",
            *(max_pricings, usage.sum(), lower_bound),
        )
    return [
        (np.repeat(sizes, counts.astype(int)).tolist(), num_uses)
        for counts, num_uses in zip(basis, usage)
    ]


def pack_best_fit_decreasing(
    patterns: list[PackingPattern], unplaced: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each piece, longest first, to the fullest sequence it fits in, or to a new sequence."""
    patterns = sorted(patterns)
    for length, count in sorted(unplaced.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(patterns, (length,))
            fits_existing = best_fit_index < len(patterns)
            target = (
                patterns.pop(best_fit_index)
                if fits_existing
                else PackingPattern(capacity, (), count)
            )
            repeats = min(target.room // length, count)
            num_sequences = min(target.sequences, count // repeats)
            insort(patterns, target.extended(length, repeats, num_sequences))
            if fits_existing and num_sequences < target.sequences:
                insort(
                    patterns,
                    target._replace(sequences=target.sequences - num_sequences),
                )
            count -= repeats * num_sequences
    return patterns


def _build_initial_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one configuration per size, each filled largest first and used until a size runs out.

    The resulting basis is triangular, so it can be inverted by substitution. A general inversion
    would use OpenBLAS's threaded LU, which can hang in a process that has forked to start Spark.
    """
    basis, inverse = np.zeros((2, len(sizes), len(sizes)))
    usage, unmet_demands = np.zeros(len(sizes)), demands.copy()
    remaining_indices = np.argsort(-sizes).tolist()
    for index, counts in enumerate(basis):
        free_space = capacity
        for size_index in remaining_indices:
            if sizes[size_index] <= free_space:
                counts[size_index], free_space = divmod(free_space, sizes[size_index])
        limiting_index = min(
            np.flatnonzero(counts), key=lambda i: unmet_demands[i] / counts[i]
        )
        usage[index] = unmet_demands[limiting_index] / counts[limiting_index]
        unmet_demands = np.maximum(0, unmet_demands - usage[index] * counts)
        inverse[index] = (
            -(basis[:index, limiting_index] @ inverse[:index]) / counts[limiting_index]
        )
        inverse[index, limiting_index] = 1 / counts[limiting_index]
        remaining_indices.remove(limiting_index)
    return basis, inverse, usage


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each size, the configuration with the highest total price that includes it."""
    # Fill the DP table in blocks of the smallest size: each block depends only on earlier blocks.
    block_size, padding = sizes.min(), sizes.max()
    values = np.concatenate(
        [np.full(padding, -np.inf), np.zeros(capacity + block_size + 1)]
    )
    choices = np.full(capacity + block_size + 1, -1)
    windows = sliding_window_view(values, block_size)
    for start in range(block_size, capacity + 1, block_size):
        candidate_values = windows[padding + start - sizes] + dual_prices[:, None]
        best_values = candidate_values.max(axis=0)
        values[padding + start : padding + start + block_size] = np.maximum(
            best_values, 0
        )
        choices[start : start + block_size] = np.where(
            best_values > 0, candidate_values.argmax(axis=0), -1
        )

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(choices[free_space] >= 0)):
        size_indices = choices[free_space[active_rows]]
        configurations[active_rows, size_indices] += 1
        free_space[active_rows] -= sizes[size_indices]
    return configurations


def _substitute_actual_lengths(
    pattern: PackingPattern, lengths: Counter[int]
) -> Iterator[PackingPattern]:
    """Move one piece from ``lengths`` into each of the pattern's sequences, until none are left."""
    remaining_sequences = pattern.sequences
    while remaining_sequences and lengths:
        length, count = lengths.popitem()
        num_assigned = min(count, remaining_sequences)
        if num_assigned < count:
            lengths[length] = count - num_assigned
        remaining_sequences -= num_assigned
        yield pattern.extended(length, 1, num_assigned)
    if remaining_sequences:
        yield pattern._replace(sequences=remaining_sequences)
