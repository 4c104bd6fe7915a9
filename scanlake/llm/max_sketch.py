"""Exact top-k search over sparse impact vectors, pruned with hashed max-sketches.

Each document's sketch has a fixed number of slots. Every term is hashed to a slot, which stores the
maximum impact of its terms (Bruch, Nardini, Ingber and Liberty, "An approximate algorithm for maximum
inner product search over streaming sparse vectors", 2023). Scoring a query against the sketch
therefore gives an upper bound on the true score. Documents are rescored exactly in descending order
of that bound until it falls below the current k-th best score, so pruning never drops a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

DEFAULT_SLOTS = 1024
QUERIES_PER_BATCH = 512
LOOKUPS_PER_STEP = 1 << 18

# Bounds are summed in float64, so inflate them by a margin well above any rounding error.
_BOUND_SAFETY_FACTOR = 1 + 1e-9
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_to_slots(terms: np.ndarray, slots: int) -> np.ndarray:
    return (terms.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.int64
    ) % slots


@dataclass(frozen=True)
class Impacts:
    """A sparse (COO) impact matrix sorted by (``rows``, ``terms``), with a document ID per row."""

    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def sketches(self, slots: int) -> np.ndarray:
        max_impacts = np.zeros(slots * len(self.ids))
        flat_indices = hash_to_slots(self.terms, slots) * len(self.ids) + self.rows
        np.maximum.at(max_impacts, flat_indices, self.values.astype(np.float64))
        return max_impacts.reshape(slots, -1)


class SketchSearch:
    """Track each query's top ``k`` document ``ids`` and positive ``scores`` as documents are added.

    Each query is an array of distinct term IDs, and ``weights`` holds a non-negative weight per
    term. Ties are broken by ascending ID. ``rescored`` counts the exact scores computed.
    """

    def __init__(
        self, queries: Sequence[np.ndarray], weights: np.ndarray, k: int, slots: int
    ):
        self._queries = queries
        self._weights = weights
        self._k = k
        self._slots = slots
        self.ids = [np.empty(0, np.int64)] * len(queries)
        self.scores = [np.empty(0, np.int64)] * len(queries)
        self._thresholds = np.ones(len(queries), np.int64)
        self.rescored = 0

    def add(self, documents: Impacts) -> None:
        sketches = documents.sketches(self._slots)
        posting_keys = documents.rows * len(self._weights) + documents.terms
        for start in range(0, len(self._queries), QUERIES_PER_BATCH):
            batch_bounds = (
                self._folded(self._queries[start : start + QUERIES_PER_BATCH])
                @ sketches
            )
            for query_index, bounds in enumerate(
                batch_bounds * _BOUND_SAFETY_FACTOR, start
            ):
                self._rescore(query_index, bounds, documents, posting_keys)

    def _folded(self, queries: Sequence[np.ndarray]) -> np.ndarray:
        """Sum each query's term weights by slot, so one matrix product computes all the bounds."""
        terms = np.concatenate(queries)
        rows = np.repeat(np.arange(len(queries)), list(map(len, queries)))
        flat_indices = rows * self._slots + hash_to_slots(terms, self._slots)
        slot_weights = np.bincount(
            flat_indices, self._weights[terms], len(queries) * self._slots
        )
        return slot_weights.reshape(len(queries), self._slots)

    def _rescore(
        self,
        query_index: int,
        bounds: np.ndarray,
        documents: Impacts,
        posting_keys: np.ndarray,
    ) -> None:
        """Compute exact scores for candidates in batches, in descending order of upper bound.

        The batch size doubles, up to a limit, while bounds stay high (e.g. for duplicate documents).
        """
        terms = self._queries[query_index]
        max_batch_size = max(1, LOOKUPS_PER_STEP // len(terms))
        batch_size = min(2 * self._k, max_batch_size)
        candidates = np.flatnonzero(bounds >= self._thresholds[query_index])
        candidates = candidates[np.argsort(-bounds[candidates])]
        while len(candidates):
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            lookup_keys = rows[:, None] * len(self._weights) + terms
            positions = np.searchsorted(posting_keys, lookup_keys).clip(
                max=len(posting_keys) - 1
            )
            impacts = np.where(
                posting_keys[positions] == lookup_keys, documents.values[positions], 0
            )
            self._keep_best(
                query_index, documents.ids[rows], impacts @ self._weights[terms]
            )
            self.rescored += len(rows)
            candidates = candidates[bounds[candidates] >= self._thresholds[query_index]]
            batch_size = min(2 * batch_size, max_batch_size)

    def _keep_best(self, query_index: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if (meets_threshold := scores >= self._thresholds[query_index]).any():
            ids = np.concatenate([self.ids[query_index], ids[meets_threshold]])
            scores = np.concatenate([self.scores[query_index], scores[meets_threshold]])
            top_indices = np.lexsort((ids, -scores))[: self._k]
            self.ids[query_index], self.scores[query_index] = (
                ids[top_indices],
                scores[top_indices],
            )
            if len(top_indices) == self._k:
                self._thresholds[query_index] = scores[top_indices[-1]]
