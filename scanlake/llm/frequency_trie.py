"""Find word pairs at edit distance 1 using a trie of letter frequencies.

Letters are bucketed into groups, and a word's sequence of per-group counts is its path in the
trie. An insertion increments one count; a substitution may also decrement another. A depth-first
search therefore follows a word's counts with a budget of one surplus (+1) and one deficit (-1).
Counts ignore letter order, so the candidates at the leaves must be verified.

The search is vectorized over all words. Edit distance is symmetric, so the surplus is always spent
first: pairs in which the deficit comes first or alone are found by the other word's search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS = 13
VALUES_PER_BATCH = 1 << 19

_NOTHING_SPENT, _SURPLUS_SPENT = 0, 1


class FrequencyTrie:
    """An index over words of length n or n + 1, stored as zero-padded rows of code points.

    Each distinct value in ``roots`` has its own trie, and only words sharing a root are compared.
    """

    def __init__(self, letters: np.ndarray, is_longer: np.ndarray, roots: np.ndarray):
        self._letters = letters
        self._is_longer = is_longer
        self._roots = roots
        groups = letters % GROUPS
        groups[~is_longer, -1] = GROUPS
        self._counts = [(groups == group).sum(axis=1) for group in range(GROUPS)]
        # An edge packs (parent node, count) into one integer; its index in the level is the child ID.
        self._base = letters.shape[1] + 2
        self._levels = []
        nodes = roots
        for counts in self._counts:
            edges, nodes = np.unique(nodes * self._base + counts, return_inverse=True)
            self._levels.append(edges)
        self._by_leaf = np.argsort(nodes, kind="stable")
        self._sizes = np.bincount(nodes)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs at edit distance 1, with their first mismatch position.

        Each pair is emitted once. Pairs in which both words have length n + 1 are excluded.
        """
        batch_size = max(1, VALUES_PER_BATCH // self._letters.shape[1])
        for src_leaves, dst_leaves in self._search():
            pair_counts = self._sizes[src_leaves] * self._sizes[dst_leaves]
            ends = np.cumsum(pair_counts)
            for start in range(0, pair_counts.sum(), batch_size):
                pair_ids = np.arange(start, min(start + batch_size, ends[-1]))
                leaf_pair = np.searchsorted(ends, pair_ids, side="right")
                src_offsets, dst_offsets = np.divmod(
                    pair_ids - (ends - pair_counts)[leaf_pair],
                    self._sizes[dst_leaves[leaf_pair]],
                )
                dedup_mask = (src_leaves[leaf_pair] != dst_leaves[leaf_pair]) | (
                    src_offsets < dst_offsets
                )
                src_rows = self._by_leaf[
                    self._starts[src_leaves[leaf_pair]] + src_offsets
                ]
                dst_rows = self._by_leaf[
                    self._starts[dst_leaves[leaf_pair]] + dst_offsets
                ]
                yield self._verified(src_rows[dedup_mask], dst_rows[dedup_mask])

    def _search(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaves of the shorter words and the leaves reachable within the edit budget."""
        representatives = self._by_leaf[self._starts]
        leaves = np.flatnonzero(~self._is_longer[representatives])
        stack = [(0, _NOTHING_SPENT, leaves, self._roots[representatives[leaves]])]
        while stack:
            level, spent, leaves, nodes = stack.pop()
            if level == GROUPS:
                yield leaves, nodes
                continue
            exact_edges = (
                nodes * self._base + self._counts[level][representatives[leaves]]
            )
            edges = self._levels[level]
            for delta in {_NOTHING_SPENT: (0, 1), _SURPLUS_SPENT: (0, -1)}.get(
                spent, (0,)
            ):
                children = np.searchsorted(edges, exact_edges + delta).clip(
                    max=len(edges) - 1
                )
                if (exists := edges[children] == exact_edges + delta).any():
                    stack.append(
                        (
                            level + 1,
                            spent + abs(delta),
                            leaves[exists],
                            children[exists],
                        )
                    )

    def _verified(
        self, src_rows: np.ndarray, dst_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep pairs whose suffixes match after the first mismatch, in place or shifted by one."""
        src = self._letters[src_rows, :-1]
        dst = self._letters[dst_rows]
        mismatches = src != dst[:, :-1]
        length = src.shape[1]
        num_mismatches = mismatches.sum(axis=1)
        first_mismatch = (
            np.where(num_mismatches, mismatches.argmax(axis=1), length)
            if length
            else num_mismatches
        )
        shifted_mismatches = (src != dst[:, 1:]) & (
            np.arange(length) >= first_mismatch[:, None]
        )
        is_one_edit = np.where(
            self._is_longer[dst_rows],
            ~shifted_mismatches.any(axis=1),
            num_mismatches == 1,
        )
        return src_rows[is_one_edit], dst_rows[is_one_edit], first_mismatch[is_one_edit]
