"""Exact grouping of 64-bit fingerprints by Hamming distance, using multi-index hashing.

Fingerprints are split into segments, each with its own hash table. By the pigeonhole principle,
two fingerprints that are close overall are very close in at least one segment. It is therefore
enough to probe a small Hamming ball around each segment and verify the full distance of each
candidate (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scanlake.operators.components import find_connected_components
from scanlake.scratch import materialize

# Shuffling one lookup costs about as much as verifying this many matches.
MATCHES_PER_LOOKUP = 300
PAIRS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class Segment:
    """A bit range of the fingerprint and the Hamming radius to search within it."""

    bits: range
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` of the segment's bits."""
        return [
            sum(1 << bit for bit in flipped_bits)
            for num_flips in range(self.radius + 1)
            for flipped_bits in combinations(self.bits, num_flips)
        ]

    def cost(self, num_rows: int) -> float:
        num_lookups = sum(
            math.comb(len(self.bits), num_flips) for num_flips in range(self.radius + 1)
        )
        return num_lookups * (MATCHES_PER_LOOKUP + num_rows / 2 ** len(self.bits))


def plan_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Choose segments and radii so that any pair within ``max_distance`` matches in a segment."""
    radius, remainder = divmod(max_distance, num_segments)
    bounds = pairwise(64 * index // num_segments for index in range(num_segments + 1))
    segments = (
        Segment(range(*pair), radius - (index > remainder))
        for index, pair in enumerate(bounds)
    )
    return [segment for segment in segments if segment.radius >= 0]


def group_by_hamming_distance(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    block_size: int = 2048,
) -> DataFrame:
    """Assign a ``group`` to each distinct ``fingerprint`` with a neighbor within ``max_distance``.

    The group ID is one of the group's fingerprints. The result is exact for any ``num_segments``,
    which defaults to the cheapest value for the row count. A skewed hash table slot is split into
    a grid of cells, each with at most roughly ``block_size`` entries and lookups. Tasks reduce
    their edges to one per fingerprint, so the full set of pairs is never shuffled.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    if num_segments is None:
        num_rows = fingerprints.count()
        num_segments = min(
            range(1, max(1, max_distance) + 1),
            key=lambda count: sum(
                segment.cost(num_rows) for segment in plan_segments(count, max_distance)
            ),
        )
    distinct_df = fingerprints.select("fingerprint").distinct()
    cells = _build_cells(
        _generate_entries_and_lookups(
            distinct_df, plan_segments(num_segments, max_distance)
        ),
        block_size,
    )
    star_edges = cells.mapInArrow(
        partial(_link_cells, max_distance=max_distance), "member bigint, token bigint"
    )
    # A recomputed task may emit different star edges, so materialize them before downstream use.
    components = find_connected_components(materialize(star_edges, "links"))
    return components.select(col("member").alias("fingerprint"), "group").distinct()


def _generate_entries_and_lookups(
    distinct_df: DataFrame, segments: list[Segment]
) -> DataFrame:
    """Emit, per segment, the ``slot`` storing each fingerprint (``is_entry``) and those it probes.

    A slot is the fingerprint with all bits outside the segment set. Distance is symmetric, so
    only slots less than or equal to the fingerprint's home slot are probed.
    """
    struct_exprs = []
    for segment in segments:
        outside_mask = _to_bigint_literal(~sum(1 << bit for bit in segment.bits))
        slot_specs = [(0, True), *((flip, False) for flip in segment.ball())]
        struct_exprs += [
            f"struct({outside_mask}, {_to_bigint_literal(flip)}, {is_entry})"
            for flip, is_entry in slot_specs
        ]
    exploded_specs = inline(expr(f"array({', '.join(struct_exprs)})"))
    home_slot = col("fingerprint").bitwiseOR(col("outside"))
    return (
        distinct_df.select(
            "fingerprint", exploded_specs.alias("outside", "flip", "is_entry")
        )
        .withColumn("slot", home_slot.bitwiseXOR(col("flip")))
        .filter(col("slot") <= home_slot)
        .select("slot", "is_entry", "fingerprint")
    )


def _to_bigint_literal(bits: int) -> str:
    return f"bigint('{(bits + 2**63) % 2**64 - 2**63}')"


def _build_cells(slots_df: DataFrame, block_size: int) -> DataFrame:
    """Split slots into bounded ``entries`` and ``lookups`` arrays that cover each pair once."""
    is_entry = col("is_entry")
    grid_sizes = slots_df.groupBy("slot").agg(
        ceil(count_if(is_entry) / block_size).alias("height"),
        ceil(count_if(~is_entry) / block_size).alias("width"),
    )
    skewed_slots = materialize(
        grid_sizes.filter("height > 1 OR width > 1"), "crowded_slots"
    )

    def explode_salts(size_col: str, use_single_salt: Column) -> Column:
        num_salts = greatest(size_col, lit(1))
        salt = pmod(xxhash64("fingerprint"), num_salts)
        return explode(
            when(use_single_salt, F.array(salt)).otherwise(
                sequence(lit(0), num_salts - 1)
            )
        )

    return (
        slots_df.join(skewed_slots, "slot", "left")
        .withColumn("row", explode_salts("height", is_entry))
        .withColumn("column", explode_salts("width", ~is_entry))
        .groupBy("slot", "row", "column")
        .agg(
            collect_list(when(is_entry, col("fingerprint"))).alias("entries"),
            collect_list(when(~is_entry, col("fingerprint"))).alias("lookups"),
        )
        .filter("size(entries) > 0 AND size(lookups) > 0")
        .select("entries", "lookups")
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = np.empty((2, 0), np.int64)
        reduced_size = 0
        for pairs in _find_verified_pairs(
            batch["entries"], batch["lookups"], max_distance
        ):
            edges = np.hstack([edges, pairs])
            if edges.shape[1] > reduced_size + PAIRS_PER_BATCH:
                edges = _reduce_to_star_edges(edges)
                reduced_size = edges.shape[1]
        yield pa.record_batch(
            list(_reduce_to_star_edges(edges)), names=["member", "token"]
        )


def _find_verified_pairs(
    entries: pa.ListArray, lookups: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each lookup with its cell's entries in bounded batches, yielding the close pairs."""
    entry_values = entries.flatten().to_numpy()
    lookup_values = lookups.flatten().to_numpy()
    cell_sizes = entries.value_lengths().to_numpy()
    cell_ids = np.repeat(np.arange(len(cell_sizes)), lookups.value_lengths().to_numpy())
    entry_offsets = (np.cumsum(cell_sizes) - cell_sizes)[cell_ids]
    entry_counts = cell_sizes[cell_ids]
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(entry_counts) // PAIRS_PER_BATCH)) + 1
    )
    for queries, offsets, counts in zip(
        *(
            np.split(array, split_points)
            for array in (lookup_values, entry_offsets, entry_counts)
        )
    ):
        left = np.repeat(queries, counts)
        right = entry_values[
            np.arange(len(left))
            + np.repeat(offsets - np.cumsum(counts) + counts, counts)
        ]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_neighbor = (distance > 0) & (distance <= max_distance)
        yield np.stack([left[is_neighbor], right[is_neighbor]])


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace the edges with one from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])
