"""Exact top-k vector search, pruned by segment statistics at several resolutions.

Over a segment of n components, the squared distance between two vectors is at least
``n * ((difference of means)^2 + (difference of standard deviations)^2)`` (Hwang, Han and Ahn, "A
fast nearest neighbor search algorithm by nonlinear embedding", 2012). The norms are known, so this
also gives an upper bound on the inner product. Finer segments give tighter bounds. A pair is
pruned at the first resolution at which it cannot reach the query's k-th best score, and only the
remaining pairs are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType

from scanlake.llm.texts import iter_query_blocks
from scanlake.operators.frames import create_empty_df, estimate_size_in_bytes, union_all
from scanlake.scratch import materialize

METRICS = ("inner_product", "squared_distance")
QUERIES_PER_TILE = 256
CANDIDATES_PER_TILE = 512
VALUES_PER_BATCH = 2**15
PRUNING_BACKOFF_TILES = 7

# Above PILOT_BYTES of candidates, search a 1/PILOT_SHARE sample first to seed each task's thresholds.
PILOT_BYTES, PILOT_SHARE = 128 * 2**20, 64

# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
BOUND_TOLERANCE = 1e-9


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_values: int = 1_000_000,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector`` columns. Rank 1 is the highest ``inner_product`` or
    the lowest ``squared_distance``. Ties go to the smaller id, and a query never matches its own
    id. Integer vectors give exact bigint scores, and the job fails if a score overflows.

    Rows with a null id, a null vector or a null or non-finite component are ignored. Rows are
    deduplicated by id, keeping the vector that sorts first. Shorter vectors, including empty ones,
    are zero-padded. If there are fewer than ``k`` candidates, all are returned. If either input is
    empty, so is the result.

    Candidates are scanned within their partitions. Queries are broadcast in blocks of up to
    ``block_values`` components, and only each task's top matches are shuffled.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive, and metric one of {METRICS}")
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_vectors = _prepare_vectors(queries, numeric_type)
    candidate_vectors = _prepare_vectors(candidates, numeric_type)
    by_distance = metric == "squared_distance"
    columns = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "merit": numeric_type,
    }
    results = [create_empty_df(candidate_vectors.sparkSession, columns)]
    for rows in iter_query_blocks(
        query_vectors, lambda query: len(query.vector) + 1, block_values
    ):
        block = pa.Table.from_pylist(
            [row.asDict() for row in rows], to_arrow_schema(query_vectors.schema)
        )
        results.append(
            _QueryBlockSearch(block.sort_by("vec_id"), k, by_distance).best_of(
                candidate_vectors
            )
        )
    score = -col("merit") if by_distance else col("merit")
    return union_all(results).withColumn("score", score).drop("merit")


def compute_segment_statistics(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, scaled to lower-bound true distances."""
    segments = np.array_split(vectors.astype(np.float64), num_segments, axis=1)
    return np.column_stack(
        [
            statistic(segment, axis=1) * math.sqrt(segment.shape[1])
            for segment in segments
            for statistic in (np.mean, np.std)
        ]
    )


@dataclass(frozen=True)
class VectorSummary:
    """Vectors sorted by id, with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, block: pa.Table, width: int) -> VectorSummary:
        block = block.sort_by("vec_id")
        list_array = block["vector"].combine_chunks()
        values = list_array.flatten().to_numpy()
        vectors = np.zeros((len(list_array), width), values.dtype)
        vectors[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
            values
        )
        resolutions = sorted({max(1, width // length) for length in (32, 8, 2)})
        return cls(
            block["vec_id"].to_numpy(),
            vectors,
            np.square(vectors, dtype=np.float64).sum(axis=1),
            [
                compute_segment_statistics(vectors, num_segments)
                for num_segments in resolutions
            ],
        )

    def tiles(self, size: int) -> list[VectorSummary]:
        tile_slices = (
            slice(start, start + size) for start in range(0, len(self.ids), size)
        )
        return [
            VectorSummary(
                self.ids[tile_slice],
                self.vectors[tile_slice],
                self.squares[tile_slice],
                [level[tile_slice] for level in self.levels],
            )
            for tile_slice in tile_slices
        ]


def filter_pairs_by_bounds(
    queries: VectorSummary,
    candidates: VectorSummary,
    thresholds: np.ndarray,
    by_distance: bool,
    skip_counts: Counter[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose score bounds reach ``thresholds`` at every level.

    The score (the ``merit`` column) is the inner product or the negated squared distance. Queries
    and candidates with no remaining pairs are excluded from finer levels. A coarse level that
    prunes nothing is skipped for the next few calls that share the same ``skip_counts``.
    """
    skip_counts = Counter() if skip_counts is None else skip_counts
    squared_norms = queries.squares[:, None] + candidates.squares
    max_distance = (
        -thresholds[:, None] if by_distance else squared_norms - 2 * thresholds[:, None]
    )
    # The statistics preserve norms, so their squared distance is squared_norms - 2 * inner product.
    min_product = ((1 - BOUND_TOLERANCE) * squared_norms - max_distance) / 2
    pair_mask = queries.ids[:, None] != candidates.ids
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    for level, (query_stats, candidate_stats) in enumerate(
        zip(queries.levels, candidates.levels), 1
    ):
        if skip_counts[level]:
            skip_counts[level] -= 1
            continue
        within_bound = query_stats[rows] @ candidate_stats[columns].T >= min_product
        if (
            level < len(queries.levels)
            and within_bound.all()
            and np.isfinite(thresholds).all()
        ):
            skip_counts[level] = PRUNING_BACKOFF_TILES
        pair_mask &= within_bound
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            rows = rows[row_mask]
            columns = columns[column_mask]
            pair_mask = pair_mask[row_mask][:, column_mask]
            min_product = min_product[row_mask][:, column_mask]
    row_idx, column_idx = np.nonzero(pair_mask)
    return rows[row_idx], columns[column_idx]


def _prepare_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return materialize(
        rows.where(isnotnull("vec_id") & is_finite)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("vector").cast(f"array<{numeric_type}>").alias("vector")),
        "vectors",
    )


@dataclass(frozen=True)
class _QueryBlockSearch:
    """Top-k search for one block of queries sorted by id."""

    queries: pa.Table
    k: int
    by_distance: bool

    def best_of(self, candidates: DataFrame) -> DataFrame:
        thresholds = np.full(len(self.queries), -np.inf)
        results = []
        if estimate_size_in_bytes(candidates) > PILOT_BYTES:
            is_pilot = pmod(xxhash64("vec_id"), lit(PILOT_SHARE)) == 0
            pilot_matches = self._ranked(
                self._matches(candidates.where(is_pilot), thresholds.copy())
            )
            kth_matches = pilot_matches.where(col("rank") == self.k).toArrow()
            thresholds[
                np.searchsorted(self.queries["vec_id"], kth_matches["query_id"])
            ] = kth_matches["merit"]
            candidates = candidates.where(~is_pilot)
            results = [pilot_matches.drop("rank")]
        return self._ranked(
            union_all([*results, self._matches(candidates, thresholds)])
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        window = Window.partitionBy("query_id").orderBy(desc("merit"), "vec_id")
        ranked = matches.withColumn("rank", row_number().over(window))
        return materialize(ranked.where(col("rank") <= self.k), "matches")

    def _matches(self, candidates: DataFrame, thresholds: np.ndarray) -> DataFrame:
        broadcast_state = candidates.sparkSession.sparkContext.broadcast(
            (self, thresholds)
        )
        numeric_type = candidates.schema["vector"].dataType.elementType.simpleString()
        return candidates.mapInArrow(
            lambda batches: _QueryBlockSearch._scan(*broadcast_state.value, batches),
            f"query_id bigint, vec_id bigint, merit {numeric_type}",
        )

    def _scan(
        self, thresholds: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top matches in one partition, raising its threshold tile by tile."""
        starts = range(0, len(thresholds), QUERIES_PER_TILE)
        dtype = self.queries.schema.field("vector").type.value_type.to_pandas_dtype()
        top_matches = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))
        ] * len(starts)
        thresholds_by_tile = [
            thresholds[start : start + QUERIES_PER_TILE].copy() for start in starts
        ]
        get_query_summary = lru_cache(1)(
            lambda width: VectorSummary.of(self.queries, width)
        )
        for batch in batches:
            width = max(
                1, *(_max_dimension(table["vector"]) for table in (self.queries, batch))
            )
            candidate_tiles = VectorSummary.of(pa.table(batch), width).tiles(
                CANDIDATES_PER_TILE
            )
            for i, query_tile in enumerate(
                get_query_summary(width).tiles(QUERIES_PER_TILE)
            ):
                skip_counts = Counter()
                tile_thresholds = thresholds_by_tile[i]
                for candidate_tile in candidate_tiles:
                    rows, columns = filter_pairs_by_bounds(
                        query_tile,
                        candidate_tile,
                        tile_thresholds,
                        self.by_distance,
                        skip_counts,
                    )
                    scores = _compute_exact_scores(
                        query_tile, candidate_tile, rows, columns, self.by_distance
                    )
                    meets_threshold = scores >= tile_thresholds[rows]
                    new_matches = (
                        rows[meets_threshold],
                        candidate_tile.ids[columns[meets_threshold]],
                        scores[meets_threshold],
                    )
                    top_matches[i] = _keep_best(
                        *map(np.concatenate, zip(top_matches[i], new_matches)),
                        self.k,
                        tile_thresholds,
                    )
        for start, (rows, ids, scores) in zip(starts, top_matches):
            query_ids = self.queries["vec_id"].to_numpy()[start + rows]
            yield pa.record_batch(
                [query_ids, ids, scores], ["query_id", "vec_id", "merit"]
            )


def _max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()


def _compute_exact_scores(
    queries: VectorSummary,
    candidates: VectorSummary,
    rows: np.ndarray,
    columns: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    scores = _compute_pair_scores(
        queries.vectors, candidates.vectors, rows, columns, by_distance
    )
    if (
        scores.dtype.kind == "i"
        and queries.squares.max() + candidates.squares.max() >= 2.0**61
    ):
        float_vectors = (
            summary.vectors.astype(np.float64) for summary in (queries, candidates)
        )
        if (
            np.abs(
                _compute_pair_scores(*float_vectors, rows, columns, by_distance)
                - scores
            )
            > 2.0**62
        ).any():
            raise OverflowError(
                "Scores may not fit a bigint; pass the vectors as doubles"
            )
    return scores


def _compute_pair_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    scores = np.empty(len(rows), queries.dtype)
    pairs_per_batch = max(1, VALUES_PER_BATCH // queries.shape[1])
    for start in range(0, len(rows), pairs_per_batch):
        batch_slice = slice(start, start + pairs_per_batch)
        left = queries[rows[batch_slice]]
        right = candidates[columns[batch_slice]]
        if by_distance:
            left, right = left - right, right - left
        scores[batch_slice] = np.einsum("ij,ij->i", left, right)
    return scores


def _keep_best(
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` matches, updating ``thresholds`` in place if it has ``k``."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    ids = ids[order]
    scores = scores[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    thresholds[rows[ranks == k - 1]] = scores[ranks == k - 1]
    return rows[ranks < k], ids[ranks < k], scores[ranks < k]
