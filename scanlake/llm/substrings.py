"""Exact substring deduplication: remove passages that already occur earlier in the corpus.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into it by the same offset, smaller than the period (Burkhardt and Kärkkäinen, 2003). Anchors
are hashed only at those positions and are ``period - 1`` words shorter than a window, so two equal
windows always contain an equal anchor at the same offset. Each repeated anchor is expanded to the
windows that contain it, and only those are compared, using a 128-bit hash. Grouping by hash handles
all occurrences of an anchor at once, so no pairs are generated however often a passage repeats.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, rank, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from scanlake.llm.texts import ROWS_PER_BATCH, iter_rows, encode_utf8
from scanlake.scratch import materialize
from scanlake.session import defaults

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 6, 8, 18),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would match by chance and cause unnecessary window comparisons.
MIN_ANCHOR_WORDS = 8
HASHES_PER_BATCH = 500_000
LOCAL_DEDUP_GROUP_SIZE = 256

DOCUMENT_KEY_COLUMNS = ["doc", "version"]
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "text": pa.binary(),
    }
)

_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class AnchorScheme:
    """Computes anchor positions for a window length, and the windows that contain given anchors."""

    window: int

    @property
    def period(self) -> int:
        max_period = max(1, self.window - MIN_ANCHOR_WORDS + 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, num_words: int) -> np.ndarray:
        if num_words < self.window:
            return np.empty(0, np.int64)
        starts = np.add.outer(
            np.arange(0, num_words, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return starts[starts + self.anchor_words <= num_words]

    def windows_around(self, anchor_starts: list[int], num_words: int) -> np.ndarray:
        starts = np.unique(np.subtract.outer(anchor_starts, np.arange(self.period)))
        return starts[(starts >= 0) & (starts + self.window <= num_words)]


def remove_repeated_passages(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document, and
    is evaluated on the original input. Words are split on ASCII whitespace and compared exactly.

    Returns, per input row, ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans
    (``start`` zero-based, ``end`` exclusive) and the remaining ``text``, in which words keep their
    trailing whitespace. Null text is treated as empty, and null ids sort last. Different texts with
    the same id are ordered by hash, and exact duplicate rows all get the same result. Long texts
    are not truncated, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    scheme = AnchorScheme(window)
    doc_id = col("doc_id").cast("bigint")
    texts_df = docs_df.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(2**63 - 1)).alias("doc"),
        xxhash64("text").alias("version"),
        encode_utf8("text").alias("text"),
    )

    anchors_df = _hash_occurrences(
        texts_df,
        lambda _, num_words: scheme.anchors(num_words),
        scheme.anchor_words,
        ["hash"],
    )
    is_repeated = count("*").over(Window.partitionBy("hash", "salt")) > 1
    with defaults(docs_df.sparkSession, SHUFFLE_CLEANUP_CONF):
        repeated_anchors_df = materialize(
            _collect_repeat_starts(anchors_df, is_repeated), "repeated_anchors"
        )

    windows_df = _hash_occurrences(
        texts_df.join(repeated_anchors_df, DOCUMENT_KEY_COLUMNS),
        lambda row, num_words: scheme.windows_around(row["starts"], num_words),
        window,
        ["hash", "check"],
    )
    rank_spec = Window.partitionBy("hash", "check", "salt").orderBy(
        *DOCUMENT_KEY_COLUMNS, "start"
    )
    repeats_df = _collect_repeat_starts(windows_df, rank().over(rank_spec) > 1)
    return (
        texts_df.join(repeats_df, DOCUMENT_KEY_COLUMNS, "left")
        .mapInArrow(
            partial(_remove_passages_from_batches, window=window),
            from_arrow_schema(RESULT_SCHEMA),
        )
        .withColumn("text", col("text").cast("string"))
    )


def _hash_occurrences(
    texts_df: DataFrame,
    get_starts: Callable[[dict, int], np.ndarray],
    length: int,
    hash_cols: list[str],
) -> DataFrame:
    """Return one row per selected start, hashing ``length`` words into 64 bits per hash column."""
    hash_fn = xxhash.xxh3_64_digest if len(hash_cols) == 1 else xxhash.xxh3_128_digest

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_hashes = [], 0
        for row in iter_rows(batches):
            words = row["text"].split()
            starts = get_starts(row, len(words))
            if len(starts):
                passages = (
                    b" ".join(words[start : start + length])
                    for start in starts.tolist()
                )
                digests = b"".join(map(hash_fn, passages))
                buffer.append((row["doc"], row["version"], starts, digests))
                num_hashes += len(starts)
            if num_hashes >= HASHES_PER_BATCH:
                yield _salt_local_duplicates(buffer, hash_cols)
                buffer, num_hashes = [], 0
        if buffer:
            yield _salt_local_duplicates(buffer, hash_cols)

    schema_fields = [f"{name} bigint" for name in (*DOCUMENT_KEY_COLUMNS, *hash_cols)]
    # Sort for determinism, so a retried task salts the same rows as its first attempt.
    sorted_df = texts_df.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    return sorted_df.mapInArrow(
        hash_passages, ", ".join([*schema_fields, "start int", "salt int"])
    )


def _salt_local_duplicates(buffer: list[tuple], hash_cols: list[str]) -> pa.RecordBatch:
    """Build a batch of occurrences, salting those with two earlier matches in the same batch.

    These are known duplicates, so their hash is replaced by a non-zero ``salt`` that spreads them
    across partitions. This prevents skew: even the most frequent passage sends only two rows per
    batch to the partition for its hash.
    """
    doc_ids, versions, starts, digests = zip(*buffer)
    counts = list(map(len, starts))
    hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, len(hash_cols)).T
    table = np.vstack(
        [
            hashes,
            np.repeat(doc_ids, counts),
            np.repeat(versions, counts),
            np.concatenate(starts),
        ]
    )
    _, group_ids, group_sizes = np.unique(
        table[0], return_inverse=True, return_counts=True
    )
    frequent_idx = np.flatnonzero(group_sizes[group_ids] > 2)
    frequent_idx = frequent_idx[np.lexsort(table[::-1, frequent_idx])]
    differs_from_prev = table[:, frequent_idx] != table[:, np.roll(frequent_idx, 1)]
    differs_from_prev[:, :1] = True
    dense_rank = np.cumsum(differs_from_prev.any(axis=0))
    rank_in_group = dense_rank - np.maximum.accumulate(
        dense_rank * differs_from_prev[: len(hash_cols)].any(axis=0)
    )

    duplicate_idx = frequent_idx[rank_in_group >= 2]
    salt = np.zeros(table.shape[1], np.int32)
    doc, version, start = table[len(hash_cols) :, duplicate_idx]
    salt[duplicate_idx] = (doc + version + start // LOCAL_DEDUP_GROUP_SIZE).astype(
        np.int32
    ) | 1
    table[: len(hash_cols), duplicate_idx] = 0
    # Exact duplicate input rows produce identical occurrences, so drop the extra copies.
    keep_mask = np.ones(table.shape[1], bool)
    keep_mask[frequent_idx[~differs_from_prev.any(axis=0)]] = False
    *hashes, doc, version, start = table[:, keep_mask]
    columns = [doc, version, *hashes, start.astype(np.int32), salt[keep_mask]]
    return pa.record_batch(
        columns, names=[*DOCUMENT_KEY_COLUMNS, *hash_cols, "start", "salt"]
    )


def _collect_repeat_starts(occurrences_df: DataFrame, is_repeated: Column) -> DataFrame:
    return (
        occurrences_df.withColumn("repeated", is_repeated)
        .where("repeated OR salt != 0")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set("start").alias("starts"))
    )


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for rows in batched(iter_rows(batches), ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [_remove_passages_from_row(row, window) for row in rows], RESULT_SCHEMA
        )


def _remove_passages_from_row(row: dict, window: int) -> dict:
    text, removed_spans = row["text"], []
    num_words = len(text.split())
    if row["starts"]:
        starts = np.sort(row["starts"])
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
        removed_spans = [(int(run[0]), int(run[-1]) + window) for run in runs]
        bounds = [0, *(bound for span in removed_spans for bound in span), num_words]
        words = _WORD_AND_SPACE_PATTERN.findall(text)
        retained_segments = (
            b"".join(words[start:end]) for start, end in batched(bounds, 2)
        )
        text = text[: len(text) - len(text.lstrip())] + b"".join(retained_segments)
    return {
        "doc_id": row["doc_id"],
        "n_words": num_words,
        "n_removed": sum(end - start for start, end in removed_spans),
        "removed": removed_spans,
        "text": text,
    }
