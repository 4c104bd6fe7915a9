"""Group rare spelling variants under common words at an edit distance of one.

The search uses frequency tries (see :mod:`scanlake.llm.frequency_trie`), one per shard of the
vocabulary. Each shard covers the edits within one position range for one word length, and contains
the words that match outside that range. Oversized shards are split by bisecting their range, so
every trie fits in a task and each pair of neighbours is found in exactly one shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from scanlake.functions.text import ascii_lower
from scanlake.llm.frequency_trie import FrequencyTrie
from scanlake.llm.texts import to_code_points, stage_texts
from scanlake.operators.frames import skew_safe_join, estimate_size_in_bytes, union_all
from scanlake.scratch import materialize

LETTERS = r"A-Za-zÀ-ÿ"
SHARD_LETTERS = 1 << 16
"""Shards with more letters than this in total are split, down to a range of one position."""

_MAX_WORD_LOAD = 256
_STORED_BYTES_PER_TASK = 1 << 20
_NEIGHBOURS_SCHEMA = "word string, n bigint, n_near bigint, best string, best_n bigint"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lower-cased. Null or empty texts produce no rows, long texts are not truncated,
    and duplicate rows are not deduplicated.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    token = col("run")
    word = when(token.rlike("[A-Z]"), ascii_lower(token)).otherwise(token)
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def vocabulary(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    words = occurrences.filter(F.length("word") >= min_length).groupBy("word")
    return words.agg(count("*").alias("n")).filter(col("n") >= min_count)


def group_variants(words: DataFrame, ratio: float = 10) -> DataFrame:
    """Map (``word``, ``n``) rows to ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbour count. Its ``form`` is its most frequent neighbour, with ties
    broken by code-point order, provided that neighbour is at least ``ratio`` times as frequent;
    otherwise it is null. ``root`` is the last word reached by following ``form`` transitively.

    Rows with a null word or without a positive ``n`` are ignored, and the counts of duplicate words
    are summed. Empty and very long words are handled like any other. Empty input gives empty
    output, and extra columns are ignored. Pairs are aggregated within each task and never shuffled.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or forms could go in circles"
        )
    grouped_words = words.filter(isnotnull("word") & (col("n") > 0)).groupBy("word")
    words = materialize(
        grouped_words.agg(F.sum("n").cast("bigint").alias("n")), "vocabulary"
    )
    num_partitions = words.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_partitions, estimate_size_in_bytes(words) // _STORED_BYTES_PER_TASK
    )
    neighbours = (
        _assign_shards(words)
        .repartition(num_partitions, "shard")
        .sortWithinPartitions("length", "low", "high", "shard")
        .mapInArrow(_search_shards, _NEIGHBOURS_SCHEMA)
    )
    meets_ratio = col("best_n") >= ratio * col("n")
    best_form = F.min(
        when(meets_ratio, struct((-col("best_n")).alias("rarity"), "best"))
    )
    forms = (
        union_all([neighbours, words])
        .groupBy("word", "n")
        .agg(
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            best_form["best"].alias("form"),
            (-best_form["rarity"]).alias("form_n"),
        )
    )
    forms = stage_texts(forms, "forms")
    root = coalesce("root", "form", "word").alias("root")
    forms_with_roots = forms.join(_roots(forms), "word", "left")
    return forms_with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _assign_shards(words: DataFrame) -> DataFrame:
    """Assign each word to the shards for its own ``length`` and for ``length - 1``.

    A shard owns the pairs whose first differing position is in the range [``low``, ``high``).
    """
    lengths = expr("explode(sequence(greatest(length(word) - 1, 0), length(word)))")
    pending = words.withColumn("length", lengths).selectExpr(
        "*", "0 AS low", "length + 1 AS high"
    )
    # Cap the load per word: splitting a shard of a few huge words would only keep duplicating them.
    word_load = least("length", lit(_MAX_WORD_LOAD))
    finalized = []
    while True:
        bisected = _bisect_shards(pending)
        shard_loads = (
            bisected.filter("high - low > 1")
            .groupBy("shard")
            .agg(F.sum(word_load).alias("held"))
        )
        oversized = materialize(
            shard_loads.filter(col("held") > SHARD_LETTERS), "crowded_shards"
        )
        if oversized.isEmpty():
            return union_all([*finalized, bisected])
        flagged = skew_safe_join(bisected, oversized, ["shard"], ["word"], "left")
        finalized.append(flagged.filter("held IS NULL").drop("held"))
        pending = materialize(
            flagged.filter("held IS NOT NULL").drop("held", "shard"), "crowded_words"
        )


def _bisect_shards(rows: DataFrame) -> DataFrame:
    midpoint_sql = "shiftright(low + high, 1)"
    subranges_sql = f"array(struct(low, {midpoint_sql} AS high), struct({midpoint_sql} AS low, high))"
    prefix_suffix_sql = "left(word, low), right(word, greatest(length - high, 0))"
    return (
        rows.selectExpr("word", "n", "length", f"inline({subranges_sql})")
        .filter("low < high")
        .selectExpr("*", f"xxhash64(length, low, high, {prefix_suffix_sql}) AS shard")
    )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search complete shards in groups of equal ``length``. A shard may span multiple batches."""
    buffered = None
    for batch in batches:
        rows = (
            pa.table(batch)
            if buffered is None
            else pa.concat_tables([buffered, pa.table(batch)])
        )
        shard_indices = _compute_shard_indices(rows)
        last_shard_start = np.searchsorted(shard_indices, shard_indices[-1])
        group_starts = np.flatnonzero(
            np.diff(rows["length"].to_numpy()[:last_shard_start], prepend=-1)
        )
        for start, end in zip(group_starts, [*group_starts[1:], last_shard_start]):
            yield from _find_neighbours(rows[start:end]).to_batches()
        buffered = rows[last_shard_start:]
    if buffered is not None:
        yield from _find_neighbours(buffered).to_batches()


def _compute_shard_indices(rows: pa.Table) -> np.ndarray:
    keys = np.column_stack(
        [rows[name].to_numpy() for name in ("length", "low", "high", "shard")]
    )
    return np.cumsum(np.diff(keys, axis=0, prepend=keys[:1]).any(axis=1))


def _find_neighbours(rows: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word matched in these shards."""
    rows = rows.append_column("root", pa.array(_compute_shard_indices(rows)))
    rows = rows.sort_by(
        [("root", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    length = rows["length"][0].as_py()
    word_lengths = pc.utf8_length(rows["word"]).to_numpy()
    code_points = np.zeros((len(rows), length + 1), np.uint32)
    code_points[np.arange(length + 1) < word_lengths[:, None]] = to_code_points(
        "".join(rows["word"].to_pylist())
    )
    trie = FrequencyTrie(code_points, word_lengths > length, rows["root"].to_numpy())

    low = rows["low"].to_numpy()
    high = rows["high"].to_numpy()
    n_near = np.zeros(len(rows), np.int64)
    best_idx = np.full(len(rows), len(rows))
    for left, right, position in trie.near_pairs():
        in_range = (low[left] <= position) & (position < high[left])
        for src, dst in (
            (left[in_range], right[in_range]),
            (right[in_range], left[in_range]),
        ):
            np.add.at(n_near, src, 1)
            np.minimum.at(best_idx, src, dst)
    matched = np.flatnonzero(n_near)
    word_cols, best_cols = (
        rows.select(["word", "n"]).take(idx).columns
        for idx in (matched, best_idx[matched])
    )
    return pa.table(
        [*word_cols, n_near[matched], *best_cols],
        ["word", "n", "n_near", "best", "best_n"],
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain of forms, so chains are short. Each iteration halves
    their length.
    """
    edges = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = edges.toDF("root", "further")
        joined = materialize(
            skew_safe_join(edges, next_hops, ["root"], ["word"], "left"), "roots"
        )
        edges = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges
