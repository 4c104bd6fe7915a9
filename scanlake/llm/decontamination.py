"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0
positions (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to benchmark seeds.
Each hit is a candidate alignment of an item with a document, which is verified word by word.

Both sides are split into overlapping chunks, and seeds are deduplicated within each chunk. The
join therefore yields chunk pairs that can each be verified in bounded time and memory, even for
highly repetitive text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from scanlake.llm.texts import (
    ROWS_PER_BATCH,
    apply_text_udf,
    row_key,
    stage_texts,
    with_row_key,
)
from scanlake.operators.frames import salted_join
from scanlake.scratch import materialize

# Kana and Han are written without spaces, so each of their characters counts as a word.
CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = re.compile(rf"[^\W_{CJK_RANGES}]+|[{CJK_RANGES}]")

HASH_MULTIPLIER = 0x2545F4914F6CDD1D
BLOOM_BITS_PER_SEED = 4096
MAX_SIEVE_BITS = 2**29
# A seed's upper 32 bits select a Bloom filter word, in which it sets one bit per shift.
BLOOM_SHIFTS = (8, 14, 20, 26)

STRETCH_WORDS = 256
_HASHES_TYPE = pa.list_(pa.int64())
# ``start`` is the chunk's word offset, excluding margins; ``words`` includes the margins.
# ``length`` is the word count of the full text.
_CHUNKS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "length": pa.int32(),
            "words": _HASHES_TYPE,
            "seeds": _HASHES_TYPE,
        }
    )
)
_ALIGNMENTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("shift", "start", "end", "equal"), pa.int32()))
)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window - substitutions`` matching words in ``window`` positions.

    An item with fewer words than that must match in full. Items shorter than ``min_words`` can
    easily match by chance, so they are still detected but reported separately. Case and punctuation
    are ignored. The masks are validated to hit every possible overlap, so seeding is lossless.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self) -> None:
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError("A mask consists of 0 and 1, and begins and ends with 1")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} are replaced"
                )

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the masks for an item of this length, or an all-ones mask if none fits."""
        return self.masks if length >= min(map(len, self.masks)) else ("1" * length,)


def _compute_seeds(
    words: np.ndarray, masks: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hash and start offset for each mask at each position in the word hashes."""
    hashes, starts = [], []
    for mask in masks:
        count = max(0, len(words) - len(mask) + 1)
        seeds = np.full(count, int(mask, 2), np.int64)
        for offset in _mask_offsets(mask):
            seeds *= HASH_MULTIPLIER
            seeds += words[offset : offset + count]
        hashes.append(seeds)
        starts.append(np.arange(count, dtype=np.int32))
    return np.concatenate(hashes), np.concatenate(starts)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per verified alignment of a benchmark item with a document.

    ``benchmark`` has the columns ``item_id`` and ``text``. The output has ``doc_id``, ``item_id``,
    the document's word span ``start`` to ``end`` (zero-based, end exclusive), and ``equal_words``,
    the number of matching words in that span. Duplicate input rows are counted once.
    """
    _, overlaps = _search(docs, benchmark, rule)
    return overlaps.select("key.doc_id", "item.item_id", "start", "end", "equal_words")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return contamination metrics for each input row.

    Columns: ``doc_id``, ``contaminated``, ``n_items``, ``equal_words`` and ``n_short_items``.
    Items shorter than the rule's ``min_words`` count only toward ``n_short_items``.
    ``equal_words`` is the highest number of matching words with any of the remaining items.

    Null texts and texts with no words never match, on either side, and an empty benchmark marks
    every document as clean. Texts are never truncated. Rows with a null or duplicate ID are each
    evaluated on their own text. Empty input produces empty output.
    """
    keys, overlaps = _search(docs, benchmark, rule)
    is_short = col("equal_words") < _min_contaminating_words(rule)
    overlap_stats = (
        overlaps.groupBy("key", "item")
        .agg(F.max("equal_words").alias("equal_words"))
        .groupBy("key")
        .agg(
            count_if(~is_short).alias("n_items"),
            F.max(when(~is_short, col("equal_words"))).alias("equal_words"),
            count_if(is_short).alias("n_short_items"),
        )
    )
    count_cols = [zeroifnull(name).alias(name) for name in overlap_stats.columns[1:]]
    report = keys.join(stage_texts(overlap_stats, "contaminated"), "key", "left")
    return report.select(
        "key.doc_id", (zeroifnull("n_items") > 0).alias("contaminated"), *count_cols
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` flags as contaminated.

    With ``min_words=1``, a row is dropped if it overlaps any item, however short.
    """
    _, overlaps = _search(docs, benchmark, rule)
    keyed_docs, key_col = with_row_key(docs)
    significant_overlaps = overlaps.where(
        col("equal_words") >= _min_contaminating_words(rule)
    )
    contaminated_keys = stage_texts(
        significant_overlaps.select(col("key").alias(key_col)).distinct(),
        "contaminated",
    )
    return keyed_docs.join(contaminated_keys, key_col, "left_anti").drop(key_col)


def _min_contaminating_words(rule: OverlapRule) -> int:
    """Return the contamination threshold. Only items below ``min_words`` can match fewer words."""
    return min(rule.min_words, rule.window - rule.substitutions)


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return all row keys and the verified overlaps, scanning the texts only once."""
    item_key = struct("item_id", xxhash64("text").alias("content")).alias("item")
    item_texts = benchmark.select(item_key, "text").distinct()
    item_chunks = stage_texts(
        item_texts.select(
            "item", inline(_extract_candidate_chunks(rule, rule.masks_for))
        ),
        "items",
    )
    item_seeds = item_chunks.selectExpr(
        "item", "start AS item_start", "explode(seeds) AS seed"
    )
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    lengths = item_chunks.select(least("length", lit(rule.window))).distinct().collect()
    masks = sorted(
        {mask for (length,) in lengths for mask in rule.masks_for(length)} or rule.masks
    )
    chunks_col = _extract_candidate_chunks(
        rule, lambda _: masks, lambda: bloom_broadcast.value
    ).alias("stretches")
    scanned_docs = stage_texts(
        docs.select(row_key().alias("key"), chunks_col), "document_seeds"
    )

    doc_chunk_key = ["key", "start"]
    item_chunk_key = ["item", "item_start"]
    doc_chunks = scanned_docs.select("key", inline("stretches"))
    doc_seeds = doc_chunks.select(*doc_chunk_key, explode("seeds").alias("seed"))
    candidate_pairs = (
        salted_join(doc_seeds, item_seeds, ["seed"], doc_chunk_key)
        .drop("seed")
        .distinct()
    )
    item_words = item_chunks.selectExpr(
        "item", "start AS item_start", "length", "words AS item_words"
    )
    chunk_pairs = salted_join(
        materialize(candidate_pairs, "hits"), item_words, item_chunk_key, doc_chunk_key
    ).join(doc_chunks.select(*doc_chunk_key, "words").distinct(), doc_chunk_key)

    def verify_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH).to_pylist()
                yield pa.array(
                    [_find_alignments(rule, **row) for row in rows], _ALIGNMENTS_TYPE
                )

    pair_struct = struct("start", "words", "item_start", "item_words", "length")
    alignments_col = arrow_udf(verify_pairs, from_arrow_type(_ALIGNMENTS_TYPE))(
        pair_struct
    )
    overlaps = (
        chunk_pairs.select("key", "item", inline(alignments_col))
        .groupBy("key", "item", "shift")
        .agg(F.min("start"), F.max("end"), F.sum("equal").cast("int"))
    )
    columns = "key", "item", "shift", "start", "end", "equal_words"
    return scanned_docs.select("key"), overlaps.toDF(*columns)


def _extract_candidate_chunks(
    rule: OverlapRule,
    masks_for: Callable[[int], Sequence[str]],
    get_bloom_filter: Callable[[], np.ndarray] | None = None,
) -> Column:
    """Chunk each text, keeping only seeds that pass the Bloom filter and chunks that have any.

    The margins are wide enough for a chunk to contain every window that overlaps its core range.
    """
    margin = rule.window - 1
    chunk_size = STRETCH_WORDS

    def make_chunker() -> Callable[[str], list[tuple]]:
        bloom_filter = get_bloom_filter() if get_bloom_filter else np.full(1, -1)

        def chunk_text(text: str) -> list[tuple]:
            if not (
                tokens := WORD_PATTERN.findall(
                    unicodedata.normalize("NFKC", text).casefold()
                )
            ):
                return []
            hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, tokens))
            words = np.fromiter(hashes, np.uint64, len(tokens)).view(np.int64)
            seeds, positions = _compute_seeds(words, masks_for(len(words)))
            if not len(candidates := _probe_bloom_filter(seeds, bloom_filter)):
                return []
            candidates = candidates[np.argsort(positions[candidates])]
            starts = np.arange(0, len(words), chunk_size)
            word_ranges = np.column_stack(
                [np.maximum(starts - margin, 0), starts + chunk_size + margin]
            )
            seed_ranges = positions[candidates].searchsorted(word_ranges)
            return [
                (
                    start,
                    len(words),
                    words[slice(*word_range)],
                    np.unique(seeds[candidates[lo:hi]]),
                )
                for start, word_range, (lo, hi) in zip(starts, word_ranges, seed_ranges)
                if lo < hi
            ]

        return chunk_text

    return apply_text_udf("text", _CHUNKS_TYPE, make_chunker)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds (at most 64 MiB) to prefilter the join input.

    An oversized benchmark sends more false positives to the join but does not change the result.
    """
    target_bits = max(64, item_seeds.count() * BLOOM_BITS_PER_SEED)
    bloom_filter = np.zeros(
        min(MAX_SIEVE_BITS, 1 << (target_bits - 1).bit_length()) // 64, np.int64
    )
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in BLOOM_SHIFTS
    )
    nonzero_words = (
        item_seeds.groupBy(
            shiftright("seed", 32).bitwiseAND(len(bloom_filter) - 1).alias("index")
        )
        .agg(bit_or(expr(bits_expr)).alias("bits"))
        .toArrow()
    )
    bloom_filter[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be present in the benchmark."""
    bits = bloom_filter[(seeds >> 32) & (len(bloom_filter) - 1)]
    candidates = np.flatnonzero(bits)
    bit_positions = (seeds[candidates, None] >> BLOOM_SHIFTS) & 63
    return candidates[(bits[candidates, None] >> bit_positions & 1).all(axis=1)]


def _find_alignments(
    rule: OverlapRule,
    start: int,
    words: list,
    item_start: int,
    item_words: list,
    length: int,
) -> list[tuple]:
    """Compare two chunks word by word at each shift where they share a seed.

    A matching word counts only if it falls in a window with enough matches. Matches in a margin
    are left to the adjacent chunk, so the counts of a long alignment sum without double counting.
    """
    words = np.array(words)
    item_words = np.array(item_words)
    margin = rule.window - 1
    seeds, seed_starts = _compute_seeds(words, rule.masks_for(length))
    item_seeds, item_seed_starts = _compute_seeds(item_words, rule.masks_for(length))
    doc_hits, item_hits = np.nonzero(seeds[:, None] == item_seeds)
    item_pos = np.arange(len(item_words))
    doc_pos = (
        np.unique(seed_starts[doc_hits] - item_seed_starts[item_hits])[:, None]
        + item_pos
    )
    clipped_pos = doc_pos.clip(0, len(words) - 1)
    is_match = (words[clipped_pos] == item_words) & (clipped_pos == doc_pos)

    min_matches = min(length, rule.window - rule.substitutions)
    is_overlap = (
        _sliding_window_sums(np.pad(is_match, [(0, 0), (margin, margin)]), rule.window)
        >= min_matches
    )
    doc_pos, item_pos = doc_pos + max(start - margin, 0), item_pos + max(
        item_start - margin, 0
    )
    in_core_range = (doc_pos - doc_pos % STRETCH_WORDS == start) & (
        item_pos - item_pos % STRETCH_WORDS == item_start
    )
    is_counted = (
        is_match & in_core_range & (_sliding_window_sums(is_overlap, rule.window) > 0)
    )
    return [
        (row[0] - item_pos[0], match_pos[0], match_pos[-1] + 1, len(match_pos))
        for row, row_mask in zip(doc_pos, is_counted)
        if len(match_pos := row[row_mask])
    ]


def _sliding_window_sums(flags: np.ndarray, window: int) -> np.ndarray:
    prefix_sums = np.cumsum(flags, axis=1)
    return (
        prefix_sums[:, window - 1 :]
        - (prefix_sums - flags)[:, : flags.shape[1] - window + 1]
    )
