"""A blocked Bloom filter that is built and probed using only DataFrame functions.

Each key maps to one block of eight 64-bit words and sets one bit per word, so a probe reads a
single row (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from scanlake.scratch import materialize

WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``size`` blocks, with one row in ``blocks`` per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, bits_per_key: float = 16
    ) -> BlockedBloomFilter:
        """Build a filter of at most 64 MiB. Excess keys only raise the false positive rate."""
        num_blocks = min(MAX_BLOCKS, max(1, math.ceil(df.count() * bits_per_key / 512)))
        word_aggs = (
            bit_or(_bit_mask(index)).alias(word)
            for index, word in enumerate(WORD_COLUMNS)
        )
        blocks = (
            _assign_blocks(df, key_col, num_blocks).groupBy("_block").agg(*word_aggs)
        )
        return cls(materialize(blocks, "bloom_filter"), num_blocks)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a column that is false only for definitely absent keys, without shuffling ``df``."""
        bit_checks = (
            col(word).bitwiseAND(_bit_mask(index)) != 0
            for index, word in enumerate(WORD_COLUMNS)
        )
        return (
            _assign_blocks(df, key_col, self.size)
            .join(broadcast(self.blocks), "_block", "left")
            .withColumn(output_col, coalesce(reduce(and_, bit_checks), lit(False)))
            .drop("_block", "_hash", *WORD_COLUMNS)
        )


def _assign_blocks(df: DataFrame, key_col: str, num_blocks: int) -> DataFrame:
    hashed_df = df.withColumn("_hash", xxhash64(key_col))
    return hashed_df.withColumn("_block", pmod(xxhash64("_hash"), lit(num_blocks)))


def _bit_mask(word_index: int) -> Column:
    """Return the key's bit mask for one word of its block, selected by six bits of its hash."""
    return expr(f"shiftleft(1L, int(shiftright(_hash, {6 * word_index}) & 63))")
