"""Pack documents into training sequences, splitting only those that exceed the sequence capacity."""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
    zeroifnull,
)

from scanlake.llm.linear_grouping import PackingPattern, find_best_packing_plan
from scanlake.llm.texts import apply_text_udf, stage_texts
from scanlake.llm.vocabularies import PreTokenCache, distribute_vocabulary
from scanlake.operators.ordering import add_running_sums

BYTES_PER_ID = 4
MIN_SHARDS, PIECES_PER_SHARD = 32, 20_000

PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    )
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int,
    end_id: int,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, 0-based ``piece``, ``start`` offset within the document,
    ``length`` and the token ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    yields one piece containing only ``end_id``. Each row is treated as a separate document, even if
    its ID is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    load_vocabulary = distribute_vocabulary(
        docs.sparkSession, tokenizer, vocabulary_dir
    )
    piece_bytes = capacity * BYTES_PER_ID
    end_token = _encode_token_ids([end_id])

    def create_tokenizer() -> Callable[[str], list[bytes]]:
        vocabulary = load_vocabulary()
        token_cache = PreTokenCache(
            lambda pre_token: _encode_token_ids(vocabulary.encode(pre_token))
        )

        def tokenize_and_split(text: str) -> list[bytes]:
            ids = (
                b"".join(map(token_cache.__getitem__, vocabulary.pre_tokens(text)))
                + end_token
            )
            return [
                ids[start : start + piece_bytes]
                for start in range(0, len(ids), piece_bytes)
            ]

        return tokenize_and_split

    pieces = posexplode(apply_text_udf("text", pa.list_(pa.binary()), create_tokenizer))
    return docs.select("doc_id", pieces.alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / BYTES_PER_ID).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` in that sequence, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces with a null or zero length
    get nulls, and a piece that exceeds the capacity raises ``ValueError``. Pieces of equal length
    are placed in an order that depends only on their IDs. Empty input gives empty output.

    A single plan is computed for the whole corpus from its length histogram. The sizes of both the
    histogram and the broadcast plan are bounded by the capacity. Each piece is joined to the plan
    on its rank among pieces of the same length. Ranking is sharded to avoid skew on common lengths.
    """
    conflicting_cols = [
        name for name in pieces.columns if name.lower() in ("sequence_id", "offset")
    ]
    staged_df = stage_texts(
        pieces.drop(*conflicting_cols).select(
            zeroifnull(col("length").cast("bigint")).alias("length"),
            xxhash64("doc_id", "piece").alias("order"),
            F.struct("*").alias("piece"),
        ),
        "pieces",
    )
    histogram = dict(
        staged_df.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    num_shards = max(
        MIN_SHARDS, math.ceil(max(histogram.values(), default=0) / PIECES_PER_SHARD)
    )
    histogram.pop(0, None)
    placements = pa.Table.from_pylist(
        list(_generate_placements(find_best_packing_plan(histogram, capacity))),
        PLACEMENT_SCHEMA,
    )

    sharded_df = staged_df.withColumn("shard", pmod("order", lit(num_shards)))
    ranked_df = add_running_sums(
        sharded_df, ["length"], "shard", "order", rank=lit(1)
    ).alias("ranked")
    plan_df = broadcast(pieces.sparkSession.createDataFrame(placements)).alias("plan")
    join_condition = (
        "ranked.length = plan.length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked_df.join(plan_df, expr(join_condition), "left").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * plan.length AS `offset`",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    Pieces with a null ``sequence_id`` are dropped. Null or duplicate document IDs are passed
    through. Empty input gives empty output, and extra columns are ignored.
    """
    sorted_pieces = sort_array(collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_pieces = packed_pieces.dropna(subset="sequence_id").groupBy("sequence_id")
    return grouped_pieces.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _generate_placements(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield a placement per pattern run, assigning it the next range of 1-based ranks for its length."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + repeats * pattern.sequences
            placement = (
                length,
                first_rank,
                next_rank[length],
                repeats,
                first_sequence,
                offset,
            )
            yield dict(zip(PLACEMENT_SCHEMA.names, placement))
            offset += length * repeats
        first_sequence += pattern.sequences
