"""Near-duplicate detection and deduplication using SimHash (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct

from scanlake.functions.text import ColumnOrName
from scanlake.llm.bloom import BlockedBloomFilter
from scanlake.llm.hamming import group_by_hamming_distance
from scanlake.llm.texts import apply_text_udf, row_key, stage_texts
from scanlake.operators.frames import salted_join
from scanlake.scratch import materialize

SEED = 42
SHINGLES_PER_BATCH = 65_535


def compute_fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes. Words are split
    on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` is
    treated as a single shingle. A text that is null or has no words gives zero.
    """
    return apply_text_udf(
        text, pa.int64(), lambda: partial(_simhash, shingle_words=shingle_words)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Null and
    empty texts all have fingerprint zero, so they share a component. Duplicate rows are preserved.
    Rows with a null id are linked like any other; ``component_id`` is null only if every id in the
    component is null. Long texts are not truncated, and empty input gives an empty result.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return salted_join(members, component_ids, ["group"], ["key"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest id with nulls last.

    A size-bounded Bloom filter holds the keys of rows that are dropped or have exact duplicates.
    Rows that miss the filter are kept without a shuffle; only possible matches are shuffled.
    """
    sort_key = struct(isnull("key.doc_id"), "key")
    members = _assign_groups(docs, shingle_words, max_distance)
    representatives = members.groupBy("group").agg(F.min(sort_key)["key"].alias("key"))
    key_counts = members.groupBy("key").count().join(representatives, "key", "left")
    duplicate_keys = materialize(
        key_counts.filter("group IS NULL OR count > 1"), "leaving_or_repeated"
    )
    key = row_key().cast(duplicate_keys.schema["key"].dataType).alias("key")
    keyed_rows = docs.select(key, struct("*").alias("row"))
    probed = BlockedBloomFilter.of(duplicate_keys, "key").probe(
        keyed_rows, "key", "in_doubt"
    )
    bloom_hits = probed.filter("in_doubt").dropDuplicates(["key"])
    retained_hits = bloom_hits.join(
        duplicate_keys.filter("group IS NULL"), "key", "left_anti"
    )
    return probed.filter("NOT in_doubt").unionByName(retained_hits).select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, searching duplicates only once."""
    fingerprints = stage_texts(
        docs.select(
            row_key().alias("key"),
            compute_fingerprint("text", shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    groups = group_by_hamming_distance(fingerprints, max_distance)
    members = salted_join(fingerprints, groups, ["fingerprint"], ["key"], "left")
    return materialize(
        members.withColumn("group", coalesce("group", "fingerprint")), "members"
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(
            hashes, "<u8", min(SHINGLES_PER_BATCH, num_shingles - start)
        )
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )
