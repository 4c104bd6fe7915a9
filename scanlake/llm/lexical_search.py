"""Ranking all documents for each of many queries by BM25, exactly and in whole numbers.

Queries go to the documents in blocks of a bounded size, and no text or posting is shuffled. For
each block, one pass notes the documents' lengths and their counts of the block's terms. These give
the corpus statistics, and then the impacts that :mod:`scanlake.llm.max_sketch` searches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from scanlake.functions.text import ascii_lower
from scanlake.llm.max_sketch import DEFAULT_SLOTS, Impacts, SketchSearch
from scanlake.llm.texts import iter_query_blocks, apply_text_udf, stage_texts
from scanlake.operators.frames import create_empty_df, union_all
from scanlake.scratch import materialize

# A term is a run of anything but ASCII controls, spaces and punctuation, with A-Z in lower case.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

DOCUMENTS_PER_BATCH = 4096
_MERGE_GROUPS = 64
_TERM_COUNTS_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_MATCH_COLUMNS = {"item_id": "bigint", "doc_id": "bigint", "score": "bigint"}


@dataclass(frozen=True)
class Bm25:
    """The parameters k1, in tenths, and b, in percent. Every division rounds down."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, holding: int, documents: int) -> int:
        """A thousand times the inverse frequency of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    def length_factors(
        self, lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        # On a large corpus the product outgrows 64 bits, though the quotient does not.
        relative = self.b_percent * lengths.astype(object) * documents // terms
        return 100 - self.b_percent + relative.astype(np.int64)

    def impacts(self, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """A million times the saturated frequency of a term."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * factors)


DEFAULT_SCORING = Bm25()


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = DEFAULT_SCORING,
    slots: int = DEFAULT_SLOTS,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Each query's ``k`` best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A query (``item_id``, ``text``) counts each of its terms once, and rows that share an id, or
    have none, are one query. Only scores above zero are returned, equal ones by ascending id. The
    result depends neither on the sketches' ``slots`` nor on the queries' ``block_bytes``.

    Null and empty texts have no terms: they match nothing and do not count as documents. Long texts
    are read whole. Each row of ``docs`` is a document, also a repeated one; those with no id count
    in the statistics but are not ranked. An empty table on either side gives no rows, and further
    columns are ignored.
    """
    if k < 1 or slots < 1:
        raise ValueError("k and slots must be positive")
    term = explode(regexp_extract_all(ascii_lower("text"), lit(TERM_PATTERN), 0)).alias(
        "term"
    )
    items = (
        queries.select(col("item_id").cast("bigint"), term)
        .groupBy("item_id")
        .agg(collect_set("term").alias("terms"))
    )
    blocks = iter_query_blocks(
        items, lambda item: sum(len(term) + 8 for term in item.terms), block_bytes
    )
    found = (_search_block(docs, block, k, scoring, slots) for block in blocks)
    matches = union_all([create_empty_df(docs.sparkSession, _MATCH_COLUMNS), *found])
    return _select_top_k(matches, k).select("item_id", "rank", "doc_id", "score")


def _search_block(
    docs: DataFrame, items: list[Row], k: int, scoring: Bm25, slots: int
) -> DataFrame:
    """Some matches of each item, among them its ``k`` best."""
    context = docs.sparkSession.sparkContext
    numbers = {}
    queries = [
        np.array(
            [numbers.setdefault(term.encode(), len(numbers)) for term in item.terms]
        )
        for item in items
    ]
    counted = _count_terms(docs, numbers)
    documents, terms = counted.agg(F.count("*"), F.sum("length")).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in (
        counted.select(explode("terms")).groupBy("col").count().collect()
    ):
        weights[term] = scoring.weight(holding, documents)
    block = context.broadcast(([item.item_id for item in items], queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, *asked = block.value
        best = SketchSearch(*asked, k, slots)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_BATCH):
                step = batch.slice(start, DOCUMENTS_PER_BATCH)
                best.add(_compute_impacts(step, scoring, documents, terms))
        askers = np.repeat(np.arange(len(item_ids)), list(map(len, best.ids)))
        columns = pa.array(item_ids, pa.int64()).take(askers), best.ids, best.scores
        yield pa.record_batch(
            [columns[0], *map(np.concatenate, columns[1:])], list(_MATCH_COLUMNS)
        )

    candidates = counted.filter("doc_id IS NOT NULL AND size(terms) > 0")
    per_task = candidates.mapInArrow(
        search, "item_id bigint, doc_id bigint, score bigint"
    )
    # Merging in groups first keeps an item's matches from all tasks out of a single one.
    grouped = per_task.withColumn("group", pmod(xxhash64("doc_id"), lit(_MERGE_GROUPS)))
    return materialize(
        _select_top_k(grouped, k, "group").select(*_MATCH_COLUMNS), "matches"
    )


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its ``length``, and the ``counts`` of its numbered ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def prepare() -> Callable[[str], tuple]:
        number_of = shared.value.get

        def count(text: str) -> tuple:
            terms = text.encode().translate(_NORMALIZATION_TABLE).split()
            counts = Counter(map(number_of, terms))
            del counts[None]
            known = sorted(counts)
            return len(terms), known, [counts[term] for term in known]

        return count

    counted = docs.select(
        col("doc_id").cast("bigint"), apply_text_udf("text", _TERM_COUNTS_TYPE, prepare)
    )
    stored = stage_texts(
        counted.toDF("doc_id", "of").select("doc_id", "of.*"), "term_counts"
    )
    return stored.filter("length > 0")


def _compute_impacts(
    batch: pa.RecordBatch, scoring: Bm25, documents: int, terms: int
) -> Impacts:
    rows = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
    numbers, counts = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
    factors = scoring.length_factors(batch["length"].to_numpy(), documents, terms)
    values = scoring.impacts(counts.astype(np.int64), factors[rows])
    return Impacts(batch["doc_id"].to_numpy(), rows, numbers, values)


def _select_top_k(matches: DataFrame, k: int, *within: str) -> DataFrame:
    order = Window.partitionBy("item_id", *within).orderBy(desc("score"), "doc_id")
    return matches.withColumn("rank", row_number().over(order)).filter(col("rank") <= k)
