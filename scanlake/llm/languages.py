"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or language in descending order of frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance.

N-grams of one to three characters are extracted from lowercased words, each padded with a space
on both sides. Words consist of letters only. Each n-gram is encoded as an integer with 21 bits
per character, and frequency ties are broken by that integer.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number

from scanlake.llm.texts import (
    build_unicode_table,
    to_code_points,
    iter_rows,
    apply_text_udf,
    encode_utf8,
)

UNDETERMINED = "und"
SPACE_CODE_POINT = ord(" ")
NGRAMS_PER_BATCH = 2_000_000
MAX_PROFILE_ROWS = 1_000_000
MAX_RANKS = 50_000_000


def fit_language_profiles(docs: DataFrame, size: int = 1000) -> DataFrame:
    """Return the ``size`` most frequent n-grams per language as ``lang``, ``gram`` and ``rank``.

    Ranks start at 0. Rows with a null language or no letters are ignored, and duplicate rows are
    all counted. Counts are pre-aggregated in each task, so a dominant language causes no skew.
    """
    labelled_df = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), encode_utf8("text").alias("text")
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    return (
        labelled_df.mapInArrow(_count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= size)
        .select("lang", "gram", (col("place") - 1).alias("rank"))
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, max_doc_ngrams: int = 300
) -> DataFrame:
    """Predict each row's language from its full text alone: ``doc_id``, ``lang_pred``, ``score``.

    The distance is the sum of absolute rank differences between the document's most frequent
    n-grams and the language profile. N-grams missing from the profile get the maximum penalty.
    The score is ``1 - distance / maximum possible distance``. Ties go to the language that sorts
    first. Null texts and texts without letters get ``und`` and a score of 0, as do all texts if
    ``profiles`` is empty. IDs are passed through unchanged. No shuffle is required.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        _build_rank_table(profiles)
    )

    def create_predictor() -> Callable[[str], tuple[str, float]]:
        languages, profile_ngrams, ranks = broadcast_table.value
        is_letter = np.strings.isalpha(build_unicode_table())
        max_penalty = max(max_doc_ngrams, int(ranks.max(initial=0)) + 1)

        def predict_language(text: str) -> tuple[str, float]:
            ngrams, counts = np.unique(
                extract_ngrams(text, is_letter), return_counts=True
            )
            if not len(ngrams) or not languages:
                return UNDETERMINED, 0.0
            top_indices = np.argsort(-counts, kind="stable")[:max_doc_ngrams]
            positions = np.minimum(
                np.searchsorted(profile_ngrams, ngrams), len(profile_ngrams) - 1
            )[top_indices]
            profile_ranks = ranks[:, positions]
            in_profile = (profile_ngrams[positions] == ngrams[top_indices]) & (
                profile_ranks >= 0
            )
            distances = np.where(
                in_profile,
                np.abs(profile_ranks - np.arange(len(positions))),
                max_penalty,
            ).sum(axis=1)
            return languages[distances.argmin()], 1 - distances.min() / (
                max_penalty * len(positions)
            )

        return predict_language

    prediction = apply_text_udf(
        "text",
        pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
        create_predictor,
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def extract_ngrams(text: str, is_letter: np.ndarray) -> np.ndarray:
    """Return all n-grams in a text, including duplicates. ``is_letter`` is indexed by code point."""
    code_points = to_code_points(f" {unicodedata.normalize('NFC', text).lower()} ")
    letter_mask = is_letter[code_points]
    unigrams = np.where(letter_mask, code_points, SPACE_CODE_POINT).astype(np.int64)
    bigrams = unigrams[:-1] << 21 | unigrams[1:]
    trigrams = bigrams[:-1] << 21 | unigrams[2:]
    return np.concatenate(
        [
            unigrams[letter_mask],
            bigrams[letter_mask[:-1] | letter_mask[1:]],
            trigrams[letter_mask[1:-1]],
        ]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_letter = np.strings.isalpha(build_unicode_table())
    buffers, buffered_size = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, chunks = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
            columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
            yield pa.record_batch(columns, names=["lang", "gram", "count"])

    for row in iter_rows(batches):
        ngrams = extract_ngrams(row["text"].decode(errors="replace"), is_letter)
        buffers[row["lang"]].append(ngrams)
        buffered_size += 1 + len(ngrams)
        if buffered_size >= NGRAMS_PER_BATCH:
            yield from flush_counts()
            buffered_size = 0
    yield from flush_counts()


def _build_rank_table(profiles: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return sorted languages, sorted n-grams and a language-by-n-gram rank matrix (-1 if absent)."""
    entries = profiles.limit(MAX_PROFILE_ROWS + 1).toArrow()
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    profile_ngrams, ngram_indices = np.unique(
        entries["gram"].to_numpy(), return_inverse=True
    )
    if (
        len(entries) > MAX_PROFILE_ROWS
        or len(languages) * len(profile_ngrams) > MAX_RANKS
    ):
        raise ValueError(
            "The profiles are too large to broadcast; does lang hold languages?"
        )
    ranks = np.full((len(languages), len(profile_ngrams)), -1, np.int32)
    ranks[language_indices, ngram_indices] = entries["rank"].to_numpy()
    return languages.tolist(), profile_ngrams, ranks
