"""Exact token counting that skips the merge step for pre-tokens known to be a single token."""

from __future__ import annotations

from collections.abc import Callable
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from scanlake.llm.texts import apply_text_udf, encode_utf8
from scanlake.llm.vocabularies import PreTokenCache, Vocabulary, distribute_vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the vocabulary entries that encode to exactly one token on their own.

    Vocabulary membership is not enough, because an entry may be unreachable by the merge rules.
    """
    entries = set(vocabulary.strings())
    return frozenset(entry for entry in entries if len(vocabulary.encode(entry)) == 1)


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str, folder: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` for each row.

    ``n_whole`` is the number of tokens counted without merging. ``tokenizer_file`` names a
    ``.model`` or ``.json`` file in ``folder``. Counts match the tokenizer library's for the full
    text, excluding BOS and EOS tokens. Null text is treated as empty and has no tokens. Ids are
    passed through, so they may be null or duplicated. There is no shuffle, and the broadcast size
    is bounded by the vocabulary. Empty input gives empty output.
    """
    load_vocabulary = distribute_vocabulary(
        docs_df.sparkSession, tokenizer_file, folder
    )
    single_tokens_bc = docs_df.sparkSession.sparkContext.broadcast(
        find_single_token_strings(load_vocabulary())
    )

    def build_counter() -> Callable[[str], tuple[int, int]]:
        vocabulary = load_vocabulary()
        is_single_token = single_tokens_bc.value.__contains__
        count_cache = PreTokenCache(lambda pre_token: len(vocabulary.encode(pre_token)))

        def count_text_tokens(text: str) -> tuple[int, int]:
            pre_tokens = vocabulary.pre_tokens(text)
            to_encode = list(filterfalse(is_single_token, pre_tokens))
            num_single_tokens = len(pre_tokens) - len(to_encode)
            return (
                num_single_tokens + sum(map(count_cache.__getitem__, to_encode)),
                num_single_tokens,
            )

        return count_text_tokens

    counts = apply_text_udf(
        "text",
        pa.struct({"n_tokens": pa.int64(), "n_whole": pa.int64()}),
        build_counter,
    )
    num_bytes = length(encode_utf8("text")).cast("bigint")
    return docs_df.select(
        "doc_id", num_bytes.alias("n_bytes"), counts.alias("counts")
    ).select("doc_id", "n_bytes", "counts.*")
