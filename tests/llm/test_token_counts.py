import os
import random
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scanlake.llm.token_counts import count_tokens, find_single_token_strings
from scanlake.llm.vocabularies import PreTokenCache, distribute_vocabulary
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

TOKENIZERS = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" " * 12,
    *"the The THE of running Straße İı ǅ ª µ ſ é ΟΔΟΣ 日本 🙂 ▁ ▁▁ 's 'S ' 12 . , !? _".split(),
    *"<s> </s> <unk> <0x0A> <|endoftext|> <|startoftext|> </w> \N{COMBINING ACUTE ACCENT}".split(),
    *"\n\t\r\x00\x0b\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{REPLACEMENT CHARACTER}",
    " " * 19,
]


@cache
def library(name):
    """Return the tokenizer library's own function for encoding a full text as token IDs."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_edge_case_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding(spark, name):
    vocabulary = distribute_vocabulary(spark, name)()
    assert len(vocabulary.pre_tokens("three plain words")) == 3
    char_pair_texts = [
        f"{a}{b} {b}{a}," for a in map(chr, range(0x260)) for b in ("", "s", "É")
    ]
    for text in generate_edge_case_texts(20_000) + char_pair_texts:
        token_ids = [
            n
            for pre_token in vocabulary.pre_tokens(text)
            for n in vocabulary.encode(pre_token)
        ]
        assert token_ids == library(name)(text), repr(text)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate(generate_edge_case_texts(500)),
        *make_edge_case_rows(),
        (-1, "the cat sat on qzxqzx"),
    ]
    counts = collect_sorted_rows(
        count_tokens(with_conflicting_columns(create_documents_df(spark, rows)), name)
    )
    texts = ((doc_id, text or "") for doc_id, text in rows)
    expected = (
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in texts
    )
    assert [row[:3] for row in counts] == sort_rows(expected)
    assert [
        single_token_count for doc_id, *_, single_token_count in counts if doc_id == -1
    ] == [4]


def test_not_all_vocabulary_entries_encode_to_a_single_token(spark):
    vocabulary = distribute_vocabulary(spark, "piece_bpe_32k.model")()
    single_token_strings = find_single_token_strings(vocabulary)
    assert (
        "the" in single_token_strings
        and {"<s>", "<0x0A>"} <= set(vocabulary.strings()) - single_token_strings
    )


def test_pre_token_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(PreTokenCache, "MAX_ENTRIES", 5)
    length_cache = PreTokenCache(len)
    assert [length_cache["x" * n] for n in range(60)] == list(range(60))
    assert len(length_cache) <= 5


def test_empty_input(spark):
    assert count_tokens(create_documents_df(spark, []), TOKENIZERS[0]).collect() == []
