"""Wrappers around public tokenizers for encoding text one pre-token at a time.

A pre-token is a span of text whose boundaries no token can cross. Encoding pre-tokens separately
therefore gives exactly the library's ids for the full text, and identical pre-tokens only need to
be encoded once. If a tokenizer has no safe split points, the full text is a single pre-token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, pre_tokenizers

from scanlake.folders import HadoopPath

Value = TypeVar("Value")

SENTENCEPIECE_SPACE = "▁"


class SentencePieceVocabulary:
    """A tokenizer loaded from a SentencePiece ``.model`` file."""

    # The space consumed by the split is restored by the dummy prefix the model adds to every input.
    _FIRST_SPACE = re.compile(rf" (?<=[^ {SENTENCEPIECE_SPACE}] )(?!\Z)")

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._pieces = self._model.id_to_piece(
            list(range(self._model.get_piece_size()))
        )
        probe = "".join(map(chr, range(0xD800))) + "  a "
        preserves_text = self._model.normalize(probe) == f" {probe}".replace(
            " ", SENTENCEPIECE_SPACE
        )
        has_multiword_pieces = any(
            SENTENCEPIECE_SPACE in piece.lstrip(SENTENCEPIECE_SPACE)
            for piece in self._pieces
        )
        self._can_cut = (
            preserves_text
            and not has_multiword_pieces
            and SENTENCEPIECE_SPACE in self._pieces
        )

    def strings(self) -> list[str]:
        """Return the vocabulary entries in pre-token form."""
        return [
            piece.removeprefix(SENTENCEPIECE_SPACE).replace(SENTENCEPIECE_SPACE, " ")
            for piece in self._pieces
        ]

    def pre_tokens(self, text: str) -> list[str]:
        return self._FIRST_SPACE.split(text) if self._can_cut else [text]

    def encode(self, pre_token: str) -> list[int]:
        return self._model.encode(pre_token)


class JsonVocabulary:
    """A Hugging Face ``.json`` tokenizer that does not truncate, pad or add special tokens."""

    _BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n])")

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spellings: dict[int, str] = {}
        self._plain_word = re.compile("(?!)")
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_tokens_split_safe = all(
            re.fullmatch(r"[<\[]\S+[>\]]", token.content)
            and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._drops_spaces = added_tokens_split_safe and self._prepared("a  b\nc") == [
            "a",
            "b",
            "c",
        ]
        self._prefixes_spaces = (
            added_tokens_split_safe
            and self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if self._drops_spaces:
            self._learn_plain_words()

    def strings(self) -> list[str]:
        """Return the vocabulary entries in pre-token form, both verbatim and byte-level decoded."""
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        entries = [
            entry.removesuffix(word_suffix) for entry in self._tokenizer.get_vocab()
        ]
        decoder = decoders.ByteLevel()
        return entries + [decoder.decode([entry]) for entry in entries]

    def pre_tokens(self, text: str) -> list[str]:
        if self._drops_spaces:
            return text.replace("\n", " ").split(" ")
        return self._BEFORE_SPACE.split(text) if self._prefixes_spaces else [text]

    def encode(self, pre_token: str) -> list[int]:
        if word_match := self._plain_word.fullmatch(pre_token):
            letters, punctuation = word_match.groups()
            tokens = self._merge(letters.translate(self._spellings))
            return [token.id for token in tokens] + self._marks[punctuation]
        return self._tokenizer.encode(pre_token, add_special_tokens=False).ids

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize the text, as the library does before its merge step."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _learn_plain_words(self) -> None:
        """Find the Latin letters that do not split a word, and the punctuation that ends one.

        The library spends longer normalizing and pre-tokenizing a word than merging it, so words
        made of these letters take a fast path through a translation table instead.
        """
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            parts = self._prepared(f"a{letter}a")
            if len(parts) == 1:
                self._spellings[ord(letter)] = parts[0][1:-1]
        punctuation = [
            mark for mark in ".,;:!?" if self._prepared(f"a{mark}") == ["a", mark]
        ]
        self._marks = {mark: self.encode(mark) for mark in [*punctuation, ""]}
        letters = "".join(map(chr, self._spellings))
        if letters:
            suffix_pattern = "|".join(map(re.escape, self._marks))
            self._plain_word = re.compile(f"([{letters}]++)({suffix_pattern})")


Vocabulary = SentencePieceVocabulary | JsonVocabulary


def distribute_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer file and return a function that loads it on the driver or an executor.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. A path without a URI scheme
    refers to the driver's local filesystem.
    """
    classes_by_extension = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    vocabulary_cls = classes_by_extension.get(os.path.splitext(name)[1])
    if vocabulary_cls is None:
        raise ValueError(f"{name} is neither a .model nor a .json file")
    folder = folder or os.environ["TOKENIZER_DIR"]
    folder_path = HadoopPath(
        spark, folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    )
    content_bc = spark.sparkContext.broadcast((folder_path / name).read_bytes())
    return lambda: vocabulary_cls(content_bc.value)


class PreTokenCache(dict[str, Value]):
    """A size-bounded cache that memoizes a function of pre-tokens."""

    MAX_ENTRIES, MAX_LENGTH = 600_000, 32

    def __init__(self, func: Callable[[str], Value]):
        self._function = func

    def __missing__(self, pre_token: str) -> Value:
        result = self._function(pre_token)
        if len(pre_token) <= self.MAX_LENGTH:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[pre_token] = result
        return result
