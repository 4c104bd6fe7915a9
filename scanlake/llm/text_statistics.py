"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import operator
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from scanlake.functions.text import ColumnOrName
from scanlake.llm.texts import build_unicode_table, to_code_points, apply_text_udf

SYMBOL, LOWER, UPPER, DIGIT, SPACE, PUNCTUATION, EXCLAMATION = CLASSES = range(7)

STATISTIC_NAMES = (
    "log_words",
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "log_word_length",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_phrases",
    "repeated_lines",
    "finished_lines",
    "log_line_words",
)


def compute_text_statistics(text: ColumnOrName) -> Column:
    """Return an array of values in ``STATISTIC_NAMES`` order; all zeros for null or blank text."""
    return apply_text_udf(
        text,
        pa.list_(pa.float64()),
        lambda: partial(measure, build_character_class_table()),
    )


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = build_unicode_table()
    class_table = np.full(len(characters), SYMBOL, np.uint8)
    class_table[np.strings.isalpha(characters)] = LOWER
    class_table[np.strings.isupper(characters)] = UPPER
    class_table[np.strings.isdigit(characters)] = DIGIT
    class_table[np.strings.isspace(characters)] = SPACE
    class_table[to_code_points(".,;:'\"()-’“”«»、。，")] = PUNCTUATION
    class_table[to_code_points("!?¡¿")] = EXCLAMATION
    return class_table


def measure(class_table: np.ndarray, text: str) -> list[float]:
    """Compute three log-scaled sizes, and ratios over non-whitespace characters, words or lines."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    class_counts = np.bincount(
        class_table[to_code_points(text)], minlength=len(CLASSES)
    ).tolist()
    num_visible = max(1, len(text) - class_counts[SPACE])
    num_letters = class_counts[LOWER] + class_counts[UPPER]
    word_counts = Counter(words)
    num_trigrams = max(0, len(words) - 2)
    return [
        math.log(len(words)),
        num_letters / num_visible,
        class_counts[UPPER] / max(1, num_letters),
        class_counts[DIGIT] / num_visible,
        class_counts[PUNCTUATION] / num_visible,
        class_counts[EXCLAMATION] / num_visible,
        class_counts[SYMBOL] / num_visible,
        math.log(num_visible / len(words)),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in ".!?。" for line in lines) / len(lines),
        math.log(len(words) / len(lines)),
    ]
