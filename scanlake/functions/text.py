"""String helpers for blanks, missing-value tokens, lists and labels in reports."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    format_string,
    from_json,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

ColumnOrName = Column | str

# Tokens that spreadsheet and dataframe exports use for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholders for missing values and missing dates in string-only tables and exports.
MISSING_VALUE = "nan"
MISSING_DATE = "NaT"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter condition that keeps strings that are neither null nor empty."""
    return as_column(text) != ""


def blank_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def missing_to_null(cell: ColumnOrName) -> Column:
    """Replace values that exactly match one of ``MISSING_TOKENS`` with null."""
    cell = as_column(cell)
    return when(~cell.isin(*MISSING_TOKENS), cell)


def cast_to_string(value: ColumnOrName, missing: str = "") -> Column:
    """Cast a value to string, replacing null with ``missing``."""
    return coalesce(as_column(value).cast("string"), lit(missing))


def nulls_to_blanks(df: DataFrame) -> DataFrame:
    """Cast every column to string, replacing nulls with empty strings."""
    return df.select(*(cast_to_string(name).alias(name) for name in df.columns))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    quoted_columns = (
        (f"`{name.replace('`', '``')}`", dtype) for name, dtype in df.dtypes
    )
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in quoted_columns
        )
    )


def parse_integer(text: ColumnOrName, dtype: str = "bigint") -> Column:
    """Parse a signed integer, allowing a zero fraction (``105.0``). Invalid input yields null."""
    text = as_column(text)
    integer_part = substring_index(text, ".", 1)
    return when(text.rlike(r"\A[+-]?[0-9]+(\.0+)?\z"), integer_part.try_cast(dtype))


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def left_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad a string to ``width`` code points without truncating longer strings."""
    return lpad(text, greatest(length(text), lit(width)), " ")


def format_numbered_name(template: str, number: ColumnOrName) -> Column:
    """Format a number into a name template such as ``output_%s.csv`` or ``part-%04d.csv``."""
    return format_string(template, number)


def list_items(text: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty items."""
    items = transform(split(text, ","), lambda item: trim(item))
    return array_distinct(array_remove(items, ""))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into ASCII-lowercased words, keeping versions and ids like ``SA-001`` whole."""
    word_pattern = r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"
    return regexp_extract_all(ascii_lower(cast_to_string(text)), lit(word_pattern), 0)


def null_to_empty_array(items: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())
