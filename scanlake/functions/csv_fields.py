"""Parse CSV records into arrays of fields and serialize them back.

``from_csv`` needs the field count up front and pads or truncates records to match. These functions
preserve each record's actual field count, so records with too few or too many can be detected.

A quote only opens a quoted field at the start of the field. Elsewhere, as in ``27"``, it is literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    length,
    lit,
    locate,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from scanlake.functions.text import ColumnOrName, as_column

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"A delimiter is one character, not a quote or line end: {delimiter!r}"
        )
    return delimiter if delimiter.isalnum() else "\\" + delimiter


def _count_occurrences(text: Column, character: str) -> Column:
    """Count a character by comparing byte lengths, which avoids decoding or splitting the text."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(character)))
    bytes_per_char = len(character.encode())
    return (
        removed_bytes
        if bytes_per_char == 1
        else (removed_bytes / bytes_per_char).cast("int")
    )


def has_unpaired_quote(line: ColumnOrName) -> Column:
    """Return whether a line has an odd number of quotes."""
    return _count_occurrences(as_column(line), '"') % 2 == 1


def ends_in_quotes(
    line: ColumnOrName, delimiter: str = ",", starts_in_quotes: bool = False
) -> Column:
    """Return whether a line ends inside a quoted field."""
    line = as_column(line)
    sep = _escape_delimiter(delimiter)
    complete_fields = rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{sep}]*+{sep})*+'
    pattern = rf'{complete_fields}"{_QUOTED_CONTENT_PATTERN}\z'
    if starts_in_quotes:
        return ~line.contains('"') | line.rlike(
            rf'\A{_QUOTED_CONTENT_PATTERN}(\z|"[^{sep}]*+{sep}{pattern})'
        )
    return line.contains('"') & line.rlike(rf"\A{pattern}")


def count_fields(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Count the fields in a record without extracting them. An empty line has 0 fields."""
    record = as_column(record)
    sep = _escape_delimiter(delimiter)
    without_quoted_text = regexp_replace(
        record, rf'"(?<![^{sep}]"){_QUOTED_CONTENT_PATTERN}"', ""
    )
    return (
        when(record == "", 0)
        .when(record.contains('"'), size(split(without_quoted_text, sep)))
        .otherwise(_count_occurrences(record, delimiter) + 1)
    )


def split_fields(record: ColumnOrName, delimiter: str = ",") -> Column:
    """Split a record into unquoted fields. Backslashes are literal and whitespace is preserved."""
    record = as_column(record)
    sep = _escape_delimiter(delimiter)
    field_pattern = rf'\G((?:"{_QUOTED_CONTENT_PATTERN}")?+[^{sep}]*+){sep}'
    raw_fields = regexp_extract_all(
        concat(record, lit(delimiter)), lit(field_pattern), 1
    )
    unquoted = transform(raw_fields, _unquote_field)
    return when(record.contains('"'), unquoted).otherwise(split(record, sep))


def _unquote_field(field: Column) -> Column:
    """Unquote a field, preserving text after the closing quote and any unclosed opening quote."""
    pattern = rf'(?s)\A(?:"({_QUOTED_CONTENT_PATTERN})")?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return (
        when(~field.startswith('"'), field)
        .when(locate('"', field, 2) == length(field), btrim(field, lit('"')))
        .otherwise(concat(unescaped, regexp_extract(field, pattern, 2)))
    )


def join_fields(fields: ColumnOrName, delimiter: str = ",") -> Column:
    """Serialize ``fields`` as a CSV record that round-trips, quoting only where needed."""
    special_chars = f'["\\r\\n{_escape_delimiter(delimiter)}]'

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(special_chars), quoted).otherwise(text)

    record = array_join(transform(fields, quote_if_needed), delimiter)
    # Quote a single empty field; otherwise it becomes an empty line, which is not a record.
    return when(as_column(fields) == array(lit("")), '""').otherwise(record)
