"""Parsing, formatting and arithmetic for timestamps without a time zone.

Spark's pattern-based parsing, formatting and ``timestamp_diff`` convert through the session time
zone, which shifts times that fall into a daylight-saving gap. Casts and interval arithmetic do
not, so this module uses those instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    concat_ws,
    floor,
    format_string,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

from scanlake.functions.text import ColumnOrName, as_column
from scanlake.layouts import TIMESTAMP

SECONDS_PER_DAY = 86_400

# Default formats: yyyy-MM-dd HH:mm:ss, and M/d/yyyy H:mm with optional seconds.
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})( \d\d?:\d\d(?::\d\d)?)\z"

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
# The regex for each field supported in custom date formats.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": f"(?i:{'|'.join(_MONTHS)})",
    **dict.fromkeys(("MM", "dd", "HH"), r"\d\d"),
    **dict.fromkeys(("M", "d", "H"), r"\d\d?"),
    "hh": "0[1-9]|1[0-2]",
    "h": "0?[1-9]|1[0-2]",
    "a": "(?i:am|pm)",
    **dict.fromkeys(("mm", "ss"), r"[0-5]\d"),
    **{"S" * digits: rf"\d{{1,{digits}}}" for digits in range(1, 7)},
}


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a report timestamp, returning null for unknown formats and invalid dates or times.

    Custom ``formats``, such as ``yyyy-MM-dd'T'HH:mm:ss`` or ``d MMM yyyy h:mm a``, are tried in
    order before the default formats. A date without a time is parsed as midnight.
    """
    text = as_column(text)
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN),
        regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2$4"),
    )
    custom_results = (parse_with_format(text, pattern) for pattern in formats)
    return coalesce(*custom_results, year_first.try_cast(TIMESTAMP))


def date_format_to_regex(pattern: str) -> tuple[str, list[str]]:
    """Convert a date format to a regex and each group's field. Raise ``ValueError`` if invalid."""
    regex, fields = "", []
    for token in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", pattern):
        if not token[2]:
            regex += re.escape(token[1] or token[0][0])
        elif token[0] in _FIELD_PATTERNS:
            regex += f"({_FIELD_PATTERNS[token[0]]})"
            fields.append(token[0])
        else:
            raise ValueError(
                f"{token[0]} in {pattern!r} is not one of {', '.join(_FIELD_PATTERNS)}"
            )
    letters = {field[0] for field in fields}
    if (
        not letters >= set("yMd")
        or len(letters) < len(fields)
        or len(letters & set("ha")) == 1
    ):
        raise ValueError(f"{pattern!r} does not name one day and time")
    return rf"\A{regex}\z", fields


def parse_with_format(text: Column, pattern: str) -> Column:
    """Parse a timestamp in a single format, returning null for non-matching or invalid values."""
    regex, fields = date_format_to_regex(pattern)
    if "MMM" not in fields and all(field[0] in "yMdHms" for field in fields):
        # Fast path: plain numeric fields only need reordering, which takes one regex replacement.
        groups = dict.fromkeys("Hms", "00") | {
            field[0]: f"${n}" for n, field in enumerate(fields, 1)
        }
        normalized = regexp_replace(
            text, regex, "{y}-{M}-{d} {H}:{m}:{s}".format(**groups)
        )
        return when(text.rlike(regex), normalized.try_cast(TIMESTAMP))
    parts = dict.fromkeys("HmsS", lit("0"))
    parts |= {
        field[0]: regexp_extract(text, regex, n) for n, field in enumerate(fields, 1)
    }
    if "MMM" in fields:
        parts["M"] = array_position(lit(_MONTHS), lower(parts["M"]))
    if "h" in parts:
        parts["H"] = (
            parts["h"].try_cast("int") % 12 + parts["a"].ilike("pm").cast("int") * 12
        )
    seconds = concat_ws(".", parts["s"], parts["S"]).try_cast("decimal(16, 6)")
    timestamp = try_make_timestamp_ntz(
        *(parts[field].try_cast("int") for field in "yMdHm"), seconds
    )
    return when(text.rlike(regex), timestamp)


def format_timestamp(timestamp: ColumnOrName, missing: str | None = None) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, replacing null with ``missing``."""
    truncated = substring_index(as_column(timestamp).cast("string"), ".", 1)
    return coalesce(truncated, lit(missing))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a literal from the wall-clock time of ``timestamp``, truncated to seconds."""
    return lit(timestamp.strftime("%Y-%m-%d %H:%M:%S")).cast(TIMESTAMP)


def scan_date_in(path: ColumnOrName) -> Column:
    """Parse the first eight consecutive digits in a path as a yyyyMMdd date at midnight."""
    digits = regexp_extract(path, r"\d{8}", 0)
    return parse_timestamp(
        regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3 00:00:00")
    )


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole 24-hour days from ``start`` to ``end``."""
    return (seconds_between(start, end) / SECONDS_PER_DAY).cast("bigint")


def format_elapsed(seconds: ColumnOrName, separator: str = ":") -> Column:
    """Format a duration as HH:MM:SS without wrapping at 24 hours. Negative values yield null."""
    seconds = as_column(seconds)
    hours = call_function("div", seconds, lit(3600))
    minutes = floor(seconds % 3600 / 60)
    pattern = separator.join(["%02d"] * 3)
    return when(seconds >= 0, format_string(pattern, hours, minutes, seconds % 60))
