"""Column expressions for CVE ids, host names and networks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    lit,
    regexp_extract_all,
    substring_index,
    trim,
    when,
)

from scanlake.functions.text import (
    ColumnOrName,
    as_column,
    cast_to_string,
    ascii_lower,
    ascii_upper,
)

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"


def cve_ids(text: ColumnOrName) -> Column:
    """Extract the distinct CVE ids from a string, uppercased. Null yields an empty array."""
    matches = regexp_extract_all(
        ascii_upper(cast_to_string(text)), lit("CVE-[0-9]{4}-[0-9]{4,}"), 0
    )
    return array_distinct(matches)


def normalize_hostname(name: ColumnOrName) -> Column:
    """Trim a host name and lowercase its ASCII letters."""
    return ascii_lower(trim(name))


def host_label(name: ColumnOrName) -> Column:
    """The folded first label of a name, under which ``DB-1`` and ``db-1.example.test`` meet."""
    return normalize_hostname(substring_index(name, ".", 1))


def networks_of(ip: ColumnOrName) -> Column:
    """Return the /16 and /24 networks of an IPv4 address, or ``['other']`` for anything else."""
    ip = as_column(ip)
    networks = array(
        concat(substring_index(ip, ".", 2), lit(".0.0/16")),
        concat(substring_index(ip, ".", 3), lit(".0/24")),
    )
    return when(ip.rlike(_IPV4_PATTERN), networks).otherwise(array(lit("other")))
