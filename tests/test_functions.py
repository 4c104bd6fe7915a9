"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

import pytest

from scanlake.functions import identifiers, text, times
from tests.support import at, create_df

CASES = {
    "dates": (
        times.parse_timestamp,
        {
            "2021-01-15 10:00:00": at("2021-01-15 10:00"),
            "1/5/2021 3:04": at("2021-01-05 03:04"),
            "03/10/2024 02:30:59": at("2024-03-10 02:30:59"),
            "1500-01-01 00:00:00": at("1500-01-01"),
            **dict.fromkeys(
                ["2/29/2023 0:00", "1/1/2021 24:00", "2021-01-15 10:00:60"]
            ),
            **dict.fromkeys(
                ["2021-01-15", "2021-01-15 10:00:00\n", "0000-01-01 00:00:00", ""]
            ),
        },
    ),
    "dates in further formats": (
        lambda value: times.parse_timestamp(
            value,
            [
                "yyyy-MM-dd'T'HH:mm:ss.SSS",
                "dd.MM.yyyy",
                "d MMM yyyy h:mm a",
                "d/M/yyyy H:mm",
            ],
        ),
        {
            "2024-03-10T02:30:00.25": at("2024-03-10 02:30:00.250"),
            "10.03.2024": at("2024-03-10"),
            "9 MAR 2024 12:05 am": at("2024-03-09 00:05"),
            "9 Dec 2024 1:05 PM": at("2024-12-09 13:05"),
            "1/5/2021 3:04": at("2021-05-01 03:04"),
            "2021-01-15 10:00:00": at("2021-01-15 10:00"),
            **dict.fromkeys(
                ["30.02.2024", "10x03x2024", "10.03.0000", "1/1/2021 24:00", ""]
            ),
        },
    ),
    "formatted dates": (
        lambda value: times.format_timestamp(times.parse_timestamp(value), "NaT"),
        {
            "3/10/2024 2:30": "2024-03-10 02:30:00",
            "1/1/0999 0:00": "0999-01-01 00:00:00",
            "": "NaT",
        },
    ),
    "scan dates": (
        times.scan_date_in,
        {
            "qid/7_202401059.csv": at("2024-01-05"),
            "20241301_20240101": None,
            "2024.csv": None,
        },
    ),
    "integers": (
        lambda value: text.parse_integer(value, "int"),
        {"105.00": 105, "+007": 7, "-2147483648": -(2**31)}
        | dict.fromkeys(["2147483648", "1.", "1.5", " 1", "1\n", "1e2", "١"]),
    ),
    "missing cells": (
        text.missing_to_null,
        {"N/A": None, "": None, "n/A": "n/A", " NA": " NA"},
    ),
    "alignment": (
        lambda value: text.left_pad(value, 3),
        {"": "   ", "\U0001f600": "  \U0001f600", "longer": "longer"},
    ),
    "list items": (text.list_items, {" a,,b , a": ["a", "b"], "": []}),
    "words": (
        text.words,
        {"Install 1.7.8 (SA-01).": ["install", "1.7.8", "sa-01"], None: []},
    ),
    "cve ids": (
        identifiers.cve_ids,
        {"cve-2090-12345|CVE-2090-12345;CVE-2090-123": ["CVE-2090-12345"], None: []},
    ),
    "labels": (
        identifiers.host_label,
        {" DB-1 .example.test": "db-1", "É": "É", ".test": ""},
    ),
    "networks": (
        identifiers.networks_of,
        {
            "192.0.2.0": ["192.0.0.0/16", "192.0.2.0/24"],
            "192.0.02.1": ["other"],
            "::1": ["other"],
        },
    ),
    "elapsed time": (
        times.format_elapsed,
        {0: "00:00:00", 3661: "01:01:01", 360_059: "100:00:59", -1: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, expected = CASES[case]
    data_type = "bigint" if isinstance(next(iter(expected)), int) else "string"
    df = create_df(spark, {"value": data_type}, [(value,) for value in expected])
    assert dict(df.select("value", expression("value")).collect()) == expected


@pytest.mark.parametrize(
    "pattern", ["yy-MM-dd", "yyyy-mm-dd", "yyyy-MM-dd h:mm", "d d MM yyyy"]
)
def test_rejects_unsupported_date_format(pattern):
    with pytest.raises(ValueError, match=pattern):
        times.date_format_to_regex(pattern)
