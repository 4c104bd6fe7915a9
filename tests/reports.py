"""Two small synthetic QID reports and helpers for loading them in tests."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from scanlake import QID, schemas
from tests.support import at, create_df

JANUARY = at("2021-01-01")
FEBRUARY = at("2021-02-01")
MARCH = at("2021-03-01")
RUN = at("2021-06-01 08:00")
LATER_RUN = at("2021-06-02 09:00")
SCAN_DATES = {"a.csv": JANUARY, "b.csv": FEBRUARY, "c.csv": MARCH}

SCAN_COLUMNS = ("ip", "dns", "qid", "title", "vulnstatus", "lastdetected")
SCAN_A = [
    (
        "192.0.2.1",
        "a.example.test",
        100,
        "Weak cipher",
        "Active",
        "2021-01-01 00:00:00",
    ),
    ("192.0.2.1", "a.example.test", 200, "Old kernel", "Active", "1/1/2021 0:00"),
    ("192.0.2.2", "", 100, "Weak cipher", "New", "yesterday"),
    ("192.0.2.2", "b.example.test", None, None, None, "NaT"),
]
SCAN_B = [
    (
        "192.0.2.1",
        "renamed.example.test",
        100,
        "Weak cipher",
        "Fixed",
        "2021-01-01 00:00:00",
    ),
    ("192.0.2.3", "c.example.test", 300, "Open port", "New", "2021-02-01 00:00:00"),
]


def create_report_df(spark: SparkSession, **files: list[tuple]) -> DataFrame:
    """Create a DataFrame of raw report rows, treating each keyword as a file ``<name>.csv``."""
    rows = [
        {"filename": f"{name}.csv", "rowno": rowno, **dict(zip(SCAN_COLUMNS, values))}
        for name, report in files.items()
        for rowno, values in enumerate(report)
    ]
    return create_df(spark, QID.delivered_columns, rows)


def manifest(
    spark: SparkSession, *filenames: str, reload: bool = False, directory: str = "/drop"
) -> DataFrame:
    run_date = LATER_RUN if reload else RUN
    rows = [
        (name, directory, "qid", SCAN_DATES[name], run_date, reload)
        for name in filenames
    ]
    return create_df(spark, schemas.MANIFEST, rows)


def report_to_csv(report: list[tuple]) -> str:
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in report
    ]
    header = "IP,DNS,QID,Title,Vuln Status,Last Detected,First Detected,Date Last Fixed"
    return "\n".join([header, *lines, ""])


class SimulatedFailure(Exception):
    """Injected error that simulates any failure that aborts a run."""


@contextmanager
def stopping_at(target_class: type, method_name: str, call_number: int):
    """Inject a failure on a method's ``call_number``-th call (1-based) and assert it propagates."""
    original = getattr(target_class, method_name)
    calls = []

    def fail_on_nth_call(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedFailure
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(target_class, method_name, fail_on_nth_call)
        yield
