"""Test date format inference on synthetic reports."""

from datetime import timedelta
from random import Random

from scanlake import R7, Warehouse
from scanlake.operators.date_formats import explain_date_inference
from scanlake.plans import csv_loading
from scanlake.sources.csv_reports import read_report_folder
from tests.reports import RUN
from tests.support import at, create_df, collect_sorted_rows, write_text_files

STRFTIME_FORMATS = [
    "%-m/%-d/%Y %-H:%M:%S",
    "%-d/%-m/%Y %-H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d",
]
HEADER = "Rapid ID,VulnerabilityTestDate,Vulnerable Since\n"
DELIVERY = {
    "r7/a.csv": HEADER
    + "1,3/4/2024 2:30,2024-03-10T02:30:00\n2,25/4/2024 0:00,4/25/2024 0:00\n"
    "3,,2024-03-11T00:00:00\n",
    "r7/b.csv": HEADER + "4,3/4/2024 2:30,2024-03-10\n",
}


def detect_file_formats(spark, layout=R7, **files):
    """Return the inferred format index, ambiguity flag and parsed values for each file."""
    rows = [
        {"filename": name, "rowno": rowno, "vulnerablesince": cell}
        for name, cells in files.items()
        for rowno, cell in enumerate(cells)
    ]
    inference_df = explain_date_inference(
        create_df(spark, R7.delivered_columns, rows), layout
    )
    results = {}
    for name, _, column, *format_info, value in collect_sorted_rows(inference_df):
        if column == "vulnerablesince":
            results.setdefault(name, (*format_info, []))[2].append(value)
        else:
            assert (*format_info, value) == (None, False, None)
    return results


def test_dates_round_trip_in_each_format(spark):
    rng, start = Random(1), at("2024-03-10 02:30")
    timestamps = [
        start + timedelta(seconds=rng.randrange(10**8) * min(n, 1)) for n in range(50)
    ]
    files = {
        f"f{n}": [ts.strftime(fmt) for ts in timestamps]
        for n, fmt in enumerate(STRFTIME_FORMATS)
    }
    dates = [ts.replace(hour=0, minute=0, second=0) for ts in timestamps]
    assert detect_file_formats(spark, **files) == {
        f"f{n}": (n, False, dates if n == 4 else timestamps) for n in range(5)
    }


def test_inference_ignores_rare_outliers_and_invalid_values(spark):
    ambiguous = "3/4/2024 1:02"
    day_first = "13/4/2024 1:02"
    march = at("2024-03-04 01:02")
    april = at("2024-04-03 01:02")
    invalid = [
        None,
        "",
        "soon",
        " 2024-01-01",
        "2024-02-30",
        "0000-01-01",
        "1/1/2024 24:00",
    ]
    assert detect_file_formats(
        spark,
        tied=[ambiguous] * 99 + [day_first],
        clear=[ambiguous] * 98 + [day_first],
        junk=invalid,
    ) == {
        "tied": (0, True, [march] * 99 + [None]),
        "clear": (1, False, [april] * 98 + [at("2024-04-13 01:02")]),
        "junk": (None, False, [None] * len(invalid)),
    }


def test_custom_formats_are_inference_candidates(spark):
    layout = R7.with_date_formats("dd.MM.yyyy", "d MMM yyyy")
    assert detect_file_formats(
        spark, layout, a=["10.03.2024"], b=["10 Mar 2024"], c=["2024-03-10"]
    ) == {name: (n, False, [at("2024-03-10")]) for name, n in zip("abc", (0, 1, 6))}


def test_read_infers_formats_only_when_enabled(spark, tmp_path):
    landing_dir = write_text_files(tmp_path, DELIVERY)
    inference_layout = R7.with_inferred_dates()
    default_df = read_report_folder(spark, landing_dir, [R7]).rows(R7)
    assert collect_sorted_rows(
        default_df.filter("rapidid < '3'"), "rapidid", *R7.date_columns
    ) == [
        ("1", at("2024-03-04 02:30"), None),
        ("2", None, at("2024-04-25")),
    ]
    files = read_report_folder(spark, landing_dir, [inference_layout])
    assert collect_sorted_rows(
        files.date_formats(inference_layout), "filename", "pattern", "ambiguous"
    ) == [
        ("r7/a.csv", "d/M/yyyy H:mm:ss", False),
        ("r7/a.csv", "yyyy-MM-dd'T'HH:mm:ss", False),
        ("r7/b.csv", "M/d/yyyy H:mm:ss", True),
        ("r7/b.csv", "yyyy-MM-dd", False),
    ]
    assert collect_sorted_rows(files.bad_cells(), "lineno", "reason", "value") == [
        (3, "BAD_DATE", "4/25/2024 0:00")
    ]


def test_load_stores_inferred_dates_and_logs_ambiguous_columns(spark, tmp_path, caplog):
    layout = R7.with_inferred_dates()
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [layout])
    result = csv_loading.load_folder(
        warehouse, write_text_files(tmp_path / "drop", DELIVERY), RUN
    )
    assert collect_sorted_rows(
        warehouse.archive(layout).read(), "rapidid", *R7.date_columns
    ) == [
        ("1", at("2024-04-03 02:30"), at("2024-03-10 02:30")),
        ("2", at("2024-04-25"), None),
        ("3", None, at("2024-03-11")),
        ("4", at("2024-03-04 02:30"), at("2024-03-10")),
    ]
    assert result.unreadable_cells == {"r7": 1}
    assert (
        "Ambiguous date format: 1 in all" in caplog.text and "r7/b.csv" in caplog.text
    )
