"""Test input file handling: compression, line endings, unusual filenames and corrupt files."""

import bz2
import csv
import gzip
import io
import logging
import zipfile
from random import Random

import pytest

from scanlake import QID
from scanlake.plans import csv_loading
from scanlake.sources import text_lines
from scanlake.sources.csv_files import FileSet
from scanlake.sources.csv_reports import read_report_folder
from tests.reports import RUN, SCAN_A, report_to_csv
from tests.support import collect_sorted_rows, write_text_files
from tests.test_csv import read_with_split_size


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("export")
        for index, content in enumerate(members):
            archive.writestr(f"export/{index}.csv", content)
    return buffer.getvalue()


def written(records, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=csv.QUOTE_ALL).writerows(
        records
    )
    return buffer.getvalue().encode("utf-8-sig")


def collect_cells_by_file(files):
    cells = {}
    for filepath, _, fields in collect_sorted_rows(
        files.records.select("filepath", "recno", files.fields)
    ):
        cells.setdefault(filepath, []).append(fields)
    return cells


def test_compression_line_endings_and_filenames_do_not_affect_values(spark, tmp_path):
    rng = Random(1)
    tokens = ["a", "é", ",", '"', "x\ny", "x\ry", "long " * 9]
    records = [["a header\nof two lines", "b"]]
    records += [["".join(rng.choices(tokens, k=3)) for _ in "ab"] for _ in range(60)]
    compressors = {"": bytes, ".zip": zipped, ".ZIP": zipped}
    compressors |= {".gz": gzip.compress, ".bz2": bz2.compress}
    input_files = {
        f"{prefix}Scan [{style}] 5%+ü.csv{extension}": compress(
            written(records, line_ending)
        )
        for prefix in ("", "_", ".")
        for style, line_ending in {"LF": "\n", "CR:LF": "\r\n", "CR": "\r"}.items()
        for extension, compress in compressors.items()
    }
    for name, content in input_files.items():
        (tmp_path / name).write_bytes(content)
    files = read_with_split_size(spark, str(tmp_path), "2000")
    assert collect_cells_by_file(files) == dict.fromkeys(input_files, records)
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == input_files


@pytest.mark.parametrize(
    "content, line_end",
    [
        (b"", "\n"),
        (b"a,b", "\n"),
        (b"a,b\r", "\r"),
        (b"a\r\r\nb\r", "\n"),
        (b'"a\rb",c\n1,2\r', "\n"),
        (b'"a\r\nb",c\r\r1,2', "\r"),
        (b'27" screen,b\r1,"2\n"\r', "\r"),
        (b'"never closed\ra\rb', "\r"),
        (b"x" * 4095 + b"\r\ny", "\n"),
        (b'"' + b"line\n" * 3000 + b'"\ry', "\r"),
    ],
    ids=lambda value: repr(value[-14:]),
)
def test_detects_line_ending_from_first_record(content, line_end):
    assert text_lines.detect_line_ending(io.BytesIO(content).read, ",") == line_end


def test_streams_gzip_file_exceeding_in_memory_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_lines, "MAX_HELD_BYTES", 0)
    records = [["a", "b"], ["1\n", "2"]]
    (tmp_path / "f.csv.gz").write_bytes(gzip.compress(written(records, "\r")))
    assert collect_cells_by_file(FileSet.at(spark, str(tmp_path)).read()) == {
        "f.csv.gz": records
    }


def test_rejects_corrupt_files_before_registration(warehouse, tmp_path, caplog):
    report = report_to_csv(SCAN_A * 300).encode()
    gzip_bytes = gzip.compress(report)
    zip_bytes = zipped(report)
    # The corruption is synthetic.
    corrupt_files = {
        "cut.csv.gz": gzip_bytes[:-20],
        "checksum.csv.gz": gzip_bytes[:-8] + bytes(4) + gzip_bytes[-4:],
        "plain.csv.gz": report,
        "cut.csv.zip": zip_bytes[:-30],
        "garbled.csv.zip": zip_bytes[:120] + bytes(20) + zip_bytes[140:],
        "none.csv.zip": zipped(),
        "two.csv.zip": zipped(report, report),
    }
    (folder := tmp_path / "drop" / "qid").mkdir(parents=True)
    for name, content in {**corrupt_files, "whole.csv.zip": zip_bytes}.items():
        (folder / name).write_bytes(content)

    result = csv_loading.load_folder(warehouse, str(folder.parent), RUN)
    assert collect_sorted_rows(result.files, "filename", "decision", "archived") == [
        *((f"qid/{name}", "REJECTED", 0) for name in sorted(corrupt_files)),
        ("qid/whole.csv.zip", "INSERTED", 1200),
    ]
    assert collect_sorted_rows(warehouse.ledger.read(), "loadid", "filename") == [
        (1, "qid/whole.csv.zip")
    ]
    assert "holds 2 files instead of one" in caplog.text and "7 in all" in caplog.text


def test_all_rejected_files_are_logged_and_persisted(spark, tmp_path, caplog):
    contents = {f"{n:03d}.csv": f"ticket{n}\n1\n" for n in range(150)}
    files = read_report_folder(
        spark, write_text_files(tmp_path / "drop", contents), QID
    )
    with caplog.at_level(logging.WARNING, "scanlake"):
        files.report_refusals(str(tmp_path / "refusals"))
    rejections = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "refusals")), "filepath", "unknown_columns"
    )
    assert rejections == [(name, [f"ticket{n}"]) for n, name in enumerate(contents)]
    assert all(name in caplog.text for name in contents)
