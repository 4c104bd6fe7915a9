"""Test CSV reading and splitting against the standard library. Malformed inputs are synthetic."""

import csv
import gzip
import io
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest

from scanlake import R7, schemas
from scanlake.session import defaults
from scanlake.sources import csv_boundaries, csv_files
from scanlake.sources.csv_files import FileSet
from scanlake.sources.csv_inference import read_csv
from scanlake.sources.csv_reports import read_report_folder
from tests.support import at, create_df, collect_sorted_rows, write_text_files


def collect_records(files):
    return collect_sorted_rows(
        files.records.select("filepath", "lineno", "last_lineno", files.fields, "width")
    )


def reference_records(filename, text, delimiter=","):
    reader = csv.reader(io.StringIO(text), delimiter=delimiter)
    start_line = 1
    for fields in reader:
        if fields:
            yield filename, start_line, reader.line_num, fields, len(fields)
        start_line = reader.line_num + 1


def generate_csv_text(rng, num_records, delimiter):
    tokens = ["a", "é", " ", '"', '""', "\n", "\\", delimiter, "x" * 40]
    rows = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(5))
        ]
        for _ in range(num_records)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


def read_csv_chunks(folder, delimiter=","):
    return {
        path.name: list(
            csv.reader(io.StringIO(path.read_bytes().decode()), delimiter=delimiter)
        )
        for path in Path(folder).iterdir()
    }


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "§"])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, delimiter):
    rng = Random(delimiter)
    contents = {
        f"file {size}+ü.csv": generate_csv_text(rng, size, delimiter)
        for size in (3, 40, 400)
    }
    expected = [
        row
        for item in sorted(contents.items())
        for row in reference_records(*item, delimiter)
    ]
    small_split_config = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with defaults(spark, small_split_config):
        files = FileSet.at(spark, write_text_files(tmp_path, contents)).read(delimiter)
    assert collect_records(files) == expected


def read_with_split_size(spark, folder, split_size):
    split_config = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.files.openCostInBytes": "0",
    }
    with defaults(spark, split_config):
        return FileSet.at(spark, folder).read()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["in place", "shuffled"])
def test_quote_parsing_matches_standard_library(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(csv_boundaries, "MAX_BROADCAST_SPLITS_BYTES", broadcast_bytes)
    rng, contents = Random(7), {}
    for file_index in range(12):
        random_text = "".join(
            rng.choices(['"', '"', ",", "a", "\n", "\nplain\n" * file_index], k=150)
        )
        # The last line closes any open quoted field without opening a new one.
        contents[f"{file_index}.csv"] = random_text + '\nz"z\n'
    expected = [
        row for item in sorted(contents.items()) for row in reference_records(*item)
    ]
    files = read_with_split_size(spark, write_text_files(tmp_path, contents), "190")
    assert collect_records(files) == expected
    record_numbers = collect_sorted_rows(files.records, "filepath", "lineno", "recno")
    assert [n for *_, n in record_numbers] == [
        n for _, rows in groupby(expected, itemgetter(0)) for n, _ in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("split_size", ["300", "1m"])
def test_trailing_bare_quotes_do_not_drop_rows(spark, tmp_path, split_size):
    titles = ['Monitor 27"' if n in (50, 941) else "Mouse" for n in range(1000)]
    text = "".join(f"{title},{n}\n" for n, title in enumerate(titles))
    files = read_with_split_size(
        spark, write_text_files(tmp_path, {"f.csv": text}), split_size
    )
    assert [row[3] for row in collect_records(files)] == [
        [t, str(n)] for n, t in enumerate(titles)
    ]


@pytest.mark.parametrize("split_size", ["16", "1m"])
def test_record_boundaries_match_with_and_without_bare_quote_broadcast(
    spark, tmp_path, split_size
):
    # Synthetic data: blank and duplicate lines, an empty file and an unterminated quote.
    rows = '"a\r\n\r\nb",27"\r\n\n,\n3.5" bay\n3.5" bay\n"","c\n"d"\n'
    contents = {
        "f.csv": "h\n" + rows * 3,
        "empty.csv": "",
        "stray.csv": rows + '"open\n\nx\nx',
    }
    folder = write_text_files(tmp_path, contents)
    with_broadcast = read_with_split_size(spark, folder, split_size)
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        without_broadcast = read_with_split_size(spark, folder, split_size)
    assert without_broadcast.records.count() == 24
    for attr in ("lines", "records", "leading", "spanning"):
        assert collect_sorted_rows(
            getattr(without_broadcast, attr)
        ) == collect_sorted_rows(getattr(with_broadcast, attr))


def test_fails_if_file_changes_during_read(spark, tmp_path):
    files = FileSet.at(spark, write_text_files(tmp_path, {"f.csv": "abc\nd\n"})).read()
    write_text_files(tmp_path, {"f.csv": "a\nc\nd\n"})
    with pytest.raises(Exception, match="has changed"):
        files.records.collect()


def test_row_numbering_skips_records_with_extra_fields(spark, tmp_path):
    overlong_ids = {0, 1, 1021, 1022, 1023, 1024, 4000, 4999}
    text = "n\n" + "".join(
        f"{n},surplus\n" if n in overlong_ids else f"{n}\n" for n in range(7000)
    )
    df = read_csv(spark, write_text_files(tmp_path, {"f.csv": text}), with_origin=True)
    valid_ids = sorted(set(range(7000)) - overlong_ids)
    assert collect_sorted_rows(df) == [
        (("f.csv", rowno), n) for rowno, n in enumerate(valid_ids, 1)
    ]


def test_volumes_are_concatenated_only_when_enabled(spark, tmp_path):
    folder = write_text_files(tmp_path, {"x": "a\n", "x.vol1": "b\n"})
    for volumes, expected in [(False, ["x", "x.vol1"]), (True, ["x", "x"])]:
        files = FileSet.at(spark, folder, volumes=volumes).read()
        assert [row[0] for row in collect_records(files)] == expected


def test_long_field_is_not_truncated(spark, tmp_path):
    field = 'a "quoted", line\n' * 20_000
    text = '1,"' + field.replace('"', '""') + '"\n2,b'
    files = FileSet.at(spark, write_text_files(tmp_path, {"f.csv": text})).read()
    assert [row[3] for row in collect_records(files)] == [["1", field], ["2", "b"]]


def test_unbalanced_quotes_do_not_merge_records(spark, tmp_path):
    text = 'a,5" disk\nb,"two\nlines"\nc,3" disk\nd,"unclosed\ne,last\n'
    files = FileSet.at(spark, write_text_files(tmp_path, {"f.csv": text})).read()
    values = [fields[1] for _, _, _, fields, _ in collect_records(files)]
    assert values == ['5" disk', "two\nlines", '3" disk', '"unclosed', "last"]


def test_reads_gzip_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "f.csv.gz").write_bytes(
        gzip.compress("a,b\r\n1,2\r\n".encode("utf-8-sig"))
    )
    files = FileSet.at(spark, str(tmp_path / "f.csv.gz")).read()
    assert collect_records(files) == list(reference_records("f.csv.gz", "a,b\n1,2\n"))


def test_restored_files_round_trip_special_names_without_path_traversal(
    spark, tmp_path
):
    names = [
        "../up.csv",
        "/root.csv",
        "a//b.csv",
        "_hidden/.csv",
        "50% *?.csv",
        "x.gz",
        "x.vol2",
    ]
    lines = ["h", '"two', 'lines"', "last"]
    rows = [
        (name, lineno, line) for name in names for lineno, line in enumerate(lines, 1)
    ]
    folder = tmp_path / "inner"
    csv_files.restore_files(
        create_df(spark, schemas.CSV_LINES, rows), str(folder), lines_per_volume=3
    )

    assert list(tmp_path.iterdir()) == [folder]
    expected = [
        row
        for name in sorted(names)
        for row in reference_records(name, "\n".join(lines))
    ]
    assert collect_records(FileSet.at(spark, str(folder)).read()) == expected


def test_layout_can_be_extended_with_extra_columns(spark, tmp_path):
    text = "Service Port,Rapid ID,Vulnerable Since,VulnerabilityTestDate\n22.0,007,1/5/2021 3:04\n"
    folder = write_text_files(tmp_path, {"sweep.csv": text})
    assert collect_sorted_rows(read_report_folder(spark, folder, R7).refused()) == [
        ("sweep.csv", ["serviceport"], [], [])
    ]
    extended_layout = R7.with_columns(serviceport="int")
    df = read_report_folder(spark, folder, extended_layout).rows(extended_layout)
    assert collect_sorted_rows(
        df, "serviceport", "rapidid", "vulnerablesince", "assetname"
    ) == [(22, "007", at("2021-01-05 03:04"), None)]


def test_infers_schema_from_all_files_and_values(spark, tmp_path):
    contents = {
        "a.csv": "Banner\nId,Size.GB,Note\n1,2,3\n2,4,N/A\n",
        "b.csv": "Banner\nnote,id,size.gb\nx,3,\n",
        "c.csv": "Banner\nid\n",
    }
    df = read_csv(spark, write_text_files(tmp_path, contents), banner_records=1)
    assert df.dtypes == [("id", "bigint"), ("size.gb", "double"), ("note", "string")]
    assert collect_sorted_rows(df) == [(1, 2.0, "3"), (2, 4.0, None), (3, None, "x")]


def test_duplicate_column_names_are_suffixed_and_missing_columns_are_null(
    spark, tmp_path
):
    banner = "banner\n" * 5
    contents = {
        "a.csv": banner + "n,N,n.1,n\n1,2,3,x\n1,2,3,4,5\n",
        "b.csv": banner + "n\n\n7\n",
    }
    df = read_csv(
        spark, write_text_files(tmp_path, contents), banner_records=5, with_origin=True
    )
    assert df.dtypes[1:] == [
        ("n", "bigint"),
        ("n.2", "double"),
        ("n.1", "double"),
        ("n.3", "string"),
    ]
    assert collect_sorted_rows(df) == [
        (("a.csv", 1), 1, 2.0, 3.0, "x"),
        (("b.csv", 1), 7, None, None, None),
    ]
