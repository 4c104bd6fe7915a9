import json
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, lit, raise_error

from scanlake.folders import HadoopPath
from scanlake.sources.keyed_tables import KeyedTable
from scanlake.sources.load_tables import LoadTable
from scanlake.sources.master_tables import MasterTable
from scanlake.sources.tables import Table
from tests.support import create_df, collect_sorted_rows

COLUMNS = {"ip": "string", "port": "int", "loadid": "bigint"}
ROWS = [("a", 1, 1), ("b", 2, 2), ("c", None, None), ("d", 4, None)]


@pytest.fixture
def rows(spark):
    return create_df(spark, COLUMNS, ROWS)


def test_append_matches_columns_by_name(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), COLUMNS)
    assert table.read().dtypes == list(COLUMNS.items()) and table.read().isEmpty()
    table.replace(rows)
    stored_df = table.append(
        create_df(spark, {"LOADID": "int", "Ip": "string"}, [(9, "e")])
    )
    assert stored_df.dtypes == list(COLUMNS.items())
    assert collect_sorted_rows(stored_df) == [*ROWS, ("e", None, 9)]

    with pytest.raises(ValueError, match="ticket"):
        table.append(rows.withColumn("ticket", lit(1)))
    assert table.read().count() == 5


@pytest.mark.parametrize("kind", [Table, LoadTable])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, kind):
    table = kind(spark, str(tmp_path / "odd [name]"), COLUMNS)
    original_df = table.replace(rows)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            original_df.withColumn("ip", raise_error("disk full").cast("string"))
        )
    assert collect_sorted_rows(table.read()) == ROWS

    table.replace(original_df.filter("port = 1"))
    assert collect_sorted_rows(table.read()) == ROWS[:1]
    assert collect_sorted_rows(original_df) == ROWS
    unused_dirs = tuple(table.unused_folders())
    assert not any(
        unquote(path).startswith(unused_dirs) for path in get_input_files(table.read())
    )
    assert all(
        unquote(path).startswith(unused_dirs) for path in get_input_files(original_df)
    )


def get_input_files(df):
    return [path.replace("file:///", "file:/") for path in df.inputFiles()]


@pytest.mark.parametrize("attached", [False, True])
def test_loads_are_replaced_and_deleted_independently(spark, tmp_path, rows, attached):
    table = LoadTable(spark, str(tmp_path / "table"), COLUMNS)
    external_path = str(tmp_path / "old")
    rows.write.parquet(external_path)
    if attached:
        table.attach(external_path)
    else:
        table.replace(rows)

    for _ in range(2):
        table.replace_loads([1], create_df(spark, COLUMNS, [("x", 0, 1)]))
    assert collect_sorted_rows(table.read([1, 2])) == [("b", 2, 2), ("x", 0, 1)]
    table.delete([2])
    table.delete(where=col("port") > 3)
    assert collect_sorted_rows(table.read()) == [("c", None, None), ("x", 0, 1)]
    assert table.loadids() == {None, 1}
    assert collect_sorted_rows(spark.read.parquet(external_path)) == ROWS

    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_loads([1], rows)


def test_load_is_read_and_deleted_as_a_single_partition(spark, tmp_path, rows):
    table = LoadTable(spark, str(tmp_path), COLUMNS)
    table.replace(rows)
    assert {Path(path).parent.name for path in table.read([2]).inputFiles()} == {
        "loadid=2"
    }
    assert table.unused_folders() == []
    table.delete([2])
    assert [Path(directory).name for directory in table.unused_folders()] == [
        "loadid=2"
    ]


def test_master_table_update_rewrites_only_new_rows_partition(spark, tmp_path):
    columns = {"ip": "string", "status": "string"}
    table = MasterTable(spark, str(tmp_path), columns)
    table.update_new_rows(
        lambda _: create_df(spark, columns, [("a", None), ("b", "New")])
    )
    table.update_new_rows(lambda df: df.withColumn("status", lit("Reported")))
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", "Reported")]
    assert [Path(directory).name for directory in table.unused_folders()] == [
        "is_new=true"
    ]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["ip", "port"])
    expected = {}
    for loadid, keys in enumerate([["a", "b"], ["b", None], ["a"], [None, "c"], []]):
        table.upsert(create_df(spark, COLUMNS, [(ip, None, loadid) for ip in keys]))
        expected |= dict.fromkeys(keys, loadid)
        assert sorted(
            collect_sorted_rows(table.read(), "ip", "loadid"), key=str
        ) == sorted(expected.items(), key=str)


def test_second_writer_cannot_overwrite_existing_version(spark, tmp_path):
    directory = HadoopPath(spark, str(tmp_path))
    directory.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        directory.publish("1.json", "second")
    assert (directory / "1.json").read_text() == "first"


def test_version_files_track_runs_and_deletes_as_directory_lists(spark, tmp_path, rows):
    table = LoadTable(spark, str(tmp_path / "table"), COLUMNS)
    external_path = tmp_path / "old"
    rows.write.parquet(str(external_path))
    table.attach(str(external_path))
    run_df = create_df(spark, {**COLUMNS, "runid": "string"}, [("x", 0, 1, "007")])
    for _ in range(2):
        table.replace_loads([1], run_df, owners={1: "007"})
    assert collect_sorted_rows(table.read([1], owners={1: "007"})) == [("x", 0, 1)]
    assert collect_sorted_rows(table.read()) == [*ROWS, ("x", 0, 1)]

    table.replace_loads([2], None)
    assert collect_sorted_rows(table.read(), "ip") == [("a",), ("c",), ("d",), ("x",)]
    for version_file in (tmp_path / "table" / "_versions").glob("*.json"):
        data_dirs = json.loads(version_file.read_text())
        assert all(
            (tmp_path / "table" / name.removeprefix("file:")).is_dir()
            for name in data_dirs
        )
