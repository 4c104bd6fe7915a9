"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scanlake.layouts import ColumnTypes, to_ddl
from scanlake.sources.dataset import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(
    columns: ColumnTypes, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Create an Arrow table from tuples in column order or mappings (omitted columns are null)."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, columns: ColumnTypes, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows), to_ddl(columns))


def write_dataset(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write a dataset folder with one Parquet file per table; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_text_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, ignoring row order."""
    relation = connect_duckdb(folder).sql(sql)
    expected_types = [SPARK_TYPES[str(dtype)] for dtype in relation.types]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    actual = collect_sorted_rows(df)
    expected = sort_rows(relation.fetchall())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
