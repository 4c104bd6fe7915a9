"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, sort_rows

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string"}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row_key ROW_KEY_ group fingerprint score strength quality bin seeded item spans start "
    "starts doc version hash salt _salt length piece ids offset rank count gram guess host path"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_COLUMNS, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce no common word sequences."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def generate_prose(seed: int, count: int) -> str:
    words = generate_words(seed, count)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, a very long text, an exact duplicate and a duplicate ID."""
    return [
        (-7, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, generate_prose(9003, 70_000)),
        (9004, generate_prose(9004, 60)),
        (9004, generate_prose(9004, 60)),
        (9005, generate_prose(9005, 60)),
        (9005, generate_prose(9006, 60)),
        (None, generate_prose(9007, 60)),
        (2**62, "Ünï\N{NO-BREAK SPACE}cödé 𝔘 İ \x00 日本語 ﬁn 🙂"),
    ]


def run_reference_sql(sql: str, data_dir: str, *tables: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in tables:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return sort_rows(connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
