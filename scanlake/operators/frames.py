"""DataFrame helpers for schema alignment, unions, joins and reshaping."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from scanlake.functions.text import ColumnOrName, as_column
from scanlake.layouts import ColumnTypes, to_ddl

SINGLE_PARTITION_MAX_BYTES = 1 << 20
NUM_SALT_BUCKETS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Cast ``rows`` to a table's schema, matching columns by name regardless of order or case.

    Missing columns are filled with null. Unknown or duplicate columns raise ``ValueError``.
    """
    name_counts = Counter(name.lower() for name in rows.columns)
    invalid_cols = sorted(
        name for name, count in name_counts.items() if count > 1 or name not in columns
    )
    if invalid_cols:
        raise ValueError(f"Unknown or repeated columns: {', '.join(invalid_cols)}")
    source_exprs = {
        name: f"`{name}`" if name in name_counts else "NULL" for name in columns
    }
    lowercased_df = (
        rows if list(name_counts) == rows.columns else rows.toDF(*name_counts)
    )
    return lowercased_df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).select(), columns).limit(0)


def create_local_df(
    spark: SparkSession, columns: ColumnTypes, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of known size from local rows, to join instead of using a large literal."""
    schema = DataType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(rows) <= threshold


def coalesce_if_small(rows: DataFrame, otherwise: DataFrame | None = None) -> DataFrame:
    """Coalesce up to 1 MiB of data to one partition, so grouping and sorting need no extra job."""
    if estimate_size_in_bytes(rows) <= SINGLE_PARTITION_MAX_BYTES:
        return rows.coalesce(1)
    return rows if otherwise is None else otherwise


def join_small(rows: DataFrame, other: DataFrame, join_key: str, how: str) -> DataFrame:
    """Join two DataFrames, avoiding both shuffle and broadcast if each is at most 1 MiB."""
    if (
        max(estimate_size_in_bytes(rows), estimate_size_in_bytes(other))
        <= SINGLE_PARTITION_MAX_BYTES
    ):
        rows = rows.coalesce(1)
        other = other.coalesce(1).hint("merge")
    return rows.join(other, join_key, how)


def compute_salt(
    salt_cols: Sequence[str], num_buckets: int = NUM_SALT_BUCKETS
) -> Column:
    return pmod(xxhash64(*salt_cols), lit(num_buckets))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    num_buckets: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup table with few rows per key.

    Each key's rows are distributed over up to ``num_buckets`` tasks by hashing ``salt_cols``,
    regardless of the session config. Lookup rows are replicated only for the salts that a key
    actually uses, so rare keys add no replication. ``rows`` is read twice and should be cheap to
    read.
    """
    salted_df = rows.withColumn("_salt", compute_salt(salt_cols, num_buckets))
    replicated_lookup = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise :func:`salted_join`.

    Either way, no single task receives all rows of a hot key. Materialize ``lookup_df`` first so
    that its size is known.
    """
    if is_broadcastable(lookup_df):
        return rows.join(lookup_df, list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, salt_cols, how)


def unpivot_columns(
    rows: DataFrame,
    id_cols: list[str],
    variable_col: str,
    value: str,
    **columns: ColumnOrName,
) -> DataFrame:
    """Unpivot ``columns`` into (name, string value) rows in a single pass over ``rows``."""
    string_cols = [
        as_column(column).cast("string").alias(name) for name, column in columns.items()
    ]
    return rows.select(*id_cols, *string_cols).unpivot(
        id_cols, list(columns), variable_col, value
    )


def compare_counts_by_key(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per key in a single shuffle. Null keys match each other."""
    tagged_df = union_all(
        df.select(*keys, lit(name).alias("_side")) for name, df in dfs.items()
    )
    counts = (count_if(col("_side") == name).alias(name) for name in dfs)
    return tagged_df.groupBy(*keys).agg(*counts)
