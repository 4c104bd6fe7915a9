"""Sort, nest and validate the database inventory (``env``, ``hostname``, ``sid``).

Nulls are treated as empty strings, and strings sort by code point. The data may be heavily skewed
toward one environment, so no operation here processes a whole environment in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from scanlake import schemas
from scanlake.functions.text import nulls_to_blanks, is_non_empty, left_pad
from scanlake.operators.frames import unpivot_columns, union_all
from scanlake.operators.ordering import add_row_numbers
from scanlake.operators.splitting import compute_chunk_position
from scanlake.scratch import checkpoint

HIERARCHY_LEVELS = tuple(schemas.INVENTORY)

# Header lines and SID field width of the indented report.
REPORT_PREAMBLE = ["----", "all:", "\tchildren:"]
SID_WIDTH = 30


def _fill_blank_levels(inventory: DataFrame) -> DataFrame:
    return nulls_to_blanks(inventory.select(*HIERARCHY_LEVELS))


def _add_sort_tiebreaker(inventory: DataFrame) -> DataFrame:
    """Add a unique ``copy`` id so that a sort can spread duplicate rows across partitions.

    Checkpointing keeps the ids stable if part of the sort is recomputed.
    """
    return checkpoint(
        _fill_blank_levels(inventory).withColumn("copy", monotonically_increasing_id())
    )


def sort_inventory(inventory: DataFrame) -> DataFrame:
    """Sort the inventory and add a 1-based ``position``."""
    sorted_df = (
        _add_sort_tiebreaker(inventory).orderBy(*HIERARCHY_LEVELS, "copy").drop("copy")
    )
    return add_row_numbers(sorted_df, "position").select("position", *HIERARCHY_LEVELS)


def build_report_lines(inventory: DataFrame) -> DataFrame:
    """Build the indented report as ordered (``lineno``, ``line``) rows.

    Heading rows have nulls at the lower levels, so a single sort places each before its children.
    """

    def indent_line(depth: int, *parts: Column | str) -> Column:
        return concat(lit("\t" * depth), *map(lit, parts))

    env, hostname, sid = map(col, HIERARCHY_LEVELS)
    host_heading = [
        indent_line(3, "hosts:"),
        indent_line(4, hostname, ":"),
        indent_line(5, "databases:"),
    ]
    lines = (
        when(env.isNull(), lit(REPORT_PREAMBLE))
        .when(hostname.isNull(), array(indent_line(2, env, ":")))
        .when(sid.isNull(), array(*host_heading))
        .otherwise(array(indent_line(6, "-sid:", left_pad(sid, SID_WIDTH))))
    )
    databases = _add_sort_tiebreaker(inventory)
    hosts = databases.select("env", "hostname").distinct()
    preamble = inventory.sparkSession.range(0, 1, numPartitions=1).toDF("copy")
    entries = union_all([databases, hosts, hosts.select("env").distinct(), preamble])
    sorted_lines = entries.orderBy(*HIERARCHY_LEVELS, "copy").select(
        explode(lines).alias("line")
    )
    return add_row_numbers(sorted_lines, "lineno").select("lineno", "line")


def nest_hosts(inventory: DataFrame) -> DataFrame:
    """Return one row per (env, hostname) with its rank at both levels and its sorted ``sids``."""
    hosts = (
        _fill_blank_levels(inventory)
        .groupBy("env", "hostname", "sid")
        .agg(count("*").cast("int").alias("copies"))
        .groupBy("env", "hostname")
        .agg(sort_array(collect_list(struct("sid", "copies"))).alias("counted"))
    )
    hosts = add_row_numbers(hosts.orderBy("env", "hostname"), "number")
    envs = hosts.groupBy("env").agg(F.min("number").alias("first_number"))
    envs = add_row_numbers(envs.orderBy("env"), "env_position")
    sids = transform(
        "counted", lambda entry: array_repeat(entry["sid"], entry["copies"])
    )
    return hosts.join(envs, "env").select(
        "env",
        "hostname",
        "env_position",
        (col("number") - col("first_number") + 1).alias("host_position"),
        flatten(sids).alias("sids"),
    )


def nest_environments(hosts: DataFrame, hosts_per_page: int = 1_000) -> DataFrame:
    """Group the output of :func:`nest_hosts` into ordered (env, page, hosts) documents.

    Environments are paginated so that no document is too large for a single task.
    """
    page = compute_chunk_position(col("host_position") - 1, hosts_per_page)["piece"]
    return (
        hosts.groupBy("env", page.alias("page"))
        .agg(sort_array(collect_list(struct("hostname", "sids"))).alias("hosts"))
        .orderBy("env", "page")
    )


def find_conflicts(inventory: DataFrame) -> DataFrame:
    """Hosts that are filed under several environments or list a database more than once."""
    named_hosts = _fill_blank_levels(inventory).filter(is_non_empty("hostname"))
    unpivoted_df = unpivot_columns(
        named_hosts, ["hostname"], "level", "value", env="env", sid="sid"
    )
    is_env = col("level") == "env"
    value = col("value")
    is_duplicate_sid = ~is_env & is_non_empty(value) & (col("count") > 1)
    return (
        unpivoted_df.groupBy("hostname", "level", "value")
        .count()
        .groupBy("hostname")
        .agg(
            sort_array(collect_list(when(is_env, value))).alias("envs"),
            sort_array(collect_list(when(is_duplicate_sid, value))).alias(
                "repeated_sids"
            ),
            F.sum(when(is_env, col("count"))).alias("row_count"),
        )
        .filter((size("envs") > 1) | (size("repeated_sids") > 0))
    )
