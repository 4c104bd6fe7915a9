"""Data repair and id generation for the QID asset master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    isnull,
    lead,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from scanlake.functions.text import is_non_empty
from scanlake.operators.ledger import COMPLETED
from scanlake.operators.masters import STATUS_NEW, STATUS_REPORTED
from scanlake.operators.ordering import add_row_numbers


def generate_asset_ids(assets: DataFrame) -> DataFrame:
    """Assign one id per IP in order of first registration, so ids are stable as hosts are added."""
    hosts = (
        assets.filter(is_non_empty("ip"))
        .groupBy("ip")
        .agg(F.min("rundate").alias("first_rundate"), count("*").alias("master_rows"))
    )
    numbered_hosts = add_row_numbers(
        hosts.orderBy(asc_nulls_last("first_rundate"), "ip"), "assetid"
    )
    return numbered_hosts.select("ip", "assetid", "first_rundate", "master_rows")


def is_stuck() -> Column:
    """Return whether a master row has status New but no load id, so no load can promote it."""
    return col("status").eqNullSafe(STATUS_NEW) & isnull("loadid")


def link_to_loads(stuck_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Match each stuck row to the latest load that started at most an hour before it was stored.

    The row is promoted to Reported if a later load has completed. Each load covers the interval
    from its start to the next load's start, capped at one hour. The intervals do not overlap, so
    the as-of join can run as an equi-join on calendar day and matches at most one load per row.
    """
    load_starts = ledger.groupBy(col("rundate").alias("began")).agg(
        F.max(struct("loadid", "scandate")).alias("load")
    )
    max_interval_end = col("began") + make_dt_interval(hours=lit(1))
    interval_days = sequence(col("began").cast("date"), max_interval_end.cast("date"))
    load_intervals = load_starts.withColumn("day", explode(interval_days)).withColumn(
        "next_began", lead("began").over(Window.partitionBy("day").orderBy("began"))
    )
    stored_at = col("rundate")
    join_condition = (
        (stored_at.cast("date") == col("day"))
        & stored_at.between(col("began"), max_interval_end)
        & (isnull("next_began") | (stored_at < col("next_began")))
    )
    last_completed_id = (
        ledger.filter(col("status") == COMPLETED).agg(F.max("loadid")).scalar()
    )
    should_promote = col("load.loadid") < last_completed_id
    repaired_cols = {
        "loadid": col("load.loadid"),
        "status": when(should_promote, STATUS_REPORTED).otherwise(col("status")),
        "scandate": when(should_promote, col("load.scandate")).otherwise(
            col("scandate")
        ),
    }
    return (
        stuck_df.join(load_intervals, join_condition, "left")
        .withColumns(repaired_cols)
        .select(*stuck_df.columns)
    )
