"""Streaming jobs over loaded QID findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from scanlake.functions.text import is_non_empty
from scanlake.layouts import QID, TIMESTAMP
from scanlake.operators.findings import FINDING_KEY
from scanlake.sources.keyed_tables import KeyedTable
from scanlake.streaming.runner import StreamRunConfig, deduplicate_stream


def finding_state_table(spark: SparkSession, path: str) -> KeyedTable:
    columns = {
        **{name: QID.columns[name] for name in FINDING_KEY},
        "first_detected": TIMESTAMP,
        "last_detected": TIMESTAMP,
        "last_fixed": TIMESTAMP,
        "state": "string",
    }
    return KeyedTable(spark, path, columns, FINDING_KEY)


def track_finding_state(
    findings_df: DataFrame, table: KeyedTable, run_config: StreamRunConfig
) -> StreamingQuery:
    """Upsert each finding's state (OPEN, FIXED or REOPENED) into a :func:`finding_state_table`.

    The state is derived from min/max dates, so out-of-order and duplicate rows do not affect it.
    """
    state = (
        when(isnull("last_fixed"), "OPEN")
        .when(col("last_detected") > col("last_fixed"), "REOPENED")
        .otherwise("FIXED")
    )
    dates_df = (
        findings_df.filter(is_non_empty("ip") & isnotnull("qid"))
        .groupBy(*FINDING_KEY)
        .agg(
            F.min("firstdetected").alias("first_detected"),
            F.max("lastdetected").alias("last_detected"),
            F.max("datelastfixed").alias("last_fixed"),
        )
    )
    return run_config.upsert(dates_df.withColumn("state", state), table)


def daily_detections_table(spark: SparkSession, path: str) -> KeyedTable:
    columns = {"day": "date", "severity": "int", "detections": "bigint"}
    return KeyedTable(spark, path, columns, ["day", "severity"])


def count_daily_detections(
    findings_df: DataFrame, table: KeyedTable, run_config: StreamRunConfig
) -> StreamingQuery:
    """Upsert distinct detection counts per day and severity into a :func:`daily_detections_table`."""
    detections_df = findings_df.select(*FINDING_KEY, "severity", "lastdetected")
    counts_df = (
        deduplicate_stream(detections_df.dropna(subset=["qid", "lastdetected"]))
        .groupBy(col("lastdetected").cast("date").alias("day"), "severity")
        .agg(count("*").alias("detections"))
    )
    return run_config.upsert(counts_df, table)
