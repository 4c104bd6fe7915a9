"""Stream-stream join of the QID and R7 scanner reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull
from pyspark.sql.streaming import StreamingQuery

from scanlake.functions.text import is_non_empty
from scanlake.functions.times import SECONDS_PER_DAY, parse_timestamp, seconds_between
from scanlake.streaming.runner import StreamRunConfig, deduplicate_stream


def match_host_scans(
    qid_reports_df: DataFrame,
    r7_reports_df: DataFrame,
    folder: str,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Append each pair of QID and R7 scan times for the same host that are at most a day apart.

    The join key is IP address and calendar day, with each R7 scan exploded to its own and both
    adjacent days. This limits skew: a key has at most one row per second over a few days, however
    often the host is scanned.
    """
    r7_day = col("r7_time").cast("date")
    qid_scans_df = _get_distinct_host_scans(
        qid_reports_df, "ip", "lastdetected", "qid_time"
    ).withColumn("day", col("qid_time").cast("date"))
    r7_scans_df = _get_distinct_host_scans(
        r7_reports_df, "assetipaddress", "vulnerabilitytestdate", "r7_time"
    ).withColumn("day", explode(array(r7_day - 1, r7_day, r7_day + 1)))
    gap_seconds = seconds_between("qid_time", "r7_time")
    matches_df = qid_scans_df.join(r7_scans_df, ["ip", "day"]).filter(
        F.abs(gap_seconds) <= SECONDS_PER_DAY
    )
    return run_config.append(
        matches_df.select(
            "ip", "qid_time", "r7_time", gap_seconds.alias("gap_seconds")
        ),
        folder,
    )


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    schema = (
        "ip string, qid_time timestamp_ntz, r7_time timestamp_ntz, gap_seconds bigint"
    )
    return spark.read.schema(schema).parquet(folder)


def _get_distinct_host_scans(
    reports_df: DataFrame, ip_col: str, raw_time_col: str, time_col: str
) -> DataFrame:
    """Return distinct (IP, scan time) rows, deduplicating before parsing as a host's findings share a time."""
    scans_df = reports_df.select(
        col(ip_col).alias("ip"), col(raw_time_col).alias(time_col)
    )
    distinct_scans_df = deduplicate_stream(
        scans_df.filter(is_non_empty("ip")), **{time_col: parse_timestamp(time_col)}
    )
    return distinct_scans_df.filter(isnotnull(time_col))
