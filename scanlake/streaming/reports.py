"""Streaming jobs over incoming QID report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from scanlake.functions.text import is_non_empty
from scanlake.layouts import QID, TIMESTAMP, Layout, to_ddl
from scanlake.operators.frames import unpivot_columns
from scanlake.operators.lookups import HOST_LOOKUP, build_lookup_items
from scanlake.operators.reports import ROW_ID_COLUMNS, cast_to_layout
from scanlake.sources.warehouse import Warehouse
from scanlake.streaming.runner import StreamRunConfig, deduplicate_stream

RAW, QUARANTINE = "raw", "quarantine"


def ingest_reports(
    reports_df: DataFrame,
    manifest_df: DataFrame,
    folder: str,
    run_config: StreamRunConfig,
    layout: Layout = QID,
) -> StreamingQuery:
    """Cast and append rows from files in the manifest to a raw table; quarantine the rest unchanged.

    The two tables are partitions of one sink, so the input is read once and each micro-batch is
    committed to both atomically. Use :func:`read_ingested` to read them.
    """
    layout_manifest_df = manifest_df.filter(col("layout") == layout.name).select(
        "filename", "rundate"
    )
    is_unmatched = isnull("rundate")
    routed_df = reports_df.join(layout_manifest_df, "filename", "left").withColumns(
        {
            "target": when(is_unmatched, QUARANTINE).otherwise(RAW),
            "as_delivered": when(is_unmatched, struct(*layout.columns)),
        }
    )
    return run_config.append(cast_to_layout(routed_df, layout), folder, "target")


def read_ingested(
    spark: SparkSession, folder: str, layout: Layout = QID
) -> dict[str, DataFrame]:
    """Read the 'raw' and 'quarantine' tables that :func:`ingest_reports` has committed so far."""
    source_schema = {name: layout.delivered_columns[name] for name in layout.columns}
    sink_schema = {
        **layout.delivered_columns,
        **layout.columns,
        "rundate": TIMESTAMP,
        "as_delivered": f"struct<{to_ddl(source_schema)}>",
        "target": "string",
    }
    df = spark.read.schema(to_ddl(sink_schema)).parquet(folder)
    return {
        RAW: df.filter(col("target") == RAW).select(
            *ROW_ID_COLUMNS, *layout.columns, "rundate"
        ),
        QUARANTINE: df.filter(col("target") == QUARANTINE).select(
            *ROW_ID_COLUMNS, "as_delivered.*"
        ),
    }


def alert_on_new_keys(
    reports_df: DataFrame,
    assets_df: DataFrame,
    vulns_df: DataFrame,
    folder: str,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Append one (``kind``, ``itemkey``) alert per host or vulnerability not in the master tables."""
    master_keys_df = unpivot_columns(assets_df, [], "kind", "itemkey", host="ip").union(
        unpivot_columns(vulns_df, [], "kind", "itemkey", vuln="qid")
    )
    report_keys_df = unpivot_columns(
        reports_df, [], "kind", "itemkey", host="ip", vuln="qid"
    )
    distinct_keys_df = deduplicate_stream(
        report_keys_df.filter(is_non_empty("itemkey"))
    )
    return run_config.append(
        distinct_keys_df.join(
            master_keys_df.distinct(), ["kind", "itemkey"], "left_anti"
        ),
        folder,
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("kind string, itemkey string").parquet(folder)


def track_host_names(
    reports_df: DataFrame,
    manifest_df: DataFrame,
    warehouse: Warehouse,
    run_config: StreamRunConfig,
) -> StreamingQuery:
    """Upsert the warehouse's hostname lookup so that it matches a batch publish of all rows so far."""
    qid_manifest_df = manifest_df.filter(col("layout") == QID.name)
    return run_config.upsert(
        build_lookup_items(reports_df, qid_manifest_df, HOST_LOOKUP),
        warehouse.lookup(HOST_LOOKUP),
    )
