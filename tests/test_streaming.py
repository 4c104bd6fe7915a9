"""Test that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from scanlake import QID
from scanlake.operators.lookups import HOST_LOOKUP
from scanlake.operators.reports import cast_to_layout
from scanlake.queries import streams
from scanlake.session import TUNING_CONF, clone_session
from scanlake.sources.dataset import TABLES, Dataset
from scanlake.sources.parquet_stream import read_stream
from scanlake.streaming import findings, reports, scanners
from scanlake.streaming.runner import StreamRunConfig
from tests.event_log import moved_rows
from tests.support import assert_matches_sql, at, create_df, collect_sorted_rows


class StreamFeeder:
    """Feeds tables to a streaming job in randomly ordered batches, restarting it for each batch."""

    def __init__(self, data: Dataset, folder: Path):
        self.data, self.folder = data, folder
        self.run = StreamRunConfig(str(folder / "progress"))
        self.output = str(folder / "output")
        self.tables = {}

    def stream(self, name):
        table = pq.read_table(self.data.path(name))
        self.tables[name] = table.take(Random(3).sample(range(len(table)), len(table)))
        input_dir = self.folder / name
        input_dir.mkdir()
        return read_stream(
            self.data.spark, str(input_dir), TABLES[name], files_per_batch=1
        )

    def deliver(self, start_query):
        for batch_index in range(2):
            for name, table in self.tables.items():
                pq.write_table(
                    table[batch_index::2], self.folder / name / f"{batch_index}.parquet"
                )
            start_query().awaitTermination()
            if batch_index == 0:
                self.forget_last_commit()

    def forget_last_commit(self):
        """Clear the checkpoint's commit log to simulate a crash just after writing the output."""
        for commit_file in (self.folder / "progress" / "commits").iterdir():
            commit_file.unlink()


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamFeeder(Dataset(spark, awkward_dir), tmp_path)


def test_ingests_each_row_exactly_once(spark, feed):
    stream_df = feed.stream("qid_reports")
    manifest_df = feed.data["scan_manifest"]
    feed.deliver(
        lambda: reports.ingest_reports(stream_df, manifest_df, feed.output, feed.run)
    )

    ingested = reports.read_ingested(spark, feed.output)
    source_df = feed.data.reports(QID)
    qid_manifest_df = feed.data.manifest(QID).select("filename", "rundate")
    assert collect_sorted_rows(ingested["raw"]) == collect_sorted_rows(
        cast_to_layout(source_df.join(qid_manifest_df, "filename"), QID)
    )
    assert collect_sorted_rows(ingested["quarantine"]) == collect_sorted_rows(
        source_df.join(qid_manifest_df, "filename", "left_anti")
    )


def test_untuned_session_ingests_without_sort_or_shuffle(spark, awkward_dir, tmp_path):
    untuned_session = clone_session(spark)
    for key in TUNING_CONF:
        untuned_session.conf.unset(key)
    feed = StreamFeeder(Dataset(untuned_session, awkward_dir), tmp_path)
    stream_df = feed.stream("qid_reports")
    manifest_df = feed.data["scan_manifest"]
    with moved_rows(spark, tmp_path) as metrics:
        feed.deliver(
            lambda: reports.ingest_reports(
                stream_df, manifest_df, feed.output, feed.run
            )
        )

    ingested = reports.read_ingested(untuned_session, feed.output)
    source_df = feed.data.reports(QID)
    assert (metrics.sorts, metrics.shuffled, metrics.written) == (
        0,
        0,
        source_df.count(),
    )
    qid_manifest_df = feed.data.manifest(QID).select("filename", "rundate")
    assert collect_sorted_rows(ingested["raw"]) == collect_sorted_rows(
        cast_to_layout(source_df.join(qid_manifest_df, "filename"), QID)
    )
    assert collect_sorted_rows(ingested["quarantine"]) == collect_sorted_rows(
        source_df.join(qid_manifest_df, "filename", "left_anti")
    )
    assert all(untuned_session.conf.get(key, None) is None for key in TUNING_CONF)


def test_tuned_session_lists_ingestion_query_as_active(spark, feed):
    stream_df = feed.stream("qid_reports")
    manifest_df = feed.data["scan_manifest"]
    run_config = StreamRunConfig(feed.run.checkpoint, interval="1 hour")
    query = reports.ingest_reports(stream_df, manifest_df, feed.output, run_config)
    try:
        assert query.id in [active.id for active in spark.streams.active]
    finally:
        query.stop()


def test_alerts_are_deduplicated_by_key(spark, feed):
    stream_df = feed.stream("qid_reports")
    master_dfs = feed.data["asset_master"], feed.data["vuln_master"]
    feed.deliver(
        lambda: reports.alert_on_new_keys(stream_df, *master_dfs, feed.output, feed.run)
    )
    alerts_df = reports.read_alerts(spark, feed.output)
    assert_matches_sql(alerts_df, streams.ALERTS_SQL, feed.data.folder)


def test_host_names_do_not_depend_on_arrival_order(feed):
    stream_df = feed.stream("qid_reports")
    warehouse = feed.data.warehouse()
    manifest_df = feed.data["scan_manifest"]
    feed.deliver(
        lambda: reports.track_host_names(stream_df, manifest_df, warehouse, feed.run)
    )
    assert_matches_sql(
        warehouse.lookup(HOST_LOOKUP).read(), streams.HOST_NAMES_SQL, feed.data.folder
    )


def test_finding_state_survives_restart(spark, feed):
    stream_df = feed.stream("qid_archive")
    table = findings.finding_state_table(spark, feed.output)
    feed.deliver(lambda: findings.track_finding_state(stream_df, table, feed.run))
    assert_matches_sql(table.read(), streams.FINDING_STATE_SQL, feed.data.folder)


def test_duplicate_detections_are_counted_once(spark, feed):
    stream_df = feed.stream("qid_archive")
    table = findings.daily_detections_table(spark, feed.output)
    feed.deliver(lambda: findings.count_daily_detections(stream_df, table, feed.run))
    assert_matches_sql(table.read(), streams.DAILY_DETECTIONS_SQL, feed.data.folder)


def test_matches_host_scans_across_micro_batches(spark, feed):
    stream_dfs = feed.stream("qid_reports"), feed.stream("r7_reports")
    feed.deliver(lambda: scanners.match_host_scans(*stream_dfs, feed.output, feed.run))
    matches_df = scanners.read_matches(spark, feed.output)
    assert_matches_sql(matches_df, streams.SCANNER_MATCHES_SQL, feed.data.folder)


def test_timestamps_are_parsed_after_deduplication_and_counted_once_across_formats(
    spark, tmp_path
):
    # Synthetic data: the same timestamp in two formats, plus missing and unparseable values.
    timestamps = [
        "2024-03-10 02:30:00",
        "3/10/2024 2:30",
        "2024-02-30 00:00:00",
        "soon",
        "",
        None,
    ]
    rows = [(ip, timestamp) for ip in ("a", "", None) for timestamp in timestamps] * 2

    def create_stream(table, *columns):
        df = create_df(spark, TABLES[table], [dict(zip(columns, row)) for row in rows])
        df.write.parquet(str(tmp_path / table))
        return read_stream(spark, str(tmp_path / table), TABLES[table])

    qid_df = create_stream("qid_reports", "ip", "lastdetected")
    r7_df = create_stream("r7_reports", "assetipaddress", "vulnerabilitytestdate")
    output_path = str(tmp_path / "output")
    run_config = StreamRunConfig(str(tmp_path / "progress"))
    query = scanners.match_host_scans(qid_df, r7_df, output_path, run_config)
    query.awaitTermination()
    assert collect_sorted_rows(scanners.read_matches(spark, output_path)) == [
        ("a", at(timestamps[0]), at(timestamps[0]), 0)
    ]
    plan = query._jsq.explainInternal(False)
    pre_dedup_subplans = re.findall("MapInArrow.*?FileScan", plan, re.DOTALL)
    assert "RLIKE" in plan and [
        "RLIKE" in subplan for subplan in pre_dedup_subplans
    ] == [False, False]
