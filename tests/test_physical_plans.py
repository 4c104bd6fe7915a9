"""Tests for the physical plan properties that determine how the reports scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from scanlake import QID, scratch
from scanlake.analytics import similarity
from scanlake.operators.frames import skew_safe_join
from scanlake.operators.lookups import filter_findings
from scanlake.queries import findings, inventory, lookups, masters, relations, warehouse
from scanlake.session import defaults
from scanlake.sources.csv_reports import read_report_folder
from scanlake.sources.dataset import Dataset
from tests.reports import SCAN_A, report_to_csv
from tests.support import get_data_dir, write_text_files

REPORTS = [
    findings.scan_delta,
    findings.finding_episodes,
    findings.time_to_fix,
    findings.backlog_trend,
    findings.unusual_host_scans,
    findings.open_finding_ages,
    findings.top_hosts_per_team,
    findings.cve_exposure,
    findings.subnet_rollup,
    inventory.database_exposure,
    lookups.distinct_keys,
    lookups.unresolved_hosts,
    lookups.findings_for_keys,
    masters.new_assets,
    masters.new_asset_report,
    masters.master_integrity,
    masters.asset_drift,
    masters.stale_assets,
    relations.scanner_agreement,
    relations.similar_hosts,
    warehouse.reconcile_warehouse,
    warehouse.reload_preview,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_prune_columns_and_avoid_broadcasts_and_udfs(
    spark, plan_of, report, monkeypatch
):
    # Disable checkpoints and staging tables so one plan covers the full lineage from the scans.
    monkeypatch.setattr(scratch, "save", lambda df, *_: df)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(report(spark, get_data_dir("sf0.001")))
    assert not re.search("Broadcast|Cartesian|NestedLoop|BatchEval|Arrow|Pandas", plan)
    assert "ReadSchema" in plan and not re.search("ReadSchema.*(results|threat)", plan)


def test_minhash_similarity_avoids_broadcasts_and_udfs(spark, plan_of, monkeypatch):
    monkeypatch.setattr(scratch, "save", lambda df, *_: df)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    qid_sets_df = spark.range(5).selectExpr(
        "id AS ip", "id > 0 AS seeking", "sequence(id, 20) AS qids"
    )
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(similarity._find_peers_by_minhash(qid_sets_df))
    assert not re.search("Broadcast|Cartesian|NestedLoop|BatchEval|Arrow|Pandas", plan)


def test_top_hosts_limit_is_applied_before_shuffle(spark, plan_of):
    assert "10, Partial" in plan_of(
        findings.top_hosts_per_team(spark, get_data_dir("sf0.001"))
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_skew_safe_join_splits_hot_key_when_joining_own_aggregate(
    spark, broadcast_limit
):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    no_skew_handling_config = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with defaults(spark, no_skew_handling_config):
        counts_df = scratch.materialize(skewed_df.groupBy("key").count(), "counts")
        joined_df = skew_safe_join(skewed_df, counts_df, ["key"], ["id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 40_000


def test_single_key_filter_is_pushed_down_to_scan(spark, plan_of):
    archive_df = Dataset(spark, get_data_dir("sf0.001"))["qid_archive"]
    assert re.search(
        r"PushedFilters.*ip,192\.0\.2\.1",
        plan_of(filter_findings(archive_df, "192.0.2.1")),
    )


def test_csv_records_are_split_once_without_shuffle(spark, plan_of, tmp_path):
    files = read_report_folder(
        spark, write_text_files(tmp_path, {"a.csv": report_to_csv(SCAN_A)}), QID
    )
    plan = plan_of(files.cells(QID))
    assert not re.search(r"\bExchange", plan)
    # If the split were inlined into transform(), it would be evaluated once per column.
    assert "transform(indexes" in plan
    assert not re.search(r"transform\(indexes.*regexp_extract_all", plan)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert scratch.get_checkpoint_dir(spark).removeprefix(
        "file:"
    ) in scratch.scratch_path(spark, "x")
