"""Tests for warehouse SQL queries and the output of the maintenance, lookup and export jobs."""

import pytest
from pyspark.sql.functions import col

from scanlake import QID, Warehouse, schemas
from scanlake.operators import lookups
from scanlake.operators.lookups import HOST_LOOKUP, TITLE_LOOKUP
from scanlake.plans import maintenance, publishing
from scanlake.session import clone_session
from scanlake.sources.dataset import Dataset
from scanlake.sources.tables import FolderTable
from tests.reports import SCAN_A, SCAN_B, report_to_csv, manifest, create_report_df
from tests.support import at, create_df, collect_sorted_rows, write_text_files


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_deduplicate_archive_removes_duplicate_rows(data):
    warehouse = data.warehouse()
    maintenance.deduplicate_archive(warehouse)
    assert collect_sorted_rows(warehouse.archive(QID).read()) == collect_sorted_rows(
        data["qid_archive"].distinct()
    )


def test_expire_loads_removes_rows_from_data_files_and_is_idempotent(data):
    warehouse = data.warehouse()
    maintenance.expire_loads(warehouse, retention_days=30)
    remaining_count = warehouse.archive(QID).read().count()
    assert 0 < remaining_count < data["qid_archive"].count()
    files = sorted(warehouse.archive(QID).read().inputFiles())
    assert data.spark.read.parquet(*files).count() == remaining_count

    maintenance.expire_loads(warehouse, retention_days=30)
    assert sorted(warehouse.archive(QID).read().inputFiles()) == files
    assert warehouse.archive(QID).read().count() == remaining_count
    assert collect_sorted_rows(warehouse.ledger.read()) == collect_sorted_rows(
        data["load_ledger"]
    )


def test_purge_loads_keeps_rows_with_null_loadid(data):
    warehouse = data.warehouse()
    maintenance.purge_loads(warehouse, [77])
    expected_df = data["qid_archive"].filter(~col("loadid").eqNullSafe(77))
    assert collect_sorted_rows(
        warehouse.archive(QID).read(), "loadid"
    ) == collect_sorted_rows(expected_df, "loadid")


def test_purge_snapshots_removes_rows_from_history_files_only(data):
    store = data.snapshot_store()
    purged_ts = at("2024-06-17 02:00")
    for _ in range(2):
        maintenance.purge_snapshots(store, purged_ts)
    original_df = data["snapshot_previous"]
    stored_df = data.spark.read.parquet(store.previous_snapshots(QID).path)
    expected = [row for row in collect_sorted_rows(original_df) if row[-1] != purged_ts]
    assert collect_sorted_rows(stored_df, *original_df.columns) == expected
    assert stored_df.count() < original_df.count()
    assert (
        store.current_snapshot(QID).read().count() == data["snapshot_current"].count()
    )


def test_repair_stuck_assets_leaves_other_rows_unchanged(data):
    warehouse = data.warehouse()
    repaired_df = maintenance.repair_stuck_assets(warehouse)
    unaffected_df = data["asset_master"].filter(
        "status IS DISTINCT FROM 'New' OR loadid IS NOT NULL"
    )
    assert collect_sorted_rows(warehouse.assets(QID).read()) == collect_sorted_rows(
        unaffected_df.union(repaired_df)
    )


def test_apply_ledger_updates_returns_unmatched_updates(spark, warehouse):
    warehouse.ledger.replace(create_df(spark, schemas.LEDGER, [(1, "a.csv")]))
    updates_df = create_df(
        spark, schemas.LEDGER_UPDATES, [(1, 1, "C"), (2, 5, "C"), (2, 5, "C")]
    )
    assert collect_sorted_rows(
        maintenance.apply_ledger_updates(warehouse, updates_df), "loadid"
    ) == [(5,)]
    assert collect_sorted_rows(warehouse.ledger.read(), "loadid", "status") == [
        (1, "C")
    ]


def test_sql_parameters_prevent_injection(spark, warehouse):
    injection_payload = "x' OR '1'='1"
    warehouse.ledger.replace(
        create_df(spark, schemas.LEDGER, [(1, injection_payload), (2, "b.csv")])
    )
    result_df = warehouse.sql(
        "SELECT loadid FROM ledger WHERE filename = :name", {"name": injection_payload}
    )
    assert collect_sorted_rows(result_df) == [(1,)]
    assert warehouse.sql("SELECT rapidid FROM r7_vulns").isEmpty()


@pytest.mark.parametrize(
    "statement, tables",
    [
        ("SELECT 'ledger' AS qid_archive -- FROM quarantine", set()),
        ("WITH l AS (FROM `Ledger`) SELECT count(*) FROM l", {"ledger"}),
        (
            "SELECT (SELECT max(ip) FROM qid_assets), EXISTS (FROM r7_raw)",
            {"assets", "raw"},
        ),
        ("SELECT count(*) FROM qid_previous", {"previous", "current"}),
        ("DESCRIBE host_names ip_addr", {"host_names"}),
    ],
)
def test_sql_opens_only_referenced_tables(warehouse, monkeypatch, statement, tables):
    opened_paths = set()
    original_version = FolderTable.version
    monkeypatch.setattr(
        FolderTable,
        "version",
        lambda self: opened_paths.add(self.path) or original_version(self),
    )
    assert warehouse.sql(statement).collect()
    assert {path.rpartition("/")[2] for path in opened_paths} == tables


def test_sql_reads_caller_temp_views_without_modifying_them(spark, tmp_path):
    caller_session = clone_session(spark)
    warehouse = Warehouse(caller_session, str(tmp_path))
    warehouse.ledger.replace(
        create_df(caller_session, schemas.LEDGER, [(1, "a.csv"), (7, "b.csv")])
    )
    for name in ("ledger", "wanted"):
        caller_session.range(3).createTempView(name)
    query = "SELECT filename FROM IDENTIFIER(:table) JOIN wanted ON loadid = id"
    result_df = warehouse.sql(query, {"table": "ledger"})
    assert (
        collect_sorted_rows(result_df) == [("a.csv",)]
        and result_df.sparkSession is caller_session
    )
    assert caller_session.table("ledger").count() == 3
    assert {view.name for view in caller_session.catalog.listTables()} == {
        "ledger",
        "wanted",
    }


def test_publish_lookups_keeps_first_row_per_key_from_latest_report(
    spark, warehouse, tmp_path
):
    landing_dir = write_text_files(tmp_path, {"a.csv": report_to_csv(SCAN_A)})
    publishing.publish_lookups(
        warehouse, manifest(spark, "a.csv", directory=landing_dir)
    )
    second_batch = manifest(spark, "b.csv"), create_report_df(spark, b=SCAN_B)
    for _ in range(2):
        publishing.publish_lookups(warehouse, *second_batch)

    hosts_df = warehouse.lookup(HOST_LOOKUP).read()
    assert collect_sorted_rows(hosts_df) == [
        ("192.0.2.1", "renamed.example.test", "b.csv"),
        ("192.0.2.2", "nan", "a.csv"),
        ("192.0.2.3", "c.example.test", "b.csv"),
    ]
    assert collect_sorted_rows(warehouse.lookup(TITLE_LOOKUP).read(), "qid") == [
        ("100",),
        ("200",),
        ("300",),
    ]
    assert collect_sorted_rows(lookups.look_up_hosts(hosts_df, "192.0.2.2")) == [
        ("192.0.2.2", True, None)
    ]
    assert collect_sorted_rows(lookups.look_up_hosts(hosts_df, "192.0.2.8")) == [
        ("192.0.2.8", False, None)
    ]


def test_filter_findings_accepts_scalar_keys(spark):
    findings_df = create_report_df(spark, a=SCAN_A).select("ip", "qid")
    assert collect_sorted_rows(
        lookups.filter_findings(findings_df, hosts="192.0.2.2", vulns=100)
    ) == [
        ("192.0.2.1", 100, False, True),
        ("192.0.2.2", None, True, False),
        ("192.0.2.2", 100, True, True),
    ]
    assert lookups.filter_findings(findings_df, vulns=200).count() == 1
