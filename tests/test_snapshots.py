import pytest

from scanlake import QID, Warehouse
from scanlake.operators.ledger import LoadStage
from scanlake.plans import csv_loading, loading, maintenance, migration, snapshots
from scanlake.plans.load_run import LoadRun
from scanlake.sources.load_tables import LoadTable
from tests.reports import (
    FEBRUARY,
    JANUARY,
    MARCH,
    RUN,
    SCAN_A,
    SCAN_B,
    report_to_csv,
    manifest,
    create_report_df,
    stopping_at,
)
from tests.support import create_df, collect_sorted_rows, write_text_files


@pytest.fixture
def reports(spark):
    return create_report_df(spark, a=SCAN_A, b=SCAN_B, c=SCAN_B[:1])


def count_snapshot_rows(warehouse):
    return collect_sorted_rows(
        snapshots.read_snapshot_rows(warehouse).groupBy("tablename", "rundate").count()
    )


def test_reloaded_snapshot_is_not_duplicated_in_history(spark, warehouse, reports):
    snapshots.load_snapshots(warehouse, manifest(spark, "a.csv", "b.csv"), reports)
    snapshots.load_snapshots(warehouse, manifest(spark, "b.csv", reload=True), reports)

    assert count_snapshot_rows(warehouse) == [
        ("current", FEBRUARY, 2),
        ("previous", JANUARY, 4),
    ]
    assert collect_sorted_rows(
        warehouse.ledger.read(), "loadid", "status", "prevrundate"
    ) == [
        (1, "C", None),
        (2, "C", RUN),
    ]
    assert collect_sorted_rows(
        warehouse.assets(QID).read().select("ip", "status", "scandate").distinct()
    ) == [
        ("192.0.2.1", "New", JANUARY),
        ("192.0.2.2", "New", JANUARY),
        ("192.0.2.3", "New", FEBRUARY),
    ]

    maintenance.purge_snapshots(warehouse, JANUARY)
    assert count_snapshot_rows(warehouse) == [("current", FEBRUARY, 2)]


@pytest.mark.parametrize("owner, method", [(LoadTable, "replace"), (LoadRun, "record")])
def test_interrupted_rotation_causes_no_data_loss_or_duplicates(
    spark, warehouse, reports, owner, method
):
    snapshots.load_snapshots(warehouse, manifest(spark, "a.csv"), reports)
    next_manifest_df = manifest(spark, "b.csv", "c.csv")
    with stopping_at(owner, method, 1):
        snapshots.load_snapshots(warehouse, next_manifest_df, reports)
    assert [
        count
        for _, rundate, count in count_snapshot_rows(warehouse)
        if rundate == JANUARY
    ] == [4]

    snapshots.load_snapshots(warehouse, next_manifest_df, reports, resume=True)
    assert count_snapshot_rows(warehouse) == [
        ("current", MARCH, 1),
        ("previous", JANUARY, 4),
        ("previous", FEBRUARY, 2),
    ]


def test_interrupted_load_resumes_only_in_original_mode(spark, warehouse, reports):
    with stopping_at(LoadRun, "quarantine", 1):
        snapshots.load_snapshots(warehouse, manifest(spark, "a.csv"), reports)
    resumed = loading.resume_loads(warehouse, {QID: reports})
    assert collect_sorted_rows(resumed.files, "action", "status") == [("BLOCKED", "I")]
    manifest_df = manifest(spark, "a.csv", "b.csv")
    loading.backfill(
        warehouse, manifest_df, {QID: reports}, stop_after=LoadStage.ARCHIVED
    )

    snapshots.load_snapshots(warehouse, manifest_df, reports, resume=True)
    assert collect_sorted_rows(warehouse.ledger.read(), "loadid", "status") == [
        (1, "C"),
        (2, "L"),
    ]
    assert count_snapshot_rows(warehouse) == [("current", JANUARY, 4)]
    assert warehouse.archive(QID).loadids() == {2}


@pytest.mark.parametrize("loadid", [None, 1])
def test_preserves_snapshot_history_missing_from_ledger(
    spark, warehouse, reports, loadid
):
    tables = {
        FEBRUARY: warehouse.previous_snapshots(QID),
        MARCH: warehouse.current_snapshot(QID),
    }
    for rundate, table in tables.items():
        table.replace(
            create_df(
                spark, QID.finding_columns, [{"rundate": rundate, "loadid": loadid}]
            )
        )
    snapshots.load_snapshots(warehouse, manifest(spark, "a.csv"), reports)
    assert count_snapshot_rows(warehouse) == [
        ("current", JANUARY, 4),
        ("previous", FEBRUARY, 1),
        ("previous", MARCH, 1),
    ]


def test_snapshot_folder_load_is_idempotent(warehouse, tmp_path):
    extra_field_record = "," * 8
    text = "Results\n" + report_to_csv(SCAN_A) + extra_field_record
    landing_dir = write_text_files(tmp_path, {"snapshot/20210101.csv": text})
    csv_loading.load_snapshot_folder(warehouse, landing_dir, RUN)
    decisions_df = csv_loading.load_snapshot_folder(warehouse, landing_dir, RUN)
    assert collect_sorted_rows(decisions_df, "decision") == [("ALREADY LOADED",)]
    assert count_snapshot_rows(warehouse) == [("current", JANUARY, 4)]
    assert collect_sorted_rows(warehouse.quarantine.read(), "lineno", "record") == [
        (7, extra_field_record)
    ]


def create_findings_df(spark, *rows):
    columns = ("rundate", "loadid", "ip")
    return create_df(
        spark, QID.finding_columns, [dict(zip(columns, row)) for row in rows]
    )


def test_existing_snapshots_keep_their_load_ids(spark, warehouse, reports):
    previous = warehouse.previous_snapshots(QID)
    current = warehouse.current_snapshot(QID)
    previous.replace(
        create_findings_df(spark, *((FEBRUARY, loadid) for loadid in (1, 7, 8, 9)))
    )
    current.replace(create_findings_df(spark, (MARCH, 1)))
    snapshots.load_snapshots(warehouse, manifest(spark), reports)
    assert previous.version().number == current.version().number == 1

    with stopping_at(LoadTable, "replace", 1):
        snapshots.load_snapshots(warehouse, manifest(spark, "a.csv"), reports)
    assert count_snapshot_rows(warehouse) == [
        ("current", MARCH, 1),
        ("previous", FEBRUARY, 4),
    ]
    snapshots.load_snapshots(warehouse, manifest(spark, "a.csv"), reports, resume=True)
    snapshots.load_snapshots(warehouse, manifest(spark, "a.csv", reload=True), reports)
    assert collect_sorted_rows(warehouse.read_previous(QID), "rundate", "loadid") == [
        *((FEBRUARY, loadid) for loadid in (1, 7, 8, 9)),
        (MARCH, 1),
    ]
    assert (
        collect_sorted_rows(current.read(), "rundate", "loadid") == [(JANUARY, 1)] * 4
    )


def test_migration_is_resumable_and_idempotent(spark, warehouse, reports, tmp_path):
    loading.load_reports(warehouse, manifest(spark, "a.csv"), {QID: reports})
    source = Warehouse(spark, str(tmp_path / "store"))
    history = [(JANUARY, 1, "j"), *[(FEBRUARY, 2, "f")] * 2, (MARCH, 3, "old"), (None,)]
    source.previous_snapshots(QID).replace(create_findings_df(spark, *history))
    source.current_snapshot(QID).replace(
        create_findings_df(spark, (MARCH, 4, "f"), (MARCH, 4, "m"))
    )
    source_files = set((tmp_path / "store").rglob("*"))

    with stopping_at(LoadRun, "record", 2):
        migration.migrate_snapshots(source, warehouse, RUN)
    result_df = migration.migrate_snapshots(source, warehouse, RUN).files
    assert collect_sorted_rows(
        result_df, "scandate", "decision", "loadid", "superseded", "new_hosts"
    ) == [
        (None, "UNDATED", None, 0, 0),
        (JANUARY, "ALREADY LOADED", None, 0, 0),
        (FEBRUARY, "INSERTED", 2, 0, 1),
        (MARCH, "INSERTED", 3, 1, 1),
    ]
    rerun_df = migration.migrate_snapshots(source, warehouse, RUN).files
    assert collect_sorted_rows(rerun_df, "decision") == [("ALREADY LOADED",)] * 3 + [
        ("UNDATED",)
    ]
    migrated_rows = collect_sorted_rows(
        warehouse.archive(QID).read([2, 3]), "loadid", "ip", "rundate"
    )
    assert migrated_rows == [(2, "f", RUN), (2, "f", RUN), (3, "f", RUN), (3, "m", RUN)]
    assert collect_sorted_rows(warehouse.ledger.read(), "scandate", "status") == [
        (scandate, "C") for scandate in (JANUARY, FEBRUARY, MARCH)
    ]
    assert set((tmp_path / "store").rglob("*")) == source_files
