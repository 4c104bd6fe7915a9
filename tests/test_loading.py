import pytest
from pyspark.sql.functions import lit

from scanlake import QID, R7, Warehouse, schemas
from scanlake.operators import masters
from scanlake.operators.ledger import LoadStage
from scanlake.plans import csv_loading, loading
from scanlake.plans.load_run import LoadRun
from tests.reports import (
    FEBRUARY,
    JANUARY,
    LATER_RUN,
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

ASSETS_AFTER_A_AND_B = [
    ("192.0.2.1", "a.example.test", 1, "Reported", JANUARY),
    ("192.0.2.2", None, 1, "Reported", JANUARY),
    ("192.0.2.2", "b.example.test", 1, "Reported", JANUARY),
    ("192.0.2.3", "c.example.test", 2, "New", None),
]


@pytest.fixture
def reports(spark):
    return {QID: create_report_df(spark, a=SCAN_A, b=SCAN_B)}


def assets(warehouse):
    return collect_sorted_rows(
        warehouse.assets(QID).read(), "ip", "dns", "loadid", "status", "scandate"
    )


def get_ledger_statuses(warehouse):
    return collect_sorted_rows(warehouse.ledger.read(), "status", "loadstatus")


def count_rows_by_load(table):
    return dict(table.read().groupBy("loadid").count().collect())


def assert_scans_a_and_b_loaded(warehouse):
    assert get_ledger_statuses(warehouse) == [("C", "FL")] * 2
    assert (
        count_rows_by_load(warehouse.raw(QID))
        == count_rows_by_load(warehouse.archive(QID))
        == {1: 4, 2: 2}
    )
    assert assets(warehouse) == ASSETS_AFTER_A_AND_B
    assert collect_sorted_rows(
        warehouse.vulns(QID).read(), "qid", "vulnstatus", "status"
    ) == [
        (100, "Active", "Reported"),
        (100, "New", "Reported"),
        (200, "Active", "Reported"),
        (300, "New", "New"),
    ]


def test_batch_load_is_idempotent(spark, warehouse, reports):
    manifest_df = manifest(spark, "a.csv", "b.csv", "c.csv")
    result = loading.load_reports(warehouse, manifest_df, reports)
    assert collect_sorted_rows(
        result.files, "filename", "decision", "archived", "new_asset_rows"
    ) == [
        ("a.csv", "INSERTED", 4, 3),
        ("b.csv", "INSERTED", 2, 1),
        ("c.csv", "REJECTED", 0, 0),
    ]
    assert (result.unreadable_cells, result.raw_rows) == ({"qid": 1}, {"qid": 6})

    rerun = loading.load_reports(warehouse, manifest_df, reports)
    assert collect_sorted_rows(rerun.files, "decision") == [("ALREADY LOADED",)] * 2 + [
        ("REJECTED",)
    ]
    assert_scans_a_and_b_loaded(warehouse)


def test_sequential_loads_match_batch_load(spark, warehouse, reports):
    for filename in ("a.csv", "b.csv"):
        loading.load_reports(warehouse, manifest(spark, filename), reports)
    assert_scans_a_and_b_loaded(warehouse)


@pytest.mark.parametrize(
    "call, state", [(1, ("I", "LS")), (2, ("L", "LE")), (3, ("L", "AE"))]
)
def test_failure_between_stage_and_ledger_update_creates_no_duplicates(
    spark, warehouse, reports, call, state
):
    manifest_df = manifest(spark, "a.csv", "b.csv")
    with stopping_at(LoadRun, "record", call):
        loading.load_reports(warehouse, manifest_df, reports)
    assert get_ledger_statuses(warehouse) == [state] * 2

    loading.backfill(Warehouse(spark, warehouse.path), manifest_df, reports)
    assert_scans_a_and_b_loaded(warehouse)


@pytest.mark.parametrize("stop", [None, 1, 2, 3])
def test_initial_load_preserves_orphan_rows_with_same_load_id(
    spark, warehouse, reports, tmp_path, stop
):
    orphans_df = create_df(
        spark, QID.finding_columns, [{"ip": "orphan", "loadid": 1}] * 50
    )
    orphans_df.write.parquet(str(tmp_path / "old"))
    warehouse.archive(QID).attach(str(tmp_path / "old"))
    warehouse.raw(QID).replace(orphans_df)
    if stop:
        with stopping_at(LoadRun, "record", stop):
            loading.load_reports(warehouse, manifest(spark, "a.csv"), reports)
        result = loading.resume_loads(warehouse, reports)
    else:
        result = loading.load_reports(warehouse, manifest(spark, "a.csv"), reports)

    assert collect_sorted_rows(result.files, "status", "archived") == [("C", 4)]
    assert {ip for ip, *_ in assets(warehouse)} == {"192.0.2.1", "192.0.2.2"}
    assert (
        count_rows_by_load(warehouse.raw(QID))
        == count_rows_by_load(warehouse.archive(QID))
        == {1: 54}
    )
    assert warehouse.raw(QID).count() == 54


@pytest.mark.parametrize("how", ["one by one", "together", "stopped after merging"])
def test_new_files_and_reloads_merge_in_run_order(spark, warehouse, how):
    def load_files(*entries, **ips_by_file):
        manifest_rows = [
            (f"{name}.csv", "/drop", "qid", *dates, True) for name, *dates in entries
        ]
        report_df = create_report_df(
            spark, **{name: list(zip(ips)) for name, ips in ips_by_file.items()}
        )
        loading.load_reports(
            warehouse,
            create_df(spark, schemas.MANIFEST, manifest_rows),
            {QID: report_df},
        )

    load_files(("b", JANUARY, RUN), b=["h1"])
    entries = [("a", FEBRUARY, LATER_RUN), ("b", MARCH, LATER_RUN)]
    ips_by_file = {"a": ["h9"], "b": ["h1", "h5", "h9"]}
    if how == "stopped after merging":
        with stopping_at(LoadRun, "record", 3):
            load_files(*entries, **ips_by_file)
        loading.resume_loads(warehouse, {QID: create_report_df(spark)})
    else:
        for batch in [entries] if how == "together" else zip(entries):
            load_files(*batch, **ips_by_file)

    assert assets(warehouse) == [
        ("h1", None, 1, "Reported", JANUARY),
        ("h5", None, 1, "New", None),
        ("h9", None, 2, "Reported", FEBRUARY),
    ]


def test_new_master_rows_are_computed_once_during_archive_stage(
    spark, warehouse, reports, monkeypatch
):
    original_new_rows, calls = masters.new_rows, []

    def spy_new_rows(findings, stored, master, loads):
        calls.append((master.name, set(get_ledger_statuses(warehouse))))
        return original_new_rows(findings, stored, master, loads)

    monkeypatch.setattr(masters, "new_rows", spy_new_rows)
    loading.load_reports(warehouse, manifest(spark, "a.csv", "b.csv"), reports)
    assert sorted(calls) == [("assets", {("L", "LE")}), ("vulns", {("L", "LE")})]
    assert_scans_a_and_b_loaded(warehouse)


def test_failed_archive_copy_leaves_master_tables_unchanged(spark, warehouse, reports):
    with stopping_at(Warehouse, "archive", 1):
        loading.load_reports(warehouse, manifest(spark, "a.csv", "b.csv"), reports)
    assert get_ledger_statuses(warehouse) == [("L", "LE")] * 2
    assert assets(warehouse) == []
    loading.resume_loads(warehouse, reports)
    assert_scans_a_and_b_loaded(warehouse)


def test_archived_load_keeps_its_assets_when_backfilled_with_later_load(
    spark, warehouse, reports
):
    loading.backfill(
        warehouse, manifest(spark, "a.csv"), reports, stop_after=LoadStage.ARCHIVED
    )
    loading.backfill(warehouse, manifest(spark, "a.csv", "b.csv"), reports)
    assert_scans_a_and_b_loaded(warehouse)


def test_every_input_file_gets_a_load_decision(warehouse, tmp_path):
    header, _, rows = report_to_csv(SCAN_B).partition("\n")
    csv_with_leading_bad_rows = "\n".join([header, *["," * 9] * 8, rows])
    files = {
        "empty.csv": "",
        "_under.csv": report_to_csv(SCAN_A),
        "late.csv": csv_with_leading_bad_rows,
        "_SUCCESS": "",
    }
    write_text_files(tmp_path / "drop" / "qid", files)
    result = csv_loading.load_folder(warehouse, str(tmp_path / "drop"), RUN)
    assert collect_sorted_rows(
        result.files, "filename", "decision", "archived", "quarantined"
    ) == [
        ("qid/_under.csv", "INSERTED", 4, 0),
        ("qid/empty.csv", "REJECTED", 0, 0),
        ("qid/late.csv", "INSERTED", 2, 8),
    ]


def test_backfill_restores_missing_raw_rows(spark, warehouse, reports):
    manifest_df = manifest(spark, "a.csv", "b.csv")
    loading.backfill(warehouse, manifest_df, reports, stop_after=LoadStage.RAW_WRITTEN)
    warehouse.raw(QID).delete([1])

    loading.backfill(warehouse, manifest_df, reports)
    assert_scans_a_and_b_loaded(warehouse)


def test_reload_overwrites_original_load_and_is_resumable(spark, warehouse, reports):
    loading.load_reports(warehouse, manifest(spark, "a.csv", "b.csv"), reports)
    corrected_reports = {
        QID: create_report_df(spark, b=[("192.0.2.9", "z.example.test", 300)])
    }
    with stopping_at(LoadRun, "record", 2):
        loading.load_reports(
            warehouse, manifest(spark, "a.csv", "b.csv", reload=True), corrected_reports
        )
    assert get_ledger_statuses(warehouse) == [("C", "FL"), ("P", "RE")]

    blocked = loading.load_reports(
        warehouse, manifest(spark, "b.csv", reload=True), corrected_reports
    )
    assert collect_sorted_rows(blocked.files, "decision") == [("PARTIALLY LOADED",)]
    resumed = loading.resume_loads(warehouse, corrected_reports)
    assert collect_sorted_rows(resumed.files, "loadid", "action", "status") == [
        (2, "REDO", "C")
    ]
    assert loading.resume_loads(warehouse, corrected_reports).files.isEmpty()

    assert (
        count_rows_by_load(warehouse.raw(QID))
        == count_rows_by_load(warehouse.archive(QID))
        == {1: 4, 2: 1}
    )
    new_asset = ("192.0.2.9", "z.example.test", 2, "New", None)
    assert assets(warehouse) == [*ASSETS_AFTER_A_AND_B, new_asset]
    assert collect_sorted_rows(
        warehouse.ledger.read(), "loadid", "rundate", "prevrundate", "prevstatus"
    ) == [
        (1, RUN, None, None),
        (2, LATER_RUN, RUN, "C"),
    ]


def test_archived_load_resumes_with_its_original_layout(spark, warehouse, reports):
    manifest_df = create_df(
        spark, schemas.MANIFEST, [("sweep.csv", "/drop", "r7", JANUARY, RUN)]
    )
    r7_df = create_df(spark, R7.delivered_columns, [("sweep.csv", 1, "192.0.2.7")])
    loading.backfill(warehouse, manifest_df, {R7: r7_df}, stop_after=LoadStage.ARCHIVED)
    assert get_ledger_statuses(warehouse) == [("L", "AE")]

    loading.resume_loads(warehouse, reports)
    assert collect_sorted_rows(warehouse.assets(R7).read(), "assetipaddress") == [
        ("192.0.2.7",)
    ]
    assert not warehouse.assets(QID).exists()


def test_rejects_invalid_input_before_registering_files(spark, warehouse, reports):
    reports_with_extra_column = {QID: reports[QID].withColumn("ticket", lit(1))}
    with pytest.raises(ValueError, match="ticket"):
        loading.load_reports(
            warehouse, manifest(spark, "a.csv"), reports_with_extra_column
        )
    with pytest.raises(ValueError, match="more than once"):
        loading.load_reports(warehouse, manifest(spark, "a.csv", "a.csv"), reports)
    assert not warehouse.ledger.exists()


def test_csv_manifest_load_matches_dataframe_load(spark, warehouse, tmp_path):
    header, _, rows = report_to_csv(SCAN_B).partition("\n")
    files = {
        "a.csv": report_to_csv(SCAN_A),
        "b.csv": header,
        "b.csv.vol1": rows,
        "d.csv": report_to_csv(SCAN_A),
    }
    landing_dir = write_text_files(tmp_path / "mail [in]", files)
    manifest_df = manifest(spark, "a.csv", "b.csv", "c.csv", directory=landing_dir)
    result = csv_loading.load_listed_files(warehouse, manifest_df, volumes=True)
    assert collect_sorted_rows(result.files, "decision") == [
        ("INSERTED",),
        ("INSERTED",),
        ("REJECTED",),
    ]
    rerun = csv_loading.load_listed_files(warehouse, manifest_df)
    assert collect_sorted_rows(rerun.files, "decision") == [("ALREADY LOADED",)] * 2 + [
        ("REJECTED",)
    ]
    assert_scans_a_and_b_loaded(warehouse)


def test_loads_folder_incrementally(spark, warehouse, tmp_path):
    extra_field_record = "192.0.2.4,,1,,,,,,see ticket"
    initial_files = {
        "qid/20210101.csv": report_to_csv(SCAN_A) + extra_field_record,
        "r7/wrong.csv": report_to_csv(SCAN_A),
    }
    landing_dir = write_text_files(tmp_path / "drop", initial_files)
    csv_loading.load_folder(warehouse, landing_dir, RUN)
    write_text_files(tmp_path / "drop", {"qid/20210201.csv": report_to_csv(SCAN_B)})
    result = csv_loading.load_folder(warehouse, landing_dir, LATER_RUN)

    assert collect_sorted_rows(result.files, "filename", "decision", "archived") == [
        ("qid/20210101.csv", "ALREADY LOADED", 0),
        ("qid/20210201.csv", "INSERTED", 2),
        ("r7/wrong.csv", "REJECTED", 0),
    ]
    assert_scans_a_and_b_loaded(warehouse)
    assert collect_sorted_rows(warehouse.ledger.read(), "scandate", "rundate") == [
        (JANUARY, RUN),
        (FEBRUARY, LATER_RUN),
    ]
    assert collect_sorted_rows(
        warehouse.quarantine.read(), "loadid", "lineno", "value", "record"
    ) == [(1, 6, "see ticket", extra_field_record)]


def test_persists_all_load_decisions(spark, warehouse, reports, tmp_path):
    filenames = ["a.csv", *(f"empty{n:04d}.csv" for n in range(1499))]
    manifest_df = create_df(
        spark,
        schemas.MANIFEST,
        [(name, "/drop", "qid", MARCH, RUN) for name in filenames],
    )
    loading.load_reports(warehouse, manifest_df, reports).report_decisions(
        str(tmp_path / "decisions")
    )
    decisions = collect_sorted_rows(spark.read.parquet(str(tmp_path / "decisions")))
    assert decisions == [
        ("a.csv", "INSERTED"),
        *((name, "REJECTED") for name in filenames[1:]),
    ]
