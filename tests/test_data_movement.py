"""Test how many rows jobs read, shuffle and write, using metrics from the Spark event log."""

import re

import pytest

from scanlake import QID, R7, schemas
from scanlake.operators import lookups, masters
from scanlake.plans import loading
from scanlake.plans.csv_loading import load_folder
from scanlake.queries.masters import new_assets
from scanlake.scratch import materialize
from scanlake.session import defaults
from scanlake.sources.csv_reports import ReportFiles
from scanlake.sources.keyed_tables import KeyedTable
from tests.event_log import moved_rows
from tests.reports import RUN
from tests.support import get_data_dir, create_df, collect_sorted_rows, write_text_files
from tests.test_csv import read_with_split_size

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Every record contains quotes, and every 1,000th also contains an embedded newline.
RECORDS = [f'{n},"a, ""b""{"\nc" * (n % 1000 == 999)}"\n' for n in range(20_000)]
R7_HEADER = "vulnerabilityseveritylevel,vulnerabilitytestdate,vulnerablesince\n"


def test_read_materializes_and_shuffles_only_multiline_records(spark, tmp_path):
    folder = write_text_files(tmp_path / "in", {"f.csv": "".join(RECORDS)})
    with moved_rows(spark, tmp_path) as metrics:
        records_df = read_with_split_size(spark, folder, "40k").records
        actual = collect_sorted_rows(records_df, "recno", "text")
    assert actual == [(n, record[:-1]) for n, record in enumerate(RECORDS, 1)]
    assert metrics.written < 50 and metrics.shuffled < 200
    assert not re.search(
        "Eval|Arrow|Pandas", records_df._jdf.queryExecution().toString()
    )


def test_load_with_many_bare_quotes_resolves_record_boundaries_once(
    spark, warehouse, tmp_path
):
    # Synthetic data: every row has a bare quote, and every 100th also has an embedded newline.
    titles = [f"t{n}" + "\nmore" * (n % 100 == 0) for n in range(5000)]
    header = "vulnerabilitytitle,vulnerabilitytestdate,vulnerablesince,assetname\n"
    text = (
        header
        + "".join(f'"{title}",,,Monitor 27"\n' for title in titles)
        + 'a,,,5",surplus\n'
    )
    folder = write_text_files(tmp_path / "in", {"r7/f.csv": text})
    low_broadcast_config = {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    with moved_rows(spark, tmp_path) as metrics, defaults(spark, low_broadcast_config):
        load_folder(warehouse, folder, RUN)
    archived = collect_sorted_rows(
        warehouse.archive(R7).read(), "vulnerabilitytitle", "assetname"
    )
    assert archived == [(title, 'Monitor 27"') for title in sorted(titles)]
    assert collect_sorted_rows(warehouse.quarantine.read(), "lineno", "reason") == [
        (5052, "OVERLONG")
    ]
    assert metrics.read < 8.5 * len(titles) and metrics.shuffled < 4.5 * len(titles)


def test_detects_extra_fields_and_invalid_values_in_single_pass(spark, tmp_path):
    lines = ["5,,"] * 5000 + ["x,y,z,", "5,,,N/A,more", 'high,"never\never",N/A']
    folder = write_text_files(tmp_path / "in", {"f.csv": R7_HEADER + "\n".join(lines)})
    reports = ReportFiles(read_with_split_size(spark, folder, "4k"), R7)
    with moved_rows(spark, tmp_path) as metrics:
        actual = [row[1:5] for row in collect_sorted_rows(reports.problems())]
    assert actual == [
        (5002, "", "OVERLONG", ""),
        (5003, "", "OVERLONG", "N/A"),
        (5004, "vulnerabilityseveritylevel", "BAD_INTEGER", "high"),
        (5004, "vulnerabilitytestdate", "BAD_DATE", "never\never"),
    ]
    assert metrics.read < 1.1 * len(lines)


def test_large_load_uses_multiple_tasks_and_small_load_uses_one(spark, warehouse):
    df = spark.range(40_050).selectExpr(
        "if(id < 50, 'small', 'large') filename", "id rowno"
    )
    files = [
        {"filename": name, "layout": "r7", "rundate": RUN}
        for name in ("large", "small")
    ]
    manifest = create_df(spark, schemas.MANIFEST, files)
    reports = materialize(df.coalesce(1), "reports")
    result = loading.load_reports(warehouse, manifest, {R7: reports})
    assert collect_sorted_rows(result.files, "filename", "archived") == [
        ("large", 40_000),
        ("small", 50),
    ]
    large_load_files, small_load_files = (
        warehouse.raw(R7).read([loadid]).inputFiles() for loadid in (1, 2)
    )
    assert len(large_load_files) > 1 and len(small_load_files) == 1


def test_filter_findings_avoids_shuffling_full_archive(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "string(id div 3) AS ip", "id % 30000 AS qid", "id"
    )
    findings = materialize(df, "findings")
    hosts = spark.range(0, 100_000, 997).selectExpr("string(id)")
    vulns = spark.range(0, 30_000, 2991)
    with moved_rows(spark, tmp_path) as metrics, defaults(spark, NO_BROADCAST_CONFIG):
        actual = collect_sorted_rows(
            lookups.filter_findings(findings, hosts, vulns), "id", "by_host", "by_vuln"
        )
    match_flags = (
        (n, n // 3 % 997 == 0, n % 30_000 % 2991 == 0) for n in range(300_000)
    )
    assert actual == [row for row in match_flags if any(row[1:])]
    assert metrics.shuffled < 25 * len(actual) < 12_000


def test_point_lookups_scan_small_fraction_of_lookup_table(spark, tmp_path):
    columns = lookups.HOST_LOOKUP.columns
    table = KeyedTable(
        spark, str(tmp_path / "hosts"), columns, ["ip_addr"], row_group_bytes=2**16
    )
    even_keys_df = spark.range(0, 400_000, 2).selectExpr(
        "string(id) ip_addr", "md5(string(id)) hostname"
    )
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.upsert(even_keys_df)
    hosts = table.read()
    assert len(hosts.inputFiles()) == 8

    def count_rows_read(addresses, expected_matches):
        with moved_rows(spark, tmp_path) as metrics, defaults(
            spark, NO_BROADCAST_CONFIG
        ):
            rows = lookups.look_up_hosts(hosts, addresses).collect()
        assert sum(row.found for row in rows) == expected_matches
        return metrics.read

    assert 0 < count_rows_read("123456", expected_matches=1) < 3000
    assert count_rows_read("123457", expected_matches=0) == 0
    assert (
        count_rows_read(
            spark.range(0, 400_000, 19_999).selectExpr("string(id)"),
            expected_matches=11,
        )
        < 30_000
    )


def assert_bucketed_key_scan(df):
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_index = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    join_index = max(
        i for i, line in enumerate(plan[:scan_index]) if "LeftAnti" in line
    )
    indent = plan[join_index + 1].index(":-")
    right_child_index = max(
        i
        for i in range(join_index, scan_index + 1)
        if plan[i][indent:].startswith("+-")
    )
    assert "Exchange" not in "".join(plan[right_child_index:scan_index])


@pytest.mark.parametrize("layout", [QID, R7], ids=["qid", "r7"])
def test_anti_join_does_not_shuffle_large_master_table(spark, warehouse, layout):
    master = layout.assets
    table = warehouse.assets(layout)

    def create_hosts_df(*addresses, status=None):
        return create_df(
            spark,
            table.columns,
            [{master.key: ip, "status": status} for ip in addresses],
        )

    def get_unregistered_ips():
        df = masters.filter_unregistered(
            create_hosts_df(None, *"abcde"), table.keys(), master
        )
        assert_bucketed_key_scan(df)
        return [ip for (ip,) in collect_sorted_rows(df, master.key)]

    table.replace(create_hosts_df("a", "a", "b"))
    with defaults(spark, NO_BROADCAST_CONFIG):
        assert get_unregistered_ips() == [None, "c", "d", "e"]
        original_files = set(table.read().inputFiles())
        table.update_new_rows(lambda df: df.union(create_hosts_df("c", status="New")))
        table.append(create_hosts_df("", "d"))
        assert get_unregistered_ips() == ["e"]
    assert original_files < set(table.read().inputFiles()) and table.read().count() == 6
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_new_assets_preview_uses_bucketed_scan(spark):
    with defaults(spark, NO_BROADCAST_CONFIG):
        assert_bucketed_key_scan(
            preview_df := new_assets(spark, get_data_dir("sf0.001"))
        )
        bucketed_rows = collect_sorted_rows(preview_df)
    assert bucketed_rows == collect_sorted_rows(
        new_assets(spark, get_data_dir("sf0.001"))
    )
