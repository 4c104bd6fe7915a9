import json

from scanlake.cli import main
from scanlake.plans.load_run import LoadRun
from tests.reports import SCAN_A, report_to_csv, stopping_at
from tests.support import write_text_files


def run(capsys, *args):
    main([str(arg) for arg in args])
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_interrupted_load_can_be_resumed_and_queried(spark, tmp_path, capsys):
    landing_dir = write_text_files(
        tmp_path / "drop", {"qid/20210101.csv": report_to_csv(SCAN_A)}
    )
    warehouse = tmp_path / "warehouse"
    with stopping_at(LoadRun, "advance", 1):
        run(capsys, "load", landing_dir, warehouse, "--run-time", "2021-06-01T08:00")
    assert [row["verdict"] for row in run(capsys, "reconcile", warehouse)] == [
        "UNFINISHED"
    ]
    assert [
        row["archived"] for row in run(capsys, "resume", landing_dir, warehouse)
    ] == [4]

    query = "SELECT ip, rundate FROM qid_archive WHERE qid = :qid"
    assert run(capsys, "sql", warehouse, query, "--parameters", '{"qid": 200}') == [
        {"ip": "192.0.2.1", "rundate": "2021-06-01 08:00:00"}
    ]


def test_split_command_applies_options(spark, tmp_path, capsys):
    source = write_text_files(tmp_path / "in", {"f.csv": "a;b\n1;2\n3;4\n"})
    run(
        capsys,
        "split",
        source,
        tmp_path / "out",
        "--rows",
        2,
        "--no-headers",
        "--delimiter",
        ";",
    )
    chunks = {
        path.name: path.read_text() for path in (tmp_path / "out" / "f.csv").iterdir()
    }
    assert chunks == {"output_1.csv": "a;b\n1;2\n", "output_2.csv": "3;4\n"}


def test_options_declare_extra_columns_and_date_formats(spark, tmp_path, capsys):
    text = 'Rapid ID,Vulnerable Since,VulnerabilityTestDate,Device\n007,2024-03-10,,Monitor 27"\n'
    landing_dir = write_text_files(tmp_path / "drop", {"r7/a.csv": text})
    warehouse = tmp_path / "store"
    assert [row["unknown_columns"] for row in run(capsys, "validate", landing_dir)] == [
        ["device"]
    ]

    schema_args = ["--column", "r7.Device=string", "--date-format", "yyyy-MM-dd"]
    assert [
        row["archived"]
        for row in run(capsys, "load", landing_dir, warehouse, *schema_args)
    ] == [1]
    query = "SELECT device, vulnerablesince FROM r7_archive"
    assert run(capsys, "sql", warehouse, query, *schema_args) == [
        {"device": 'Monitor 27"', "vulnerablesince": "2024-03-10 00:00:00"}
    ]
    assert (
        len(run(capsys, "--show", 3, "sql", warehouse, "SELECT * FROM range(9)")) == 3
    )
