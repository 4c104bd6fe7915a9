import csv
import json
from pathlib import Path

import pytest

from scanlake import schemas
from scanlake.operators.inventory import nest_environments, nest_hosts
from scanlake.plans import inventory
from scanlake.session import defaults
from tests.support import create_df, write_text_files

ROWS = [("prod", "h2", "C"), ("dev", "h1", "B"), ("dev", "h2", "B"), ("dev", "h1", "A")]
ROWS += [("prod", "h2", "C")]


def read_part_files(folder):
    return [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("part-*"))
    ]


def test_writes_report_from_csv_inventory(spark, tmp_path):
    text = "SID,Size GB,env,Host Name\n" + "".join(
        f"{s},1,{e},{h}\n" for e, h, s in ROWS
    )
    source = write_text_files(tmp_path / "in", {"inventory.csv": text})
    inventory.write_report(spark, source, str(tmp_path / "out"))

    def format_host(name, *sids):
        heading = ["\t\t\thosts:", f"\t\t\t\t{name}:", "\t\t\t\t\tdatabases:"]
        return heading + [f"\t\t\t\t\t\t-sid:{sid:>30}" for sid in sids]

    assert sum(read_part_files(tmp_path / "out"), []) == [
        *["----", "all:", "\tchildren:"],
        *["\t\tdev:", *format_host("h1", "A", "B"), *format_host("h2", "B")],
        *["\t\tprod:", *format_host("h2", "C", "C")],
    ]


def test_rejects_csv_missing_inventory_columns(spark, tmp_path):
    source = write_text_files(tmp_path, {"inventory.csv": "env,hostname\nprod,h1\n"})
    with pytest.raises(ValueError, match="inventory.csv"):
        inventory.read_inventory(spark, source)


def test_write_sorted_orders_part_files_and_splits_hot_key(spark, tmp_path):
    rows = [("prod", "h", "A")] * 3000 + [
        (f"env {n % 7} ", f"h{n}", "B") for n in range(1000)
    ]
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        inventory.write_sorted(
            spark, create_df(spark, schemas.INVENTORY, rows), str(tmp_path / "out")
        )
    parts = [
        list(map(tuple, csv.reader(lines)))
        for lines in read_part_files(tmp_path / "out")
    ]
    assert {part[0] for part in parts} == {("env", "hostname", "sid")}
    assert [row for part in parts for row in part[1:]] == sorted(rows)
    assert max(map(len, parts)) < 1000


def test_writes_tree_as_sorted_json(spark, tmp_path):
    inventory.write_tree(
        spark, create_df(spark, schemas.INVENTORY, ROWS), str(tmp_path / "out")
    )
    dev_hosts = [
        {"hostname": "h1", "sids": ["A", "B"]},
        {"hostname": "h2", "sids": ["B"]},
    ]
    assert [
        json.loads(line) for part in read_part_files(tmp_path / "out") for line in part
    ] == [
        {"env": "dev", "page": 1, "hosts": dev_hosts},
        {"env": "prod", "page": 1, "hosts": [{"hostname": "h2", "sids": ["C", "C"]}]},
    ]


def test_paginates_large_environment(spark):
    hosts_df = nest_hosts(
        create_df(spark, schemas.INVENTORY, [("prod", name, "A") for name in "edcba"])
    )
    pages = (
        nest_environments(hosts_df, hosts_per_page=2)
        .select("page", "hosts.hostname")
        .collect()
    )
    assert pages == [(1, ["a", "b"]), (2, ["c", "d"]), (3, ["e"])]
