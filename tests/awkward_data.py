"""Generate a small dataset from a few edge-case values, so that ties and boundary cases are common.

All data is synthetic, including the deliberately malformed dates and numbers.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from scanlake.layouts import QID, R7, TIMESTAMP, Layout

ADDRESSES = [
    None,
    "",
    " ",
    "::1",
    "192.0.2.01",
    "192.0.2.256",
    "192.0.2.1 ",
    "192.0.2.1\n",
]
ADDRESSES += [f"192.0.2.{n}" for n in range(6)] + [f"198.51.100.{n}" for n in range(12)]
NAMES = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    ".test",
    "db-1",
    "DB-1 ",
    "db-1.example.test",
    "Ébe",
    "ébe",
]
TEXTS = [
    None,
    "",
    "a",
    "A",
    "a ",
    'say "hi", \\',
    "two\nlines",
    "N/A",
    "～",
    "\U0001f600",
]
CVES = [
    None,
    "",
    " , ",
    "CVE-2090-1111",
    "cve-2090-1111 , CVE-2090-22222",
    "CVE-2090-123",
]
CVES += ["xCVE-2091-3333CVE-2091-4444", "CVE-2091-4444;CVE-2092-5555,CVE-2092-5555"]
INTEGER_TEXTS = [
    "",
    "7",
    "+7",
    "-7",
    "007",
    "7.0",
    "7.",
    "7.5",
    " 7",
    "1e3",
    "3000000000",
    "n/a",
]
INTEGER_TEXTS += ["9223372036854775808", "٧"]
DATE_TEXTS = [
    None,
    "",
    "NaT",
    "junk",
    "2/30/2024 1:00",
    "2024-03-10 24:00:00",
    "2024-03-10",
]
DATE_TEXTS += [
    "2024-03-10 02:30:60",
    "2024-3-10 02:30:00",
    "3/10/2024 2:30 ",
    "2/29/2024 0:00",
]
DATE_TEXTS += [
    "2024-03-10 02:30:00",
    "3/11/2024 2:30",
    "03/09/2024 02:29:59",
    "3/10/2024 23:59:59",
]
FILENAMES = [f"scan_{n}.csv" for n in range(14)] + ["Scan_1.csv", "zürich's scan.csv"]
INVENTORY_EXPORTS = {
    "inventory/a.csv": 'Env,S ID,sid,Size.GB,`n`\r\nprod,007,"a\r\nb",1.5,1\r\nNA,+2,, 3,2\r\n',
    "inventory/b.csv": "sid,env,\n-4,Prod ,\n5,,,overlong\n6\n6",
}

# 02:30 on this day does not exist in New York because of the daylight saving transition.
START = datetime(2024, 3, 10, 2, 30)
TIMES = [START + timedelta(days=n) for n in (-365, -90, -60, -30, -29, -28, -1, 0)]
TIMES += [
    START - timedelta(days=60, seconds=1),
    START - timedelta(days=30, microseconds=-1),
]
RUN_TIMES = [
    START + timedelta(minutes=n) for n in (-160, -140, -100, -80, -79, 0)
] + TIMES[:2]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    choice = rng.choice
    loadids = rng.sample(range(40), 16)
    ledger_filenames = (
        FILENAMES[:7] + FILENAMES[:1] + [f"old_{n}.csv" for n in range(8)]
    )

    def generate_loadid() -> int | None:
        return choice([None, 77, max(loadids) + 1, *loadids])

    def generate_run_fields() -> dict:
        return {
            "rundate": choice(RUN_TIMES),
            "scandate": choice(TIMES),
            "status": choice("CCCCCCISRRLPX"),
            "loadstatus": choice(["LS", "LE", "RS", "RE", "AE", "AE", "FL"]),
            "timetaken": choice([-1, 0, 59, 3600, 400_000]),
        }

    def generate_master_rows(columns: list[str], count: int) -> list[dict]:
        return [
            {name: _generate_value(rng, name, QID.columns[name]) for name in columns}
            | {
                "rundate": choice([None, *RUN_TIMES]),
                "loadid": choice([None, generate_loadid()]),
            }
            | {
                "status": choice(["New", "New", "new", "", "Reported"]),
                "scandate": choice(TIMES),
            }
            for _ in range(count)
        ]

    ledger = [
        {"loadid": loadid, "filename": name, "prevstatus": choice([None, "C"])}
        | generate_run_fields()
        | choice(
            [{}, {}, {}, {"scandate": None, "loadstatus": None, "timetaken": None}]
        )
        for loadid, name in zip(loadids, ledger_filenames)
    ]
    updates = [
        {"updateid": n, "loadid": choice([77, *loadids])} | generate_run_fields()
        for n in range(40)
    ]
    archive = [
        _generate_report_row(rng, QID)
        | {"rundate": choice(RUN_TIMES), "loadid": generate_loadid()}
        for _ in range(900)
    ]
    single_load_hosts = [
        {"ip": f"203.0.113.{n}", "loadid": n, "rundate": START} for n in loadids
    ]
    qid_reports = _generate_delivered_rows(rng, QID, 150)
    duplicate_file_rows = [
        row for row in qid_reports if row["filename"] == FILENAMES[8]
    ]
    return {
        "scan_manifest": [
            (
                name,
                "/drop/",
                choice(["qid", "qid", "r7"]),
                choice(TIMES[:3]),
                choice(RUN_TIMES[:3]),
            )
            + (choice([True, True, False, None]),)
            for name in [*FILENAMES[:-3], *FILENAMES[-2:], "no_rows.csv"]
        ],
        "qid_reports": qid_reports
        + [row | {"filename": "copy.csv"} for row in duplicate_file_rows],
        "r7_reports": _generate_delivered_rows(rng, R7, 100),
        "csv_lines": _generate_csv_lines(rng),
        "db_inventory": [
            (choice(TEXTS[:5]), choice(NAMES), choice([*TEXTS, "x" * 35]))
            for _ in range(120)
        ],
        "ledger_updates": updates + updates[::3],
        "load_ledger": ledger,
        "qid_archive": archive + archive[::7] + single_load_hosts,
        "asset_master": generate_master_rows(QID.assets.report_columns, 18) * 2
        + single_load_hosts,
        "vuln_master": [
            row
            for row in generate_master_rows(QID.vulns.report_columns, 8)
            if row["qid"]
        ],
        "host_names": [
            (ip, choice(["nan", "nan", "NaN", "old"])) for ip in ADDRESSES[1::2]
        ],
        "snapshot_previous": _generate_snapshot_rows(rng, 60) * 2,
        "snapshot_current": _generate_snapshot_rows(rng, 20),
    }


def _generate_value(rng: Random, name: str, data_type: str) -> object:
    values_by_column = {
        ("ip", "assetipaddress"): ADDRESSES,
        ("dns", "assetname"): NAMES + [None] * 60,
        ("qid",): [None, -1, 0, 5, 10, 11, 12, 13, 2**40],
        ("rapidid",): [None, "", "007", "7", "ssl-weak", "SSL-weak"],
        ("vulnstatus",): [None, "", "Active", "Fixed", "Fixed", "fixed"],
        ("port",): [None, 443],
        ("protocol",): [None, "", "tcp"],
        ("cveid", "vulnerabilityreference"): CVES + [None] * 30,
        ("vendorreference",): [None, ",", "A", "a", "A, B", "B,C ,C", "D,É"],
    }
    values_by_type = {
        "string": TEXTS,
        "int": [None, -1, 0, 3, 4, 5],
        TIMESTAMP: [None, *TIMES],
    }
    matching_values = (
        values for names, values in values_by_column.items() if name in names
    )
    return rng.choice(next(matching_values, None) or values_by_type[data_type])


def _generate_report_row(rng: Random, layout: Layout) -> dict:
    return {
        name: _generate_value(rng, name, data_type)
        for name, data_type in layout.columns.items()
    }


def _generate_snapshot_rows(rng: Random, count: int) -> list[dict]:
    dates = [None, START, datetime(2024, 6, 17, 2), datetime(2024, 6, 17, 2, 0, 0, 1)]
    return [
        _generate_report_row(rng, QID) | {"rundate": rng.choice(dates)}
        for _ in range(count)
    ]


def _generate_delivered_rows(rng: Random, layout: Layout, count: int) -> list[dict]:
    return [
        _generate_report_row(rng, layout)
        | {name: rng.choice(DATE_TEXTS) for name in layout.date_columns}
        | {"filename": rng.choice(FILENAMES), "rowno": rowno}
        for rowno in rng.sample(range(-5, 4_000_000), count)
    ]


def _generate_csv_lines(rng: Random) -> list[tuple]:
    file_contents = {
        "qid/blank.csv": "\n\r\n",
        "snapshot/banner only 20240101.csv": "Scan results\n",
        "elsewhere/one_column.csv": 'Size GB\n""\n1\n\n-2\n',
    }
    filenames = [
        "a_20240301.csv",
        "B_20240230.csv",
        "_ü [1]+50%:*.csv",
        "deep/202403100.csv",
        "z.txt",
    ]
    for folder, layout in (("qid", QID), ("r7", R7), ("snapshot", QID)):
        for name in filenames:
            file_contents[f"{folder}/{name}"] = _generate_csv_text(
                rng, layout, has_banner=folder == "snapshot"
            )
    rows = []
    for filepath, text in file_contents.items():
        lineno = rng.choice([-3, 0])
        for line in text.split("\n")[:-1]:
            lineno += rng.choice([1, 1, 1, 2, 70_000])
            rows.append((filepath, lineno, line))
    rng.shuffle(rows)
    for filepath, text in INVENTORY_EXPORTS.items():
        rows += [
            (filepath, *numbered_line) for numbered_line in enumerate(text.split("\n"))
        ]
    return rows


def _generate_csv_text(rng: Random, layout: Layout, has_banner: bool) -> str:
    optional_columns = [
        name for name in layout.columns if name not in layout.date_columns
    ]
    header = layout.date_columns + [
        name for name in optional_columns if rng.random() < 0.8
    ]
    malformed_headers = [header[1:], [*header, "ticket", ""], header + header[:2]]
    header = rng.choice([header] * 6 + malformed_headers)
    rng.shuffle(header)

    def generate_field(name: str) -> str:
        data_type = layout.columns.get(name, "string")
        if data_type == "string":
            return _generate_value(rng, name, data_type) or rng.choice(
                ["", "", "\n\n", '"']
            )
        return rng.choice(DATE_TEXTS[1:] if data_type == TIMESTAMP else INTEGER_TEXTS)

    records = [["Scan results,\nweek 1"]] if has_banner else []
    records.append(
        [rng.choice([name, name.upper(), " ".join(name)]) for name in header]
    )
    for _ in range(rng.choice([0, 1, 12, 12, 12])):
        fields = list(map(generate_field, header))
        records.append(
            rng.choice([fields] * 6 + [[], fields[:2], [*fields, ""], [*fields, "a,b"]])
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    return buffer.getvalue().replace("\n", rng.choice(["\n", "\r\n"]))
