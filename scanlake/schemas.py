"""Schemas of the tables that do not depend on a report layout."""

from scanlake.layouts import TIMESTAMP, ColumnTypes

MANIFEST: ColumnTypes = {
    "filename": "string",
    "directory": "string",
    "layout": "string",
    "scandate": TIMESTAMP,
    "rundate": TIMESTAMP,
    "reload": "boolean",
}

LEDGER: ColumnTypes = {
    "loadid": "bigint",
    "filename": "string",
    "rundate": TIMESTAMP,
    "scandate": TIMESTAMP,
    "status": "string",
    "loadstatus": "string",
    "timetaken": "bigint",
    "prevrundate": TIMESTAMP,
    "prevtimetaken": "bigint",
    "prevstatus": "string",
}

REGISTRATIONS: ColumnTypes = {
    "loadid": "bigint",
    "filename": "string",
    "layout": "string",
    "mode": "string",
    "run": "string",
    "prevscandate": TIMESTAMP,
}

LEDGER_UPDATES: ColumnTypes = {
    "updateid": "bigint",
    "loadid": "bigint",
    "status": "string",
    "loadstatus": "string",
    "rundate": TIMESTAMP,
    "scandate": TIMESTAMP,
    "timetaken": "bigint",
}

CSV_LINES: ColumnTypes = {"filepath": "string", "lineno": "bigint", "line": "string"}

QUARANTINE: ColumnTypes = {
    "filepath": "string",
    "lineno": "bigint",
    "columnname": "string",
    "reason": "string",
    "value": "string",
    "record": "string",
}

INVENTORY: ColumnTypes = {"env": "string", "hostname": "string", "sid": "string"}

HOST_NAMES: ColumnTypes = {"ip_addr": "string", "hostname": "string"}
