"""Scanner report layouts and the master tables that each one populates.

Jobs are written against :class:`Layout`, so supporting a new scanner only requires declaring
a new layout.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

ColumnTypes = Mapping[str, str]
"""Column names and their Spark SQL types, in table order."""

TIMESTAMP = "timestamp_ntz"
LINEAGE_COLUMNS: ColumnTypes = {"rundate": TIMESTAMP, "loadid": "bigint"}
RUNID = "runid"


def to_ddl(columns: ColumnTypes) -> str:
    """Render columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Master:
    """A master table that stores hosts or vulnerabilities as they were first reported.

    ``registers_missing_key`` controls whether a missing key is registered as a key value of its
    own. Otherwise, rows without a key are excluded.
    """

    name: str
    key: str
    attributes: tuple[str, ...]
    registers_missing_key: bool = False

    @property
    def report_columns(self) -> list[str]:
        return [self.key, *self.attributes]


@dataclass(frozen=True)
class Layout:
    """The schema and file parsing rules for one report type."""

    name: str
    columns: ColumnTypes = field(hash=False)
    assets: Master
    vulns: Master
    banner_records: int = 0
    requires_dates: bool = True
    date_formats: tuple[str, ...] = ()
    infers_dates: bool = False

    @property
    def date_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == TIMESTAMP
        ]

    @property
    def parsed_columns(self) -> ColumnTypes:
        """Columns that must be parsed from strings into dates or numbers."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type != "string"
        }

    @property
    def required_columns(self) -> list[str]:
        """Required columns. A file that lacks any of them is rejected."""
        return self.date_columns if self.requires_dates else []

    @property
    def masters(self) -> tuple[Master, Master]:
        return self.assets, self.vulns

    @property
    def delivered_columns(self) -> ColumnTypes:
        """Schema of staged report rows: split into columns, with dates still as strings."""
        string_date_columns = dict.fromkeys(self.date_columns, "string")
        return {
            "filename": "string",
            "rowno": "bigint",
            **self.columns,
            **string_date_columns,
        }

    @property
    def finding_columns(self) -> ColumnTypes:
        """Schema of loaded report rows in the raw, archive and snapshot tables."""
        return {**self.columns, **LINEAGE_COLUMNS}

    def master_columns(self, master: Master) -> ColumnTypes:
        report_types = {name: self.columns[name] for name in master.report_columns}
        return {
            **report_types,
            **LINEAGE_COLUMNS,
            "status": "string",
            "scandate": TIMESTAMP,
        }

    def with_columns(self, **further: str) -> Layout:
        """Return a copy with extra report columns, e.g. ``R7.with_columns(serviceport="int")``."""
        extra_columns = {
            name.lower().replace(" ", ""): data_type
            for name, data_type in further.items()
        }
        if conflicts := sorted(
            extra_columns.keys()
            & {"filename", "filepath", "lineno", RUNID, *LINEAGE_COLUMNS}
        ):
            raise ValueError(
                f"Reserved for saying where a row came from: {', '.join(conflicts)}"
            )
        return replace(self, columns={**self.columns, **extra_columns})

    def with_date_formats(self, *formats: str) -> Layout:
        """Return a copy with extra date formats, e.g. ``R7.with_date_formats("dd.MM.yyyy")``."""
        return replace(self, date_formats=(*self.date_formats, *formats))

    def with_inferred_dates(self, infer: bool = True) -> Layout:
        """Return a copy that infers one date format per file by voting over its date values."""
        return replace(self, infers_dates=infer)


QID = Layout(
    name="qid",
    # The columns of a QID report, in report order.
    columns={
        "ip": "string",
        "dns": "string",
        "team": "string",
        "netbios": "string",
        "trackingmethod": "string",
        "os": "string",
        "ipstatus": "string",
        "qid": "bigint",
        "title": "string",
        "vulnstatus": "string",
        "type": "string",
        "severity": "int",
        "port": "int",
        "protocol": "string",
        "fqdn": "string",
        "ssllayer": "string",
        "firstdetected": TIMESTAMP,
        "lastdetected": TIMESTAMP,
        "timesdetected": "int",
        "datelastfixed": TIMESTAMP,
        "cveid": "string",
        "vendorreference": "string",
        "bugtraqid": "string",
        "threat": "string",
        "impact": "string",
        "solution": "string",
        "exploitability": "string",
        "associatedmalware": "string",
        "results": "string",
        "pcivuln": "string",
        "category": "string",
    },
    assets=Master(
        "assets", "ip", ("dns", "os", "trackingmethod"), registers_missing_key=True
    ),
    vulns=Master(
        "vulns",
        "qid",
        (
            "title",
            "vulnstatus",
            "type",
            "severity",
            "cveid",
            "vendorreference",
            "pcivuln",
            "category",
            "threat",
            "impact",
            "solution",
        ),
    ),
)

R7 = Layout(
    name="r7",
    # The columns of an R7 report, in report order.
    columns={
        "assetipaddress": "string",
        "assetname": "string",
        "assetosname": "string",
        "rapidid": "string",
        "vulnerabilitytitle": "string",
        "vulnerabilityseveritylevel": "int",
        "vulnerabilityreference": "string",
        "vulnerabilitysolution": "string",
        "vulnerabilitytestdate": TIMESTAMP,
        "vulnerablesince": TIMESTAMP,
    },
    assets=Master(
        "assets",
        "assetipaddress",
        ("assetname", "assetosname"),
        registers_missing_key=True,
    ),
    vulns=Master(
        "vulns",
        "rapidid",
        (
            "vulnerabilitytitle",
            "vulnerabilityseveritylevel",
            "vulnerabilityreference",
            "vulnerabilitysolution",
        ),
    ),
)


def to_snapshot_layout(layout: Layout) -> Layout:
    """Return the snapshot variant of a layout: a banner precedes the header, dates are optional."""
    return replace(layout, name="snapshot", banner_records=1, requires_dates=False)


SNAPSHOT = to_snapshot_layout(QID)
