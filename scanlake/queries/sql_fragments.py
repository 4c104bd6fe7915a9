"""DuckDB SQL fragments shared by the reference SQL of several queries."""

from __future__ import annotations

from collections.abc import Iterable

from scanlake.functions.text import MISSING_TOKENS
from scanlake.layouts import QID, R7, TIMESTAMP


def string_list_sql(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def parse_date_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d(:\d\d)?')
        THEN try_strptime({expr}, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) END"""


def cast_text_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    if data_type == TIMESTAMP:
        return parse_date_sql(expr)
    return rf"try_cast(regexp_extract({expr}, '^([+-]?\d+)(\.0+)?$', 1) AS {data_type})"


def null_if_missing_sql(expr: str) -> str:
    return f"CASE WHEN NOT list_contains({string_list_sql(MISSING_TOKENS)}, {expr}) THEN {expr} END"


def cell_sql(column_name: str, data_type: str = "string") -> str:
    """Return SQL that looks up a ``data_rows`` field by header name and casts it."""
    return cast_text_sql(
        null_if_missing_sql(f"fields[list_position(header, '{column_name}')]"),
        data_type,
    )


def ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def extract_cve_ids_sql(expr: str) -> str:
    return rf"regexp_extract_all(upper({expr}), 'CVE-\d{{4}}-\d{{4,}}')"


def sorted_list_sql(expr: str, condition: str) -> str:
    """Return SQL that collects distinct matching values into an ascending list, never null."""
    return f"coalesce(list_sort(list(DISTINCT {expr}) FILTER ({condition})), [])"


def new_loads_cte(layout: str) -> str:
    """Build the ``loads`` CTE: a layout's non-empty pending files that are not in the ledger."""
    return f"""loads AS (
    SELECT filename, rundate, scandate,
        (SELECT coalesce(max(loadid), 0) FROM load_ledger)
            + row_number() OVER (ORDER BY rundate, filename) AS loadid
    FROM scan_manifest
    WHERE layout = '{layout}' AND filename IN (SELECT filename FROM {layout}_reports)
        AND filename NOT IN (SELECT filename FROM load_ledger))"""


# Parse csv_lines into CSV records, then derive each file's header, body records and data rows.
CSV_RECORDS_CTE = f"""lines AS (
    SELECT filepath, lineno, regexp_replace(line, '\\r$', '') AS line,
        coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
            PARTITION BY filepath ORDER BY lineno
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM csv_lines),
texts AS (
    SELECT filepath, min(lineno) AS lineno, max(lineno) AS last_lineno,
        string_agg(line, chr(10) ORDER BY lineno) AS text
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY filepath ORDER BY lineno) AS n FROM lines)
    GROUP BY filepath, n),
records AS (
    SELECT filepath, lineno, last_lineno, split_part(filepath, '/', 1) AS folder,
        row_number() OVER (PARTITION BY filepath ORDER BY lineno) AS recno,
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM texts WHERE text <> ''),
headers AS (
    SELECT filepath, recno AS header_recno, [replace(lower(f), ' ', '') FOR f IN fields] AS header
    FROM records WHERE recno = CASE folder WHEN 'snapshot' THEN 2 ELSE 1 END),
faults AS (
    SELECT filepath, split_part(filepath, '/', 1) AS folder, coalesce(header, []) AS given,
        list_sort(list_distinct([n FOR n IN given IF NOT list_contains(CASE folder WHEN 'r7'
            THEN {string_list_sql(R7.columns)} ELSE {string_list_sql(QID.columns)} END, n)]))
            AS unknown_columns,
        list_sort(list_distinct([n FOR n IN given IF len([m FOR m IN given IF m = n]) > 1]))
            AS repeated_columns,
        list_sort([n FOR n IN CASE folder WHEN 'r7' THEN {string_list_sql(R7.date_columns)}
            WHEN 'qid' THEN {string_list_sql(QID.date_columns)} ELSE [] END
            IF NOT list_contains(given, n)]) AS absent_dates,
        len(unknown_columns) + len(repeated_columns) + len(absent_dates) = 0 AS valid
    FROM (SELECT DISTINCT filepath FROM csv_lines) LEFT JOIN headers USING (filepath)),
body AS (
    SELECT records.*, header, valid, len(fields) > len(header) AS overlong
    FROM records JOIN headers USING (filepath) JOIN faults USING (filepath)
    WHERE recno > header_recno),
data_rows AS (SELECT * FROM body WHERE NOT overlong)"""

# Archive rows with an IP from completed, dated loads; each host's scans; open findings per scan.
SCANNED_CTE = """scanned AS (
    SELECT a.*, l.scandate FROM qid_archive a JOIN load_ledger l USING (loadid)
    WHERE a.ip <> '' AND l.status = 'C' AND l.scandate IS NOT NULL),
scans AS (
    SELECT *, lag(scandate) OVER w AS previous_scandate, lead(scandate) OVER w AS next_scandate
    FROM (SELECT DISTINCT ip, scandate FROM scanned)
    WINDOW w AS (PARTITION BY ip ORDER BY scandate)),
open_in_scan AS (
    SELECT ip, scandate, qid, max(severity) AS severity FROM scanned
    WHERE qid IS NOT NULL AND vulnstatus IS DISTINCT FROM 'Fixed' GROUP BY ALL)"""

# Each host's rows from its latest load (highest load ID), and the open findings among them.
LATEST_CTE = """latest AS (
    SELECT * FROM qid_archive WHERE ip <> '' QUALIFY loadid = max(loadid) OVER (PARTITION BY ip)),
open_rows AS (SELECT * FROM latest WHERE qid IS NOT NULL AND vulnstatus IS DISTINCT FROM 'Fixed')"""
