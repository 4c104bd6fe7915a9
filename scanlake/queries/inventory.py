"""Queries over the database inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.analytics import exposure
from scanlake.operators.inventory import find_conflicts
from scanlake.plans import inventory
from scanlake.queries.sql_fragments import ascii_lower_sql, sorted_list_sql
from scanlake.scratch import scratch_path
from scanlake.sources.dataset import Dataset

_FILLED_CTE = "filled AS (SELECT coalesce(COLUMNS(*), '') FROM db_inventory)"


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an indented report of environments, hosts and databases; return one row per line."""
    inventory_df = Dataset(spark, data_dir)["db_inventory"]
    return inventory.write_report(
        spark, inventory_df, scratch_path(spark, "inventory_report")
    )


REPORT_LINES_SQL = f"""
WITH {_FILLED_CTE},
entries AS (
    SELECT 0 AS position, ['----', 'all:', chr(9) || 'children:'] AS lines
    UNION ALL SELECT position,
        if(position = min(position) OVER (PARTITION BY env), [repeat(chr(9), 2) || env || ':'], [])
        || if(position = min(position) OVER (PARTITION BY env, hostname),
            [repeat(chr(9), 3) || 'hosts:', repeat(chr(9), 4) || hostname || ':',
                repeat(chr(9), 5) || 'databases:'], [])
        || [repeat(chr(9), 6) || '-sid:' || repeat(' ', 30 - length(sid)) || sid]
    FROM (SELECT *, row_number() OVER (ORDER BY env, hostname, sid) AS position FROM filled))
SELECT row_number() OVER (ORDER BY position, part) AS lineno, line
FROM (SELECT position, generate_subscripts(lines, 1) AS part, unnest(lines) AS line FROM entries)
"""


def inventory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hierarchy as JSON and return one row per host with its ranks and databases."""
    inventory_df = Dataset(spark, data_dir)["db_inventory"]
    return inventory.write_tree(
        spark, inventory_df, scratch_path(spark, "inventory_tree")
    )


NESTED_HOSTS_SQL = f"""
WITH {_FILLED_CTE}
SELECT env, hostname, dense_rank() OVER (ORDER BY env) AS env_position,
    rank() OVER (PARTITION BY env ORDER BY hostname) AS host_position,
    list(sid ORDER BY sid) AS sids
FROM filled GROUP BY env, hostname
"""


def inventory_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inventory as sorted CSV and return its rows with their sort positions."""
    inventory_df = Dataset(spark, data_dir)["db_inventory"]
    return inventory.write_sorted(
        spark, inventory_df, scratch_path(spark, "inventory_sorted")
    )


SORTED_INVENTORY_SQL = f"""
WITH {_FILLED_CTE}
SELECT row_number() OVER (ORDER BY env, hostname, sid) AS position, * FROM filled
"""


def inventory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts that are listed in multiple environments or have duplicate databases."""
    return find_conflicts(Dataset(spark, data_dir)["db_inventory"])


CONFLICTS_SQL = f"""
WITH {_FILLED_CTE}
SELECT hostname, {sorted_list_sql("env", "true")} AS envs,
    {sorted_list_sql("sid", "sid <> '' AND copies > 1")} AS repeated_sids, count(*) AS row_count
FROM (SELECT *, count(*) OVER (PARTITION BY hostname, sid) AS copies FROM filled)
WHERE hostname <> '' GROUP BY hostname HAVING len(envs) > 1 OR len(repeated_sids) > 0
"""


def database_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open vulnerabilities per database host, including hosts never scanned."""
    dataset = Dataset(spark, data_dir)
    return exposure.compute_database_exposure(
        dataset["db_inventory"], dataset["qid_archive"]
    )


DATABASE_EXPOSURE_SQL = f"""
WITH {_FILLED_CTE},
latest AS (
    SELECT *, qid IS NOT NULL AND vulnstatus IS DISTINCT FROM 'Fixed' AS is_open
    FROM (SELECT *, {ascii_lower_sql("trim(split_part(dns, '.', 1), ' ')")} AS label FROM qid_archive)
    WHERE label <> '' QUALIFY loadid = max(loadid) OVER (PARTITION BY label))
SELECT env, hostname, count(DISTINCT nullif(sid, '')) AS databases, max(loadid) AS loadid,
    count(DISTINCT qid) FILTER (is_open) AS open_vulns,
    max(severity) FILTER (is_open) AS max_severity
FROM filled LEFT JOIN latest ON label = {ascii_lower_sql("trim(split_part(hostname, '.', 1), ' ')")}
GROUP BY env, hostname
"""
