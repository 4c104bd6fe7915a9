"""Master tables that record hosts and vulnerabilities as they were first reported.

A row is inserted with status New, and the next load promotes it to Reported. Multiple loads are
merged in a single pass, with the same result as merging them sequentially in ``turn`` order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from scanlake.functions.text import cast_to_string, blanks_to_null
from scanlake.layouts import Master

STATUS_NEW = "New"
STATUS_REPORTED = "Reported"
JOIN_KEY_COLUMN = "_key_text"


def to_join_key(key: str) -> Column:
    """Cast a key to string, mapping null to '' because a null-safe join cannot use bucketing."""
    return cast_to_string(key).alias(JOIN_KEY_COLUMN)


def filter_unregistered(
    rows: DataFrame, existing: DataFrame, master: Master
) -> DataFrame:
    """Return the rows whose key is not in the master table. Missing keys match each other.

    ``existing`` is either the master data or, to avoid shuffling it, its table's ``keys()``.
    """
    if not master.registers_missing_key:
        rows = rows.filter(col(master.key).isNotNull())
    if JOIN_KEY_COLUMN not in existing.columns:
        existing = existing.select(to_join_key(master.key)).distinct()
    return rows.join(
        existing, cast_to_string(master.key) == col(JOIN_KEY_COLUMN), "left_anti"
    )


def get_first_seen_rows(
    findings: DataFrame, existing: DataFrame, master: Master
) -> DataFrame:
    """Return the attributes of each unregistered key from the first ``turn`` that contains it.

    A key yields one row per distinct combination of attributes in that turn, so master table keys
    are not unique. Findings are deduplicated on these combinations before joining to the master.
    """
    deduplicated = (
        blanks_to_null(findings.select(*master.report_columns, "turn"))
        .groupBy(*master.report_columns)
        .agg(F.min("turn").alias("turn"))
    )
    rank = F.rank().over(Window.partitionBy(cast_to_string(master.key)).orderBy("turn"))
    unregistered = filter_unregistered(deduplicated, existing, master)
    return unregistered.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def new_rows(
    findings: DataFrame, existing: DataFrame, master: Master, loads: DataFrame
) -> DataFrame:
    """Return the rows that ``findings`` add to a master table, with metadata from ``loads``.

    ``loads`` maps each ``loadid`` to its ``turn``.
    """
    findings_with_turn = findings.join(loads.select("loadid", "turn"), "loadid")
    inserts = get_first_seen_rows(findings_with_turn, existing, master).join(
        loads, "turn"
    )
    return inserts.drop("turn").withColumn("status", lit(STATUS_NEW))


def promote_new_rows(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Mark New rows from the given ledger ``loads`` as Reported and set their load's scan date."""
    scan_dates = loads.select(
        col("loadid").alias("_load"), col("scandate").alias("_scandate")
    )
    should_promote = (col("status") == STATUS_NEW) & col("_load").isNotNull()
    updates = {
        "status": when(should_promote, STATUS_REPORTED).otherwise(col("status")),
        "scandate": when(should_promote, col("_scandate")).otherwise(col("scandate")),
    }
    joined = rows.join(scan_dates, col("loadid") == col("_load"), "left")
    return joined.withColumns(updates).select(*rows.columns)


def merge_loads(
    existing: DataFrame,
    inserts: DataFrame,
    ledger: DataFrame,
    run: DataFrame,
    turns: Sequence[int],
) -> DataFrame:
    """Merge the loads in ``turns`` into a master table, promoting rows and appending new ones.

    ``run`` has ``loadid``, ``turn``, ``scandate``, ``is_reload`` and ``prevscandate`` for the loads
    of all layouts. Each load promotes the rows of all other loads, so rows inserted by the last
    load stay New. Existing rows of a load with a pending reload get its previous scan date.
    """
    existing = blanks_to_null(existing)
    if not turns:
        return existing
    turn = col("turn")
    loads = ledger.join(
        run.select("loadid", "turn", "is_reload", "prevscandate"), "loadid", "left"
    )
    has_later_load = isnull(turn) | (turn < max(turns))
    is_reload_pending = col("is_reload") & (turn > min(turns))
    loads_to_promote = loads.filter(has_later_load | is_reload_pending).withColumn(
        "scandate",
        when(is_reload_pending, col("prevscandate")).otherwise(col("scandate")),
    )
    inserts = promote_new_rows(
        existing.limit(0).unionByName(inserts, True), run.filter(has_later_load)
    )
    return promote_new_rows(existing, loads_to_promote).unionByName(inserts)
