from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from scanlake import schemas
from scanlake.operators import components, ledger
from scanlake.operators.frames import salted_join
from scanlake.operators.ordering import add_row_numbers, add_running_sums
from scanlake.operators.splitting import assign_chunks
from scanlake.plans import maintenance
from scanlake.session import defaults
from tests.reports import FEBRUARY, JANUARY, LATER_RUN, RUN
from tests.support import create_df, collect_sorted_rows

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_partitions(spark):
    with defaults(spark, NO_COALESCE_CONFIG):
        numbered_df = add_row_numbers(spark.range(1000).orderBy(desc("id")), "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [(999 - n, n + 1) for n in range(1000)]


def test_all_chunks_except_last_reach_row_limit(spark):
    with defaults(spark, NO_COALESCE_CONFIG):
        chunked_df = assign_chunks(
            spark.range(0, 700, 7).repartition(5), ["id"], row_limit=30
        )
    assert collect_sorted_rows(chunked_df) == [
        (7 * n, n, n // 30 + 1, n % 30 + 1) for n in range(100)
    ]
    with pytest.raises(ValueError):
        assign_chunks(spark.range(1), ["id"], row_limit=0)


def test_running_sums_accumulate_across_blocks(spark):
    rng = Random(1)
    amounts = {group: [rng.randrange(5) for _ in range(200)] for group in "ab"}
    rows = [
        (key, n // 7, n, value)
        for key in amounts
        for n, value in enumerate(amounts[key])
    ]
    rng.shuffle(rows)
    df = create_df(
        spark, {"group": "string", "block": "int", "n": "int", "value": "int"}, rows
    )
    summed_df = add_running_sums(df, ["group"], "block", "n", total=col("value"))
    totals = [
        total for _, _, total in collect_sorted_rows(summed_df, "group", "n", "total")
    ]
    assert totals == [*accumulate(amounts["a"]), *accumulate(amounts["b"])]


def test_salted_join_distributes_hot_key_without_broadcast_or_aqe_skew_join(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, nullif(id, 3), -1) AS key"
    )
    lookup_df = spark.range(-1, 10).selectExpr("id AS key", "id * 2 AS value")
    no_broadcast_config = {
        **NO_COALESCE_CONFIG,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with defaults(
        spark, no_broadcast_config | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id()).agg(F.count("value")).collect()
        )
    assert max(count for _, count in partition_counts) < 4000


def test_connected_components_handle_long_chains_and_high_degree_tokens(spark):
    rng = Random(2)
    edges = [(n + step, n) for n in range(150) for step in (0, 1)]
    edges += [(member, 1000) for member in range(1000, 3000)]
    edges += [
        (rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(220)
    ]
    edges += [(9000, None), (9001, None), (0, None)]
    component_by_member = {member: {member} for member, _ in edges}
    first_member_by_token = {}
    for member, token in edges:
        neighbor = (
            member if token is None else first_member_by_token.setdefault(token, member)
        )
        if component_by_member[member] is not component_by_member[neighbor]:
            component_by_member[neighbor] |= component_by_member[member]
            component_by_member.update(
                dict.fromkeys(
                    component_by_member[member], component_by_member[neighbor]
                )
            )

    actual = defaultdict(set)
    for row in components.find_connected_components(
        create_df(spark, {"member": "int", "token": "int"}, edges)
    ).collect():
        actual[row.group].add(row.member)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, component_by_member.values())
    )


def test_register_files_upserts_only_accepted_files(spark, warehouse):
    row_to_reload = (3, "done.csv", RUN, JANUARY, "C", "FL", 70, None, None, None)
    unchanged_row = (8, "kept.csv", RUN, JANUARY, "C", "FL", 90, JANUARY, 5, "C")
    warehouse.ledger.replace(
        create_df(spark, schemas.LEDGER, [row_to_reload, unchanged_row])
    )
    manifest_rows = [
        (name, "/drop", "qid", FEBRUARY, LATER_RUN, reload)
        for name, reload in [("done.csv", True), ("kept.csv", None), ("Done.csv", True)]
    ]
    maintenance.register_files(
        warehouse, create_df(spark, schemas.MANIFEST, manifest_rows)
    )
    assert collect_sorted_rows(warehouse.ledger.read()) == [
        (3, "done.csv", LATER_RUN, FEBRUARY, "R", "RS", 0, RUN, 70, "C"),
        unchanged_row,
        (9, "Done.csv", LATER_RUN, FEBRUARY, "I", "LS", 0, None, None, None),
    ]


def test_load_lookup_falls_back_to_filename_without_id(spark):
    ledger_df = create_df(spark, schemas.LEDGER, [(1, "a.csv"), (2, "b.csv")])
    request_rows = [("a.csv", 0), ("a.csv", 2), ("c.csv", None)]
    requests_df = create_df(
        spark, {"asked_name": "string", "asked_id": "bigint"}, request_rows
    )
    actual = collect_sorted_rows(
        ledger.look_up_loads(ledger_df, requests_df), "asked_name", "asked_id", "loadid"
    )
    assert actual == [("a.csv", 0, 1), ("a.csv", 2, 2), ("c.csv", None, None)]


def test_assigns_sequential_load_ids_to_large_manifest_without_window(spark):
    manifest_rows = [
        (f"scan_{n:04d}.csv", RUN if n % 2 else LATER_RUN, False) for n in range(3000)
    ]
    manifest_df = create_df(
        spark,
        {name: schemas.MANIFEST[name] for name in ("filename", "rundate", "reload")},
        manifest_rows,
    )
    ledger_schema = {
        name: schemas.LEDGER[name]
        for name in ("loadid", "filename", "status", "scandate")
    }
    ledger_df = create_df(spark, ledger_schema, [(40, "scan_0007.csv", "C", JANUARY)])
    with defaults(
        spark, {**NO_COALESCE_CONFIG, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        decisions_df = ledger.admit(manifest_df, ledger_df)
        loadids = dict(collect_sorted_rows(decisions_df, "filename", "loadid"))
    new_files = sorted(
        (rundate, name) for name, rundate, _ in manifest_rows if name != "scan_0007.csv"
    )
    assert loadids == {
        "scan_0007.csv": 0,
        **{name: n for n, (_, name) in enumerate(new_files, 41)},
    }
    assert "Window" not in decisions_df._jdf.queryExecution().executedPlan().toString()
