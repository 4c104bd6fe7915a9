"""Test analytics with no SQL equivalent against brute-force references or exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import hll_sketch_estimate, lit

from scanlake import QID, R7, schemas
from scanlake.analytics import anomalies, check_matching, patching, similarity
from scanlake.analytics.estimates import (
    COVERAGE_SUMMARY_COLUMNS,
    estimate_hosts_per_vuln,
    update_load_summaries,
)
from scanlake.queries import estimates, findings, relations
from scanlake.queries.sql_fragments import LATEST_CTE, SCANNED_CTE, extract_cve_ids_sql
from scanlake.sources.dataset import Dataset
from scanlake.sources.tables import Table
from tests.reports import JANUARY, LATER_RUN, RUN
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    write_dataset,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    if request.param == "sample":
        return get_data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def make_archive_rows(qids_by_host):
    return [{"ip": ip, "qid": qid} for ip, qids in qids_by_host.items() for qid in qids]


def reference_greedy_cover(items):
    plan = []
    while len(plan) < 20 and (
        gains := Counter(name for item in items for name in item)
    ):
        best = min(gains, key=lambda name: (-gains[name], name))
        items = [item for item in items if best not in item]
        plan.append((len(plan) + 1, best, gains[best], len(items)))
    return plan


def test_patch_plan_matches_greedy_set_cover(spark, folder):
    sql = f"WITH {LATEST_CTE} SELECT string_agg(vendorreference) FROM open_rows GROUP BY ip, qid"
    advisory_lists = [
        text or "" for text, in connect_duckdb(folder).sql(sql).fetchall()
    ]
    items = [
        {name.strip(" ") for name in text.split(",")} - {""} for text in advisory_lists
    ]
    assert collect_sorted_rows(
        findings.patch_plan(spark, folder)
    ) == reference_greedy_cover(items)


def test_patch_plan_is_exact_when_advisories_overlap_heavily(spark):
    rng = Random(4)
    items = [
        {f"SA-{n}" for n in rng.sample(range(60), rng.randrange(6))} for _ in range(400)
    ]
    rows = [
        {"ip": "h", "qid": qid, "loadid": 1, "vendorreference": ",".join(item)}
        for qid, item in enumerate(items)
    ]
    plan = patching.build_patch_plan(create_df(spark, QID.finding_columns, rows))
    assert collect_sorted_rows(plan) == reference_greedy_cover(items)


def assert_finds_peers(result_df, qids_by_host):
    def jaccard(a, b):
        return len(a & b) / len(a | b)

    host_counts = Counter(qids_by_host.values())
    similar_sets = {
        qids
        for a, b in combinations(sorted(host_counts, key=len), 2)
        if 5 * len(a) >= 4 * len(b) and jaccard(a, b) >= 0.8
        for qids in (a, b)
    }
    exact_match_ips = {ip for ip, qids in qids_by_host.items() if host_counts[qids] > 1}
    near_match_ips = {
        ip for ip, qids in qids_by_host.items() if qids in similar_sets
    } - exact_match_ips
    rows = result_df.collect()
    for ip, peer, score in rows:
        assert (
            ip != peer and score == jaccard(qids_by_host[ip], qids_by_host[peer]) >= 0.8
        )
    matched_ips = {row.ip for row in rows}
    assert len(matched_ips) == len(rows) and exact_match_ips <= matched_ips
    assert near_match_ips <= matched_ips


def test_finds_similar_hosts(spark, folder):
    sql = "SELECT ip, list(qid) FROM qid_archive WHERE ip <> '' AND qid IS NOT NULL GROUP BY ip"
    qids_by_host = {
        ip: frozenset(qids) for ip, qids in connect_duckdb(folder).sql(sql).fetchall()
    }
    assert_finds_peers(relations.similar_hosts(spark, folder), qids_by_host)


def test_finds_similar_hosts_among_many_near_misses(spark):
    rng = Random(5)
    qids_by_host = {}
    for pair in range(300):
        base_qids = set(rng.sample(range(30), 22)) | {1000 + pair, 2000 + pair}
        for host in "ab":
            qids_by_host[f"{pair}{host}"] = frozenset(
                base_qids | set(rng.sample(range(100, 400), 3))
            )
    archive = create_df(spark, QID.finding_columns, make_archive_rows(qids_by_host))
    assert_finds_peers(similarity.find_similar_hosts(archive), qids_by_host)


@pytest.mark.parametrize("pairs", [100, 3000])
def test_finds_similar_hosts_when_all_share_a_base_image(spark, pairs):
    qids_by_host = {
        f"h{host}": frozenset(
            [
                *range(40),
                100 + host // 2,
                10_000 + host // 2,
                *range(-5 * host - 5, -5 * host),
            ]
        )
        for host in range(2 * pairs)
    }
    columns = {"ip": "string", "qid": "bigint"}
    result_df = similarity.find_similar_hosts(
        create_df(spark, columns, make_archive_rows(qids_by_host))
    )
    assert collect_sorted_rows(result_df) == sorted(
        (f"h{n}", f"h{n ^ 1}", 42 / 52) for n in range(2 * pairs)
    )


def test_finds_similar_hosts_without_rare_vulnerabilities(spark):
    rng, qids_by_host = Random(8), {}
    for pair in range(400):
        shared_qids = [*range(10), *rng.sample(range(10, 60), 18)]
        qids_by_host |= {
            f"{pair}a": frozenset(shared_qids[:-2]),
            f"{pair}b": frozenset(shared_qids[3:]),
        }
    archive = create_df(spark, QID.finding_columns, make_archive_rows(qids_by_host))
    assert_finds_peers(similarity.find_similar_hosts(archive), qids_by_host)


def test_finds_all_similar_hosts_when_every_qid_is_frequent(spark):
    rng, qids_by_host = Random(9), {}
    for pair in range(1500):
        sampled_qids = rng.sample(range(100, 400), 21)
        qids_by_host[f"{pair}a"] = frozenset([*range(60), *sampled_qids[:13]])
        qids_by_host[f"{pair}b"] = frozenset([*range(60), *sampled_qids[8:]])
    assert (
        min(Counter(qid for qids in qids_by_host.values() for qid in qids).values())
        > 80
    )
    archive = create_df(
        spark, {"ip": "string", "qid": "bigint"}, make_archive_rows(qids_by_host)
    )
    rows = similarity.find_similar_hosts(archive).collect()
    assert len(rows) == len({row.ip for row in rows}) == len(qids_by_host)
    for ip, peer, score in rows:
        assert ip != peer
        assert (
            score
            == len(qids_by_host[ip] & qids_by_host[peer])
            / len(qids_by_host[ip] | qids_by_host[peer])
            >= 0.8
        )


def test_bucket_splitting_keeps_all_similar_pairs_as_candidates(spark):
    rng, qid_sets = Random(10), set()
    for _ in range(1200):
        sampled_qids = rng.sample(range(36), rng.randrange(10, 16))
        qid_sets |= {
            frozenset(sampled_qids[rng.randrange(3) :]),
            frozenset(sampled_qids[:-1]),
        }
    rows = [(str(n), n % 4 > 0, sorted(qids)) for n, qids in enumerate(qid_sets)]
    ordered_df = spark.createDataFrame(
        rows, "ip string, seeking boolean, qids array<bigint>"
    )
    buckets_df = similarity._split_oversized_buckets(
        similarity._build_initial_buckets(ordered_df), ordered_df
    )
    assert not buckets_df.filter("parent_pairs > 0").isEmpty()
    similar_pairs = {
        (str(probe), str(peer))
        for (m, a), (n, b) in combinations(enumerate(qid_sets), 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
        for probe, peer in [(m, n), (n, m)]
        if probe % 4
    }
    expected_df = create_df(
        spark, {"ip": "string", "peer": "string"}, list(similar_pairs)
    )
    assert (
        similar_pairs
        and expected_df.subtract(
            similarity._generate_candidate_pairs(buckets_df)
        ).isEmpty()
    )


def test_cooccurrence_handles_hosts_with_many_vulnerabilities(spark, tmp_path):
    rng = Random(6)
    qids_by_host = {
        f"h{n}": rng.sample(range(400), 300 if n < 8 else 9) for n in range(60)
    }
    folder = write_dataset(tmp_path, qid_archive=make_archive_rows(qids_by_host))
    pairs_df = relations.vuln_cooccurrence(spark, folder)
    assert_matches_sql(pairs_df, relations.COOCCURRENCE_SQL, folder)


def test_host_estimates_are_within_tolerance(spark, folder):
    sql = """SELECT qid, count(*), count(DISTINCT nullif(ip, '')) FROM qid_archive
        WHERE qid IS NOT NULL GROUP BY qid ORDER BY qid"""
    exact = connect_duckdb(folder).sql(sql).fetchall()
    estimated = collect_sorted_rows(estimates.approx_hosts_per_vuln(spark, folder))
    for (*actual, approx_hosts), (*expected, exact_hosts) in zip(
        estimated, exact, strict=True
    ):
        assert actual == expected and abs(approx_hosts - exact_hosts) <= max(
            0.05 * exact_hosts, 1
        )


def test_large_host_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "string(id) AS ip", "1 AS qid"
    )
    baseline = estimate_hosts_per_vuln(df).first().hosts
    assert (
        baseline == estimate_hosts_per_vuln(df.union(df).repartition(5)).first().hosts
    )
    assert baseline == pytest.approx(100_000, rel=0.03)


def test_rolling_coverage_is_within_tolerance(spark, folder):
    sql = f"""WITH {SCANNED_CTE}
        SELECT d.scandate, count(DISTINCT loadid), count(DISTINCT ip),
            count(DISTINCT (ip, qid)) FILTER (qid IS NOT NULL)
        FROM (SELECT DISTINCT scandate FROM scanned) d
        JOIN scanned s ON s.scandate > d.scandate - INTERVAL 28 DAY AND s.scandate <= d.scandate
        GROUP BY ALL ORDER BY ALL"""
    estimated = collect_sorted_rows(estimates.approx_rolling_coverage(spark, folder))
    for actual, exact in zip(
        estimated, connect_duckdb(folder).sql(sql).fetchall(), strict=True
    ):
        assert actual[:2] == exact[:2] and actual[2:] == pytest.approx(
            exact[2:], rel=0.05, abs=2
        )


def test_summaries_are_computed_only_for_new_and_reloaded_loads(spark, tmp_path):
    table = Table(spark, str(tmp_path), COVERAGE_SUMMARY_COLUMNS)

    def update_and_get_host_counts(rundates, num_hosts):
        loads = [
            (loadid, "f", rundate, JANUARY, "C") for loadid, rundate in rundates.items()
        ]
        rows = [
            {"ip": str(n), "loadid": loadid}
            for loadid in rundates
            for n in range(num_hosts)
        ]
        archive = create_df(spark, QID.finding_columns, rows)
        summaries = update_load_summaries(
            table, archive, create_df(spark, schemas.LEDGER, loads)
        )
        return dict(summaries.select("loadid", hll_sketch_estimate("hosts")).collect())

    assert update_and_get_host_counts({1: RUN, 2: RUN}, num_hosts=3) == {1: 3, 2: 3}
    assert update_and_get_host_counts({1: RUN, 2: LATER_RUN, 3: RUN}, num_hosts=5) == {
        1: 3,
        2: 5,
        3: 5,
    }


def test_age_quantiles_are_within_rank_error(spark, folder):
    sql = """SELECT loadid, severity, list_sort(list(floor(epoch(lastdetected - firstdetected))))
        FROM qid_archive WHERE lastdetected >= firstdetected GROUP BY ALL"""
    ages_by_group = {
        row[:2]: row[2] for row in connect_duckdb(folder).sql(sql).fetchall()
    }
    for loadid, severity, count, *values in estimates.approx_age_quantiles(
        spark, folder
    ).collect():
        ages = ages_by_group.pop((loadid, severity))
        assert count == len(ages) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            assert value in ages[min_rank - 1 : math.ceil((quantile + 0.01) * count)]
    assert not ages_by_group


def test_frequent_keys_occur_in_at_least_one_percent_of_rows(spark, folder):
    rows = (
        connect_duckdb(folder).sql("SELECT ip, qid::TEXT FROM qid_archive").fetchall()
    )
    counts = Counter(key for row in rows for key in zip(("ip", "qid"), row) if key[1])
    expected = sorted(
        (*key, count) for key, count in counts.items() if count * 100 >= len(rows)
    )
    assert collect_sorted_rows(estimates.frequent_keys(spark, folder)) == expected


def test_flags_only_scan_changes_not_shared_by_peers(spark):
    def make_findings(host, week):
        baseline_qids = range(host * 10, host * 10 + 6)
        if host == 0 and week == 4:
            return [(None, None)]
        if host == 1 and week >= 3:
            return [(qid + 5000, "New") for qid in baseline_qids]
        if host == 2 and week >= 4:
            return [(qid, "Fixed") for qid in baseline_qids]
        has_extra_qids = week >= 5 and host == 3 or week >= 2 and host >= 20
        return [
            (qid, "Active")
            for qid in [*baseline_qids, *(range(9000, 9008) if has_extra_qids else [])]
        ]

    weeks = [JANUARY + timedelta(weeks=week) for week in range(7)]
    rows = [
        {"ip": f"h{host}", "os": "B" if host >= 20 else "A", "loadid": week}
        | {"qid": qid, "vulnstatus": status}
        for host in range(30)
        for week in range(len(weeks))
        for qid, status in make_findings(host, week)
    ]
    ledger = create_df(
        spark, schemas.LEDGER, [(n, "f", RUN, day, "C") for n, day in enumerate(weeks)]
    )
    anomalies_df = anomalies.detect_anomalous_host_scans(
        create_df(spark, QID.finding_columns, rows), ledger
    )
    assert collect_sorted_rows(anomalies_df, "ip", "scandate", "verdict") == [
        ("h0", weeks[4], "FINDINGS_LOST"),
        ("h1", weeks[3], "FINDINGS_REPLACED"),
        ("h3", weeks[5], "FINDINGS_GAINED"),
    ]


def test_flags_hosts_with_few_findings_and_scales_score_by_peer_count(spark):
    # Hosts in OS groups of size 1-7 lose both findings in the same scan; the others are unchanged.
    hosts = [
        (f"{size}-{n}", str(size)) for size in (*range(1, 8), 100) for n in range(size)
    ]
    rows = [
        {
            "ip": ip,
            "os": os,
            "loadid": week,
            "qid": None if week == 3 and os != "100" else qid,
        }
        for ip, os in hosts
        for week in range(4)
        for qid in (1, 2)
    ]
    loads = [
        (week, "f", RUN, JANUARY + timedelta(weeks=week), "C") for week in range(4)
    ]
    archive = create_df(spark, QID.finding_columns, rows)
    ledger = create_df(spark, schemas.LEDGER, loads)
    anomalies_df = anomalies.detect_anomalous_host_scans(archive, ledger, threshold=1)
    scores = [
        score
        for _, score in collect_sorted_rows(
            anomalies_df.select("os", "peer_score").distinct()
        )
    ]
    assert scores == pytest.approx(
        [20 / 3 * 2 / (num_peers + 2) for num_peers in range(7)]
    )


def test_host_overlap_compensates_for_low_text_similarity(spark):
    titles = {1: "alpha beta gamma delta", 2: "omega kappa"}
    qid_rows = [
        {"ip": f"h{qid}", "qid": qid, "title": title} for qid, title in titles.items()
    ]
    r7_rows = [
        {
            "assetipaddress": "h1",
            "rapidid": "weak",
            "vulnerabilitytitle": "alpha omega",
        },
        {
            "assetipaddress": "h9",
            "rapidid": "far",
            "vulnerabilitytitle": "beta gamma delta kappa",
        },
    ]
    matches = check_matching.match_checks(
        create_df(spark, QID.columns, qid_rows), create_df(spark, R7.columns, r7_rows)
    )
    weak_match = matches.filter("rapidid = 'weak'").first()
    assert (weak_match.qid, weak_match.text_similarity, weak_match.host_overlap) == (
        1,
        pytest.approx(8**-0.5),
        1,
    )


def test_matches_checks_with_public_ids_held_out(spark):
    dataset = Dataset(spark, get_data_dir("sf0.01"))
    sql = f"""SELECT DISTINCT rapidid, qid
        FROM (SELECT DISTINCT qid, unnest({extract_cve_ids_sql("cveid")}) AS cve FROM qid_reports)
        JOIN (SELECT DISTINCT rapidid, unnest({extract_cve_ids_sql("vulnerabilityreference")}) AS cve
            FROM r7_reports) USING (cve)
        WHERE rapidid <> '' AND qid IS NOT NULL"""
    expected_qids = defaultdict(set)
    for rapidid, qid in connect_duckdb(dataset.folder).sql(sql).fetchall():
        expected_qids[rapidid].add(qid)
    matches = check_matching.match_checks(
        dataset.reports(QID).withColumns(
            {"cveid": lit(""), "vendorreference": lit("")}
        ),
        dataset.reports(R7).withColumn("vulnerabilityreference", lit("")),
    )
    qid_by_rapidid = dict(matches.select("rapidid", "qid").collect())
    num_correct = sum(
        qid_by_rapidid[rapidid] in qids for rapidid, qids in expected_qids.items()
    )
    assert len(expected_qids) > 100 and num_correct >= 0.85 * len(expected_qids)


@pytest.mark.parametrize(
    "query", [findings.unusual_host_scans, relations.match_scanner_checks]
)
def test_scoring_queries_handle_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    assert query(spark, empty_dir).isEmpty()
    result = query(spark, awkward_dir)
    assert result.count() == result.select(result.columns[:2]).distinct().count()
