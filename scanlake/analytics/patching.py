"""Prioritize vendor advisories using a greedy set cover of the open vulnerabilities."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    collect_set,
    desc,
    explode,
    explode_outer,
    lit,
    sort_array,
)

from scanlake.functions.text import list_items
from scanlake.operators.findings import get_open_findings
from scanlake.scratch import checkpoint

SHORTLIST_SIZE = 16
"""Advisories evaluated per pass. Their overlap counts take at most 2 ** SHORTLIST_SIZE rows."""

_PLAN_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "advisory": pa.string(),
        "closed": pa.int64(),
        "remaining": pa.int64(),
    }
)


def build_patch_plan(archive: DataFrame, max_steps: int = 20) -> DataFrame:
    """Repeatedly select the advisory that closes the most remaining (host, vulnerability) pairs.

    Pairs are pre-aggregated by their set of advisories, so the cost of later passes does not
    depend on the number of hosts.
    """
    advisory_sets = checkpoint(
        get_open_findings(archive, "vendorreference")
        .select(
            "ip", "qid", explode_outer(list_items("vendorreference")).alias("advisory")
        )
        .groupBy("ip", "qid")
        .agg(sort_array(collect_set("advisory")).alias("advisories"))
        .groupBy("advisories")
        .agg(F.count("*").alias("items"))
    )
    remaining = advisory_sets.agg(F.sum("items")).first()[0]
    plan = []
    for step, (advisory, closed) in enumerate(
        islice(_select_advisories_greedily(advisory_sets), max_steps), start=1
    ):
        remaining -= closed
        plan.append(dict(zip(_PLAN_SCHEMA.names, (step, advisory, closed, remaining))))
    return archive.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan, _PLAN_SCHEMA)
    )


def _select_advisories_greedily(advisory_sets: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield (advisory, marginal gain) pairs in greedy selection order.

    Each pass ranks all advisories and collects overlap counts for the top few. Marginal gains never
    increase, so the best shortlisted advisory is the next greedy choice as long as it outranks the
    best one outside the shortlist. One pass therefore usually yields several steps.
    """
    while True:
        ranking = (
            advisory_sets.select(explode("advisories").alias("advisory"), "items")
            .groupBy("advisory")
            .agg(F.sum("items").alias("gain"))
            .orderBy(desc("gain"), "advisory")
            .take(SHORTLIST_SIZE + 1)
        )
        if not ranking:
            return
        shortlist = lit([advisory for advisory, _ in ranking[:SHORTLIST_SIZE]])
        shortlisted = array_intersect(shortlist, "advisories")
        overlaps = advisory_sets.groupBy(shortlisted).agg(F.sum("items")).collect()
        selected = []
        while gains := _compute_marginal_gains(overlaps):
            best = min(gains.items(), key=_candidate_sort_key)
            if any(
                _candidate_sort_key(other) < _candidate_sort_key(best)
                for other in ranking[SHORTLIST_SIZE:]
            ):
                break
            yield best
            selected.append(best[0])
            overlaps = [
                (advisories, count)
                for advisories, count in overlaps
                if best[0] not in advisories
            ]
        advisory_sets = advisory_sets.filter(
            ~arrays_overlap("advisories", lit(selected))
        )


def _compute_marginal_gains(overlaps: list[tuple[list[str], int]]) -> Counter[str]:
    gains: Counter[str] = Counter()
    for advisories, count in overlaps:
        gains.update(dict.fromkeys(advisories, count))
    return gains


def _candidate_sort_key(candidate: tuple[str, int]) -> tuple[int, str]:
    advisory, gain = candidate
    return -gain, advisory
