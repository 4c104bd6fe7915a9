"""Classify URLs with a few site rules and a blocklist of any size, using DataFrame functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from scanlake.llm.bloom import BlockedBloomFilter
from scanlake.operators.frames import salted_join
from scanlake.scratch import materialize

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid)(=|$)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"A rule needs '{ALLOW}' or '{BLOCK}' and a lower-case host: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_urls(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` followed by the ``host``, ``path`` and ``canonical_url`` of ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
    Canonicalization removes the scheme, user info, default port, ``www.``, repeated and trailing
    slashes, tracking parameters and fragment, and sorts the remaining parameters. If the URL is
    null or lacks ``://``, host and path are empty. If the host is empty, the canonical URL is null.
    """
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parts_df = df.select(
        *keep_cols,
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    normalized_host = regexp_replace("host", r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    normalized_path = regexp_replace("path", r"/(?=/|\z)", "")
    query_params = F.filter(
        split("query", "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    sorted_query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    canonical_url = concat_ws(
        "?", concat(normalized_host, normalized_path), sorted_query
    )
    return parts_df.withColumn(
        "canonical_url", when(col("host") != "", canonical_url)
    ).drop("query")


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) using ``rules`` and the blocklist's ``url`` column.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and
    ``listed``. The longest matching rule applies, with ties going to the earlier rule. If no rule
    matches, a page is blocked if and only if its canonical URL is on the blocklist. Null or
    malformed URLs are therefore allowed, and are ignored in the blocklist. Duplicate blocklist
    entries have no effect, and duplicate pages each produce a row. URLs may be of any length, and
    empty input gives empty output.

    A Bloom filter of the blocklist rules out most pages map-side. Only the candidate matches are
    shuffled, into a salted hash join that removes the false positives.
    """
    entries_df = materialize(
        parse_urls(blocklist_df).select("canonical_url").dropna().distinct(),
        "listed_urls",
    )
    bloom_filter = BlockedBloomFilter.of(entries_df, "canonical_url", bits_per_url)
    probed_df = bloom_filter.probe(
        parse_urls(pages_df, "page_id"), "canonical_url", "listed"
    )
    candidates_df = materialize(
        probed_df.filter("listed").drop("listed"), "possible_hits"
    )
    lookup_df = entries_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified_df = salted_join(
        candidates_df, lookup_df, ["canonical_url"], ["page_id"], "left"
    )
    flagged_df = probed_df.filter("NOT listed").unionByName(
        verified_df.fillna({"listed": False})
    )

    rule_outcomes = (
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    blocklist_outcome = struct(
        lit(None).cast("string").alias("rule"),
        when(col("listed"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
    return flagged_df.withColumn(
        "outcome", coalesce(*rule_outcomes, blocklist_outcome)
    ).select("page_id", "host", "path", "outcome.*", "canonical_url", "listed")
