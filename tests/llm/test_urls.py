import re

import pytest
from pyspark.sql.functions import col

from scanlake.llm.bloom import BlockedBloomFilter
from scanlake.llm.urls import ALLOW, BLOCK, SiteRule, classify_urls, parse_urls
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

# All URLs in this module are synthetic.
RULES = [
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(ALLOW, "org", "/fr/"),
]


def create_pages_df(spark, urls):
    return create_df(spark, {"page_id": "bigint", "url": "string"}, enumerate(urls))


def test_parses_host_path_and_canonical_url(spark):
    expected = {
        "HTTP://WWW.A.test:80//X/?b=2&utm_x=1&a=1#f": (
            "www.a.test:80",
            "//X/",
            "a.test/X?a=1&b=2",
        ),
        "https://me@É.Test.?gclid=1": ("me@É.test.", "", "É.test"),
        "x://a.test#p/q?r": ("a.test", "", "a.test"),
        "?u=http://a.test/b://c\nd": ("a.test", "/b://c\nd", "a.test/b:/c\nd"),
        "file:///etc": ("", "/etc", None),
        "a.test/x": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    parsed_df = parse_urls(create_pages_df(spark, expected), "page_id")
    assert [row[1:] for row in collect_sorted_rows(parsed_df)] == list(
        expected.values()
    )


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "http://a.example.net/en/1": ("example.net/en/", ALLOW),
        "http://EXAMPLE.net/en/": ("example.net/en/", ALLOW),
        "http://badexample.net/en/1": ("net/", BLOCK),
        "http://example.net/EN/1": ("net/", BLOCK),
        "http://example.net": (None, ALLOW),
        "http://internet/": (None, ALLOW),
        "http://www.example.org/bad/#top": (None, BLOCK),
        "http://example.org/bad/more": (None, ALLOW),
        "http://example.org/" + "long/" * 100_000: (None, ALLOW),
        None: (None, ALLOW),
    }
    blocklist = [
        "https://example.org/bad",
        "http://example.org/bad/",
        "x://a.example.net/en/1",
        None,
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, expected))
    classified_df = classify_urls(
        pages_df.union(pages_df),
        with_conflicting_columns(create_pages_df(spark, blocklist)),
        RULES,
    )
    expected_rows = [(n, *outcome) for n, outcome in enumerate(expected.values())]
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == sorted(
        expected_rows * 2
    )
    assert not re.search(
        "Eval|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [SiteRule(BLOCK, "a.test", "/"), SiteRule(ALLOW, "test", "/en")]
    urls = ["http://a.test/en"]
    for first, second in (rules, rules[::-1]):
        classified_df = classify_urls(
            create_pages_df(spark, urls), create_pages_df(spark, []), [first, second]
        )
        assert collect_sorted_rows(classified_df, "rule", "verdict") == [
            (first.name, first.verdict)
        ]


def test_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"http://site.test/{n}" for n in range(3000)]
    classified_df = classify_urls(
        create_pages_df(spark, urls),
        create_pages_df(spark, urls[::3]),
        bits_per_url=0.01,
    )
    assert classified_df.count() == 3000
    assert collect_sorted_rows(
        classified_df.where("verdict = 'block'"), "page_id"
    ) == list(zip(range(0, 3000, 3)))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000)
    probed_df = BlockedBloomFilter.of(keys_df.where("id < 10000"), "id").probe(
        keys_df, "id", "possible"
    )
    positive_counts = dict(
        probed_df.where("possible").groupBy(col("id") < 10_000).count().collect()
    )
    assert positive_counts[True] == 10_000 and positive_counts.get(False, 0) < 150


def test_empty_inputs(spark):
    empty_df = create_pages_df(spark, [])
    one_row_df = create_pages_df(spark, ["http://a.test/"])
    assert classify_urls(empty_df, one_row_df, RULES).collect() == []
    assert collect_sorted_rows(classify_urls(one_row_df, empty_df), "verdict") == [
        (ALLOW,)
    ]


def test_rejects_invalid_rule():
    with pytest.raises(ValueError, match="A rule needs"):
        SiteRule("deny", "example.net")
