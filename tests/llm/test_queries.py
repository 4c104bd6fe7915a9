"""Test the built-in queries on sample data against SQL, brute force or held-out labels."""

import hashlib
import html
import math
import re
import struct
import zlib
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, regexp_replace

from scanlake.llm import queries
from scanlake.llm.main_text import extract_main_text
from tests.llm.corpus import get_physical_plan, run_reference_sql
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.llm.test_token_counts import library
from tests.support import get_data_dir, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


def column(folder, table_name, column_name):
    """Read a column into a dict keyed and sorted by the table's ID (its first column)."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


@pytest.fixture(scope="module")
def texts(folder):
    return {
        doc_id: text or ""
        for doc_id, text in column(folder, "documents", "text").items()
    }


def test_simhash_components(spark, folder, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_groups(fingerprints.values(), 4)
    min_id_by_group = {}
    assert collect_sorted_rows(queries.simhash_components(spark, folder)) == [
        (
            doc_id,
            f"{value % 2**64:016x}",
            min_id_by_group.setdefault(groups[value], doc_id),
        )
        for doc_id, value in fingerprints.items()
    ]


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, folder, tmp_path
):
    labels = column(folder, "labels", "quality")
    scores = collect_sorted_rows(queries.quality_scores(spark, folder))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 5 == 0) for n, held_out, *_ in scores
    )
    correct = [
        labels[n] == predicted
        for n, held_out, _, predicted in scores
        if held_out and n in labels
    ]
    assert sum(correct) / len(correct) > 0.93

    flipped_label = expr(
        "IF(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)"
    )
    flipped_df = queries.table(spark, folder, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scores


def test_benchmark_contamination_flags_documents_containing_benchmark_items(
    spark, folder, texts
):
    def normalize(text):
        return "".join(filter(str.isalnum, text.casefold()))

    items = [normalize(item) for item in column(folder, "benchmark", "text").values()]
    expected = [
        (n, any(map(normalize(text).__contains__, items))) for n, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    report_df = queries.benchmark_contamination(spark, folder)
    assert collect_sorted_rows(report_df, "doc_id", "contaminated") == expected


def test_nearest_vectors(spark, folder, tmp_path):
    edge_cases = [
        (0, [0.5, -0.001]),
        (1, [1.0, None]),
        (2, [math.nan, 1.0]),
        (3, [math.inf, 0.0]),
    ]
    edge_cases += [(50, None), (-50, [0.3, 0.3]), (7, [0.3, 0.3])]
    table = spark.createDataFrame(
        edge_cases, "vec_id bigint, embedding array<float>"
    ).toArrow()
    pq.write_table(table, tmp_path / "embeddings.parquet")
    for data_dir in (folder, str(tmp_path)):
        expected = run_reference_sql(
            queries.NEAREST_VECTORS_SQL, data_dir, "embeddings"
        )
        assert collect_sorted_rows(queries.nearest_vectors(spark, data_dir)) == expected


def test_url_verdicts_with_large_non_canonical_blocklist(spark, folder, tmp_path):
    urls = {n: urlsplit(url) for n, url in column(folder, "pages", "url").items()}
    url_keys = {
        n: (
            url.hostname.removeprefix("www.") + url.path.rstrip("/"),
            "&".join(
                param for param in reversed(url.query.split("&")) if "utm_" not in param
            ),
        )
        for n, url in urls.items()
    }
    blocked_keys = {url_keys[n] for n in urls if n % 3 == 0}

    def build_expected_row(n, url):
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in queries.SITE_RULES
            if f".{url.hostname}".endswith(f".{rule.host}")
            and url.path.startswith(rule.path)
        ]
        fallback = None, "block" if url_keys[n] in blocked_keys else "allow"
        outcome = max(matching_rules, key=lambda rule: len(rule[0]), default=fallback)
        return n, url.hostname, url.path, *outcome, url_keys[n] in blocked_keys

    # The blocklist is synthetic test data.
    variants = [
        f"HTTPS://WWW.{host_path}//?utm_medium=mail&{query}#end"
        for host_path, query in blocked_keys
    ]
    filler_df = spark.range(300_000).selectExpr(
        "concat('http://example.org/en/', id) AS url"
    )
    blocklist_df = filler_df.union(create_df(spark, {"url": "string"}, zip(variants)))
    expected = [build_expected_row(n, url) for n, url in urls.items()]
    assert (
        collect_sorted_rows(queries.url_verdicts(spark, folder, blocklist_df))
        == expected
    )

    raw_urls = [
        url
        for n, url in column(folder, "pages", "url").items()
        if url_keys[n] in blocked_keys
    ]
    pq.write_table(pa.table({"url": raw_urls}), tmp_path / "listed.parquet")
    (tmp_path / "pages.parquet").symlink_to(f"{folder}/pages.parquet")
    assert (
        run_reference_sql(queries.URL_VERDICTS_SQL, str(tmp_path), "pages", "listed")
        == expected
    )


def test_token_counts(spark, folder, texts):
    counts = {n: len(library("piece_bpe_32k.model")(text)) for n, text in texts.items()}
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == [
        (n, len(texts[n].encode()), count, count > 4096) for n, count in counts.items()
    ]


def test_deduplicated_passages(spark, folder):
    expected = run_reference_sql(queries.DEDUPLICATED_WORDS_SQL, folder, "documents")
    assert collect_sorted_rows(queries.deduplicated_passages(spark, folder)) == expected


def test_packed_pieces(spark, folder, texts):
    expected = []
    for n, text in texts.items():
        token_ids = [*library("word_bpe_49k.json")(text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((n, piece_index, start, len(piece), checksum))
    packed_df = queries.packed_pieces(spark, folder)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * sum(row[3] for row in expected) / 2048
    )


def test_document_languages_predict_held_out_labels_without_leakage(
    spark, folder, tmp_path
):
    languages = column(folder, "documents", "lang")
    predictions = collect_sorted_rows(queries.document_languages(spark, folder))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, held_out, *_ in predictions
    )
    correct = [
        languages[n] == predicted
        for n, held_out, predicted, _ in predictions
        if held_out
    ]
    assert len(predictions) == len(languages) and sum(correct) / len(correct) > 0.97

    masked_label = expr("IF(crc32(binary(string(doc_id))) % 3 = 1, 'xx', lang)")
    masked_df = queries.table(spark, folder, "documents").withColumn(
        "lang", masked_label
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_rows(queries.document_languages(spark, str(tmp_path)))
        == predictions
    )


def test_main_texts_match_articles_with_or_without_semantic_tags(spark, folder):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (n, extract_article(page))
        for n, page in column(folder, "pages", "html").items()
    ]
    actual = collect_sorted_rows(
        queries.main_texts(spark, folder), "page_id", "text", "n_chars"
    )
    assert actual == [(n, text, len(text)) for n, text in expected]

    semantic_tag_pattern = '(</?)(nav|article|footer|div class="ad")>'
    pages_df = queries.table(spark, folder, "pages")
    plain_div_df = pages_df.withColumn(
        "html", regexp_replace("html", semantic_tag_pattern, "$1div>")
    )
    assert (
        collect_sorted_rows(extract_main_text(plain_div_df), "page_id", "text")
        == expected
    )


def test_ranked_documents(spark, folder):
    expected = run_reference_sql(
        queries.RANKED_DOCUMENTS_SQL, folder, "documents", "benchmark"
    )
    assert collect_sorted_rows(queries.ranked_documents(spark, folder)) == expected


@pytest.mark.parametrize(
    "query",
    [queries.token_counts, queries.personal_data_spans, queries.document_languages],
)
def test_per_document_queries_run_in_one_pass_without_shuffle(spark, folder, query):
    plan = get_physical_plan(query(spark, folder))
    assert plan.count("ArrowEval") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
