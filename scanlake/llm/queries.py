"""Corpus operators with production parameters, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from scanlake.llm import packing, simhash
from scanlake.llm.decontamination import build_contamination_report
from scanlake.llm.languages import identify_languages, fit_language_profiles
from scanlake.llm.lexical_search import rank_documents
from scanlake.llm.main_text import extract_main_text
from scanlake.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from scanlake.llm.quality import fit_classifier
from scanlake.llm.search import search_top_k
from scanlake.llm.substrings import remove_repeated_passages
from scanlake.llm.texts import ensure_min_partitions
from scanlake.llm.token_counts import count_tokens
from scanlake.llm.urls import ALLOW, BLOCK, SiteRule, classify_urls

SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
PASS_SCORE = 0.3
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = load_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    is_held_out = _assign_fold(5) == 0
    train_labels = table(spark, data_dir, "labels").filter(~is_held_out)
    classifier = fit_classifier(load_documents(spark, data_dir), train_labels)
    return classifier.corpus_scores(PASS_SCORE).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= PASS_SCORE).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark item count and overlap."""
    docs = load_documents(spark, data_dir)
    benchmark = table(spark, data_dir, "benchmark")
    return build_contamination_report(docs, benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th id by inner product of vectors quantized to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return search_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str, blocklist: DataFrame) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to ``blocklist``."""
    return classify_urls(table(spark, data_dir, "pages"), blocklist, SITE_RULES).drop(
        "canonical_url"
    )


# Assumes the blocklist table ``listed`` formats its URLs exactly as ``pages`` does.
URL_VERDICTS_SQL = """
WITH rules(decision, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           EXISTS (FROM listed l WHERE l.url = pages.url) AS listed
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(decision, if(listed, 'block', 'allow')) AS verdict, listed
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = count_tokens(load_documents(spark, data_dir), "piece_bpe_32k.model")
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's core PII span counts and digest, plus all spans as a string."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(serialize_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return per-document word counts and a digest of what remains."""
    deduplicated = remove_repeated_passages(load_documents(spark, data_dir), window=20)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


DEDUPLICATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = build_training_pieces(load_documents(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, adding an ``ids_crc32`` checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, "word_bpe_49k.json", SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds when fitting profiles."""
    docs = load_documents(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    texts = extract_main_text(ensure_min_partitions(table(spark, data_dir, "pages")))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        load_documents(spark, data_dir), table(spark, data_dir, "benchmark"), k=10
    )


RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total FROM postings
), scored AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * size // total))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN postings USING (term), corpus GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def _assign_fold(num_folds: int) -> Column:
    """Map ``doc_id`` to a fold below ``num_folds`` with a portable hash; null ids give null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
