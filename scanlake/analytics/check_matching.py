"""Match each R7 check to the QID check that tests for the same vulnerability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    log1p,
    row_number,
    sqrt,
    struct,
)

from scanlake.functions.text import is_non_empty, words
from scanlake.scratch import checkpoint

QID_TEXT_COLUMNS = ("title", "threat", "solution", "vendorreference", "cveid")
R7_TEXT_COLUMNS = (
    "vulnerabilitytitle",
    "vulnerabilitysolution",
    "vulnerabilityreference",
)

MIN_SCORE = 0.5
HOST_WEIGHT = 0.35


def match_checks(
    qid_rows: DataFrame, r7_rows: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the best-matching ``qid`` for each ``rapidid``, or null if none reaches ``min_score``.

    ``text_similarity`` is the TF-IDF cosine similarity of the two descriptions. Public ids such as
    CVEs are treated as ordinary rare terms, so a match does not require them. ``host_overlap`` is
    the cosine similarity of the two sets of affected hosts, restricted to hosts that both scanners
    cover. ``score`` is their weighted average, and ``margin`` is the gap to the second-best score.
    Matches with a small margin should be reviewed.

    A pair is pruned only if it could not reach ``min_score`` even with full host overlap.
    """
    if min_score <= HOST_WEIGHT:
        raise ValueError(
            f"Hosts alone make no match, so min_score must exceed {HOST_WEIGHT}"
        )
    min_text_similarity = (min_score - HOST_WEIGHT) / (1 - HOST_WEIGHT) - 1e-9
    qid_rows = qid_rows.filter(isnotnull("qid"))
    r7_rows = r7_rows.filter(is_non_empty("rapidid"))
    vectors = _build_tfidf_vectors(qid_rows, r7_rows)
    candidates = checkpoint(_find_similar_text_pairs(vectors, min_text_similarity))
    overlaps = _compute_host_overlaps(candidates, qid_rows, r7_rows)
    score = (1 - HOST_WEIGHT) * col("text_similarity") + HOST_WEIGHT * col(
        "host_overlap"
    )
    rank_window = Window.partitionBy("rapidid").orderBy(desc("score"), "qid")
    best_matches = (
        candidates.join(overlaps, ["rapidid", "qid"], "left")
        .fillna(0, ["shared_hosts", "host_overlap"])
        .withColumn("score", F.round(score, 9))
        .withColumn("margin", col("score") - lead("score", default=0).over(rank_window))
        .withColumn("place", row_number().over(rank_window))
        .filter((col("place") == 1) & (col("score") >= min_score))
        .drop("place")
    )
    return r7_rows.select("rapidid").distinct().join(best_matches, "rapidid", "left")


def _build_tfidf_vectors(qid_rows: DataFrame, r7_rows: DataFrame) -> DataFrame:
    """Build each check's L2-normalized TF-IDF vector as (qid or rapidid, term, weight, tail) rows.

    Terms used by only one scanner cannot contribute to a match and are dropped. ``tail`` is the
    L2 norm of the subvector made up of this term and all more frequent terms.
    """

    def extract_terms(
        df: DataFrame, id_col: str, text_cols: Sequence[str]
    ) -> DataFrame:
        descriptions = df.select(id_col, *text_cols).distinct()
        return descriptions.select(
            id_col, explode(words(concat_ws(" ", *text_cols))).alias("term")
        )

    terms = checkpoint(
        extract_terms(qid_rows, "qid", QID_TEXT_COLUMNS)
        .unionByName(
            extract_terms(r7_rows, "rapidid", R7_TEXT_COLUMNS), allowMissingColumns=True
        )
        .distinct()
    )
    num_checks = terms.agg(count_distinct(struct("qid", "rapidid"))).scalar()
    idf = (
        terms.groupBy("term")
        .agg(count("qid").alias("in_qid"), count("rapidid").alias("in_r7"))
        .filter(least("in_qid", "in_r7") > 0)
        .select(
            "term", log1p(num_checks / (col("in_qid") + col("in_r7"))).alias("rarity")
        )
    )
    check_window = Window.partitionBy("qid", "rapidid")
    sum_squares = F.sum(col("rarity") ** 2)
    norm = sqrt(sum_squares.over(check_window))
    return checkpoint(
        terms.join(idf, "term").select(
            "qid",
            "rapidid",
            "term",
            (col("rarity") / norm).alias("weight"),
            (
                sqrt(sum_squares.over(check_window.orderBy("rarity", "term"))) / norm
            ).alias("tail"),
        )
    )


def _find_similar_text_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return all (rapidid, qid) pairs whose ``text_similarity`` is at least ``threshold``.

    Uses prefix filtering: cosine similarity is bounded by the product of the two ``tail`` norms at
    the rarest shared term. Frequent terms have small tail norms, so they generate no candidate
    pairs, and no qualifying pair is missed.
    """
    qid_vectors = vectors.filter(isnotnull("qid")).drop("rapidid").alias("q")
    r7_vectors = vectors.filter(isnotnull("rapidid")).drop("qid").alias("r")
    in_prefix = col("tail") >= threshold
    candidate_pairs = (
        r7_vectors.filter(in_prefix)
        .join(qid_vectors.filter(in_prefix), "term")
        .filter(col("r.tail") * col("q.tail") >= threshold)
        .select("rapidid", "qid")
        .distinct()
    )
    return (
        candidate_pairs.join(r7_vectors, "rapidid")
        .join(qid_vectors, ["qid", "term"])
        .groupBy("rapidid", "qid")
        .agg(F.sum(col("r.weight") * col("q.weight")).alias("text_similarity"))
        .filter(col("text_similarity") >= threshold)
    )


def _compute_host_overlaps(
    candidates: DataFrame, qid_rows: DataFrame, r7_rows: DataFrame
) -> DataFrame:
    """Compute ``shared_hosts`` and ``host_overlap`` for candidate pairs that share a host.

    Joining through the candidate pairs avoids a cross product of the checks on each host.
    """
    qid_hosts = qid_rows.filter(is_non_empty("ip")).select("ip", "qid").distinct()
    r7_hosts = r7_rows.select(col("assetipaddress").alias("ip"), "rapidid").distinct()

    def count_covered_hosts(
        hosts: DataFrame, id_col: str, other_hosts: DataFrame
    ) -> DataFrame:
        covered = hosts.join(other_hosts.select("ip").distinct(), "ip", "left_semi")
        return covered.groupBy(id_col).agg(count("*").alias(f"{id_col}_hosts"))

    overlap = col("shared_hosts") / sqrt("qid_hosts") / sqrt("rapidid_hosts")
    return (
        r7_hosts.join(candidates, "rapidid")
        .join(qid_hosts, ["ip", "qid"], "left_semi")
        .groupBy("rapidid", "qid")
        .agg(count("*").alias("shared_hosts"))
        .join(count_covered_hosts(qid_hosts, "qid", r7_hosts), "qid")
        .join(count_covered_hosts(r7_hosts, "rapidid", qid_hosts), "rapidid")
        .select("rapidid", "qid", "shared_hosts", overlap.alias("host_overlap"))
    )
