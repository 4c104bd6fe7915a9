"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns. Every stage treats null text as empty, processes long text without truncation, accepts null
or duplicate ids and extra columns of any name, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from scanlake.llm import (
    decontamination,
    packing,
    personal_data,
    quality,
    queries,
    simhash,
)
from scanlake.llm.texts import ensure_min_partitions, stage_texts
from scanlake.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and labels in ``sf_dir`` and drop rejected rows."""
    corpus = queries.load_documents(spark, sf_dir)
    labels = queries.table(spark, sf_dir, "labels")
    return quality.fit_classifier(corpus, labels, store_rows=True).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage, even with some words substituted."""
    return decontamination.decontaminate(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, keeping every row."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_texts(stage_fn(spark, ensure_min_partitions(docs), sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Write one row per training sequence.")
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
