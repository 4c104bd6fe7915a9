import pytest

import corpus_pipeline
from scanlake.llm.queries import table
from scanlake.scratch import materialize
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_queries import column
from tests.support import get_data_dir, create_df, collect_sorted_rows

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for name, run_stage in corpus_pipeline.STAGES:
        results.append(
            docs_df := materialize(run_stage(spark, docs_df, data_dir), name)
        )
    return results


def test_each_stage_filters_or_masks_expected_documents(spark, folder):
    texts = column(folder, "documents", "text")
    labels = column(folder, "labels", "quality")
    items = list(column(folder, "benchmark", "text").values())
    high_quality_texts = (
        texts[doc_id]
        for doc_id, label in labels.items()
        if label and len(texts[doc_id]) > 2000
    )
    plain_texts = (
        text
        for text in high_quality_texts
        if all(c.isalpha() or c in " .,\n" for c in text)
    )
    first, second, third, *_ = (
        text for text in plain_texts if not any(item in text for item in items)
    )
    # The low-quality text and the email address are synthetic.
    rows = [
        (1, first),
        (2, " | ".join(first.split())),
        (3, first.replace("\n", " ", 1)),
        (4, f"{second} {items[0]}"),
        (5, f"{third} ann@example.com"),
    ]
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in rows]
    *stage_dfs, packed_df = collect_stage_results(
        spark, create_df(spark, COLUMNS, rows), folder
    )
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    ]
    assert ids_by_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert collect_sorted_rows(stage_dfs[-1], "doc_id", "text", "n_chars") == [
        (1, first, len(first)),
        (5, f"{third} <EMAIL>", len(third) + 8),
    ]
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [(1,), (5,)]


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_every_stage_handles_empty_and_edge_case_input(spark, folder, rows):
    docs_df = with_conflicting_columns(create_df(spark, COLUMNS, rows))
    *stage_dfs, packed_df = (
        run_stage(spark, docs_df, folder) for _, run_stage in corpus_pipeline.STAGES
    )
    for stage_df in stage_dfs:
        assert stage_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(stage_df)
        ) <= set(collect_sorted_rows(docs_df))
    assert packed_df.filter("piece = 0").count() == len(rows)
    if rows:
        high_quality_ids, deduplicated_ids, decontaminated_ids, masked_ids = (
            [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
            for df in stage_dfs
        )
        assert [
            doc_id for doc_id in high_quality_ids if doc_id in (None, 9004, 9005)
        ] == [None, 9004, 9004, 9005, 9005]
        assert deduplicated_ids == [None, -7, 9003, 9004, 9005, 9005, 2**62]
        assert len(decontaminated_ids) == len(masked_ids) == len(rows)


def test_full_pipeline_retains_most_documents_without_duplicates(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    ids = collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id")
    assert 0.7 < len(ids) / table(spark, folder, "documents").count() < 0.9
    assert len(set(ids)) == len(ids) and validate_and_count_sequences(
        packed_df, 2048
    ) < len(ids)
