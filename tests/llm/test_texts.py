import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from scanlake.llm import texts
from scanlake.scratch import materialize
from scanlake.session import SMALL_ARROW_BATCH_CONF, clone_session
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose
from tests.support import collect_sorted_rows


def test_repartitions_only_small_tables_with_few_files(spark, monkeypatch):
    docs_df = create_documents_df(
        spark,
        [*((n, generate_prose(n, 50)) for n in range(200)), *make_edge_case_rows()],
    )
    single_file_df = materialize(docs_df.coalesce(1), "one")
    multi_file_df = materialize(docs_df.repartition(4), "many")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(texts, "MIN_TASK_BYTES", 1000)
    repartitioned_df = texts.ensure_min_partitions(single_file_df)
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(docs_df)
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == 4
    assert texts.ensure_min_partitions(multi_file_df) is multi_file_df
    monkeypatch.setattr(texts, "ROW_GROUP_BYTES", 10_000)
    assert texts.ensure_min_partitions(single_file_df) is single_file_df


def test_stage_texts_leaves_session_conf_unchanged(spark):
    session = clone_session(spark)
    session.conf.unset(*SMALL_ARROW_BATCH_CONF)
    docs_df = create_documents_df(session, [(1, "four")])
    original_conf = session.conf.getAll
    sizes_df = texts.stage_texts(
        docs_df.select(texts.apply_text_udf("text", pa.int32(), lambda: len)), "sizes"
    )
    assert (
        collect_sorted_rows(sizes_df) == [(4,)] and session.conf.getAll == original_conf
    )
