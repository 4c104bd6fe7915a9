"""Shared helpers for streaming jobs: deduplication, and append and upsert sinks.

No job sets a watermark, because scanners re-report old detections weeks later and no row may be
dropped as late. State therefore grows with the number of distinct keys, and is stored off-heap in
RocksDB unless the session configures its own state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scanlake.session import (
    MAX_CONCURRENT_WRITERS_KEY,
    TUNING_CONF,
    defaults,
    is_local,
    rebind_to_session,
    clone_session,
)
from scanlake.sources.keyed_tables import KeyedTable

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, **parsed_columns: Column) -> DataFrame:
    """Drop duplicate rows from a stream, including across restarts.

    Streaming deduplication has no map-side combine, so all copies of a hot row would be shuffled
    to one task. To avoid this skew, each task first deduplicates its own Arrow batches.
    ``parsed_columns`` are applied after that step, and the final deduplication uses their values.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return (
        stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
        .withColumns(parsed_columns)
        .dropDuplicates()
    )


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint and trigger settings for a streaming job.

    A job restarted with the same ``checkpoint`` folder resumes where it stopped. Without a trigger
    ``interval``, such as "5 minutes", it processes all available data and then terminates.
    """

    checkpoint: str
    interval: str | None = None

    def append(self, df: DataFrame, folder: str, *partition_by: str) -> StreamingQuery:
        """Append each row to a Parquet table exactly once.

        Tasks use concurrent output writers, since sorting by partition would spill entire rows.
        The sink reads that setting for every micro-batch from the session that started the job. If
        it is unset, the job runs in a cloned session that sets it, and is not in ``spark.streams``.
        """
        if (
            partition_by
            and df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
        ):
            df = rebind_to_session(clone_session(df.sparkSession, TUNING_CONF), df)
        writer = df.writeStream.format("parquet").option("path", folder)
        return self._start(df.sparkSession, writer.partitionBy(*partition_by))

    def upsert(self, df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation. Replaying a micro-batch is idempotent."""
        writer = df.writeStream.outputMode("update")
        return self._start(
            table.spark, writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        conf = TUNING_CONF | _STATE_STORE_CONFIG
        if is_local(spark):
            # State partitions are never coalesced, and the default of 200 is too many for one machine.
            conf["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        # A query copies the session config when it starts, so the config can be restored immediately.
        with defaults(spark, conf):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
