"""Collect Spark task metrics for a block of code using a dedicated event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class DataMovementMetrics:
    read: int = 0
    shuffled: int = 0
    written: int = 0
    sorts: int = 0


@contextmanager
def moved_rows(spark: SparkSession, log_dir: Path) -> Iterator[DataMovementMetrics]:
    """Yield metrics summed over all tasks run in the block. They are populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield (totals := DataMovementMetrics())
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / log_name).read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals.read += metrics["Input Metrics"]["Records Read"]
            totals.shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.written += metrics["Output Metrics"]["Records Written"]
            accumulators = event["Task Info"]["Accumulables"]
            totals.sorts += sum(acc.get("Name") == "sort time" for acc in accumulators)
