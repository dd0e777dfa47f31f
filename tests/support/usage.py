"""Collect Spark task input and shuffle metrics for a block of code from a dedicated event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    scanned_rows: int = 0
    shuffled_rows: int = 0
    most_rows_into_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield a ``ResourceUsage`` that is populated with task metrics when the block exits."""
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    usage = ResourceUsage()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "usage", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield usage
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "usage").read_text().splitlines():
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
                metrics := json.loads(line).get("Task Metrics")
            ):
                usage.scanned_rows += metrics["Input Metrics"]["Records Read"]
                usage.shuffled_rows += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_rows_read = metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                usage.most_rows_into_a_task = max(
                    usage.most_rows_into_a_task, shuffle_rows_read
                )
