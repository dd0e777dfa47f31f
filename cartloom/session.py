"""Spark settings that the library depends on, and a session builder for its own entry points."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key in a request body; by default Spark rejects the whole body.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this type has min/max statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streaming and iterative jobs reuse more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would force every stream to recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_SLICE = "spark.cartloom.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session that the caller owns."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "cartloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master URL and cluster resources come from ``spark-submit`` or ``settings``."""
    options = {**PREFERRED_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task processes sequentially before the group is split."""
    return int(spark.conf.get(ROWS_PER_SLICE, str(DEFAULT_ROWS_PER_SLICE)))
