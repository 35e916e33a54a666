"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A delivery row takes about five bytes in Parquet, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Write several partitions concurrently instead of sorting by partition column first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("creaseline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()
