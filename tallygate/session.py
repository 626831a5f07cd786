"""SparkSession configuration for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works on a session without them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no statistics for Spark's default INT96, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Acts as the minimum split size. Messages compress 10x and must all be parsed, so
    # Spark's 4 MB default would leave most cores idle on a micro-batch.
    "spark.sql.files.openCostInBytes": "1m",
    # A stream reuses a few hundred generated classes on every batch; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keyed views retain state for every key, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each column expression slows down wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallygate", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and memory come from `spark-submit` or from `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SETTINGS | dict(settings or {})).getOrCreate()
