"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "3m"
INPUT_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
INPUT_SPLIT_SIZE = "16m"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Offers and pages are 20x larger in memory than on disk, so keep the static broadcast
    # threshold low. AQE decides on larger broadcasts using runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # For the same reason, even a few megabytes of shuffle data benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short stages, so reuse generated code across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the defaults above."""
    builder = SparkSession.builder.appName("lotwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured.

    Several off-heap copies of a batch exist while Python processes it, and the worker retains that memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def limit_input_splits(spark: SparkSession) -> None:
    """Set a small input split size unless one is already configured.

    At Spark's default size, a single split decompresses to gigabytes of offers.
    """
    if spark.conf.get(INPUT_SPLIT_SETTING, None) is None:
        spark.conf.set(INPUT_SPLIT_SETTING, INPUT_SPLIT_SIZE)
