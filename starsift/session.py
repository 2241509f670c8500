"""SparkSession builder tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# By default, a file stream launches one task per file just to list a micro-batch's files.
FILE_LISTING_CONFIG = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

DEFAULTS = {
    **FILE_LISTING_CONFIG,
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loopback TCP can hang indefinitely on some kernels when Arrow batches fill both directions.
    "spark.python.unix.domain.socket.enabled": "true",
    # Limit Python worker memory usage on long texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Let Spark clean up unreferenced checkpoints, such as those from earlier iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` take precedence over :data:`DEFAULTS`."""
    config = DEFAULTS | dict(settings or {})
    return SparkSession.builder.appName("starsift").config(map=config).getOrCreate()
