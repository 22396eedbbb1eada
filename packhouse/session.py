"""SparkSession builder with the default configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM lowercases Portuguese text the same way as ICU and is much faster.
    "spark.sql.icu.caseMappings.enabled": "false",
    # One report run generates more classes than the default cache holds, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "packhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
