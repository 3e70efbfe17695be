"""Default SparkSession for applications without their own. All operators work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "linkrank",
    "spark.ui.enabled": "false",
    # Let Spark delete an iteration's checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Recording the call site of every expression slows down building each iteration's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The cluster usually sets the master and ``spark.checkpoint.dir``."""
    return SparkSession.builder.config(
        map={**_DEFAULTS, **(settings or {})}
    ).getOrCreate()
