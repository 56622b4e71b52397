"""SparkSession setup for the CLI and tests. Jobs can also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streaming batches share most of their generated code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tractwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
