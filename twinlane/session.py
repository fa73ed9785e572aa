"""Spark sessions for the command line and for tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "twinlane",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Cluster size, connectors and credentials are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column makes wide expressions slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A micro-batch of the larger streams generates more than the 100 classes that Spark caches by default.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
