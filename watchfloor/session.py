"""Spark session configuration tuned for this library."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 timestamps have no statistics, which prevents file skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A megabyte of compressed logs takes seconds to parse, which justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so fusing a parser into one halves its speed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cache the generated code for the many small steps that repeat in every hop and batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Let Spark clean up checkpointed intermediate results that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "watchfloor") -> SparkSession.Builder:
    """Return a session builder configured with ``SETTINGS``, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
