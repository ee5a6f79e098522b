"""Security telemetry analytics on Spark: ingestion, threat detection and investigation."""

__version__ = "0.2.0"
