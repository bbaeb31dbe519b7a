"""Kerbside: ingestion, warehouse models and service analytics for bus arrival feeds, on Spark."""

__version__ = "0.1.0"
