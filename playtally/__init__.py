"""Batch and streaming analytics for game telemetry on Apache Spark."""

__version__ = "0.1.0"
