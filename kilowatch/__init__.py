"""Batch and streaming analytics for electric-load telemetry on Apache Spark."""

__version__ = "0.1.0"
