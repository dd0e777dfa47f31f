"""Batch and streaming data jobs for an online shop, on Apache Spark."""

__version__ = "0.1.0"
