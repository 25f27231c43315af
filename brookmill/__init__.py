"""Batch and streaming ingestion jobs for Apache Spark.

Brookmill routes text by keyword, counts message streams in event-time windows, ingests streams into tables,
loads and enriches CSV exports, and publishes synthetic traffic. See the README for an overview of the packages.
"""

__version__ = "0.1.0"
