"""Metadata that a streaming job sets on its first run and persists across restarts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from brookmill.storage import Location


class CheckpointMetadata:
    """Values stored as small files in the checkpoint directory, so that they share the checkpoint's lifetime."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._folder = Location(spark, checkpoint)

    def remember(self, name: str, value: str) -> str:
        """Store ``value`` under ``name`` if it is not already set, and return the stored value."""
        metadata_file = self._folder / f"{name}.note"
        if metadata_file.exists():
            return metadata_file.read_text()
        metadata_file.write_text(value)
        return value

    def first_start(self, start: datetime | None = None) -> datetime:
        """Return the ``start`` stored on the first run, which defaults to the time of that run."""
        start_utc = (start or datetime.now(UTC)).astimezone(UTC)
        return datetime.fromisoformat(self.remember("start", start_utc.isoformat()))
