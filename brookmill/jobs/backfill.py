"""Backfill of windowed aggregates from stored messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from brookmill.operators.delivery import deduplicate_deliveries
from brookmill.operators.windows import WINDOW_SIZE, count_keys, with_window_day
from brookmill.sinks.tables import replace_rows


def backfill_window_counts(
    messages: DataFrame, table: str, size: timedelta = WINDOW_SIZE
) -> None:
    """Count deduplicated messages, including late data, and overwrite the affected ``window_day`` partitions."""
    counts_df = count_keys(
        deduplicate_deliveries(messages, "publish_time", "payload"), size
    ).drop("window_end")
    replace_rows(with_window_day(counts_df), table, partition_by=["window_day"])
