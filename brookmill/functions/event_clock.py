"""Shifted event time for watermarks and windows.

Spark's watermark starts at 1970, so it would drop every earlier row as late. Watermarks and windows therefore use an
event time shifted forward by the days from year 1 to 1970, and window bounds are shifted back afterwards. The offset
is visible only in the watermark of a query's progress report.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window

from brookmill.functions.times import EPOCH, to_interval_string, add_duration

EVENT_CLOCK = "event_clock"

_CLOCK_OFFSET = EPOCH - datetime.min.replace(tzinfo=UTC)


def with_event_clock(df: DataFrame, time_col: str = "publish_time") -> DataFrame:
    """Add the shifted event-time column from ``time_col``, unless it already exists, as on a watermarked stream."""
    return (
        df
        if EVENT_CLOCK in df.columns
        else df.withColumn(EVENT_CLOCK, add_duration(col(time_col), _CLOCK_OFFSET))
    )


def event_window(size: timedelta, slide: timedelta | None = None) -> Column:
    """Assign each row to an epoch-aligned tumbling ``window``, or to sliding windows if ``slide`` is given."""
    slide = slide or size
    return window(
        EVENT_CLOCK,
        to_interval_string(size),
        to_interval_string(slide),
        to_interval_string(_CLOCK_OFFSET % slide),
    )


def window_bound(name: str) -> Column:
    """Return the ``start`` or ``end`` of the ``window`` with the clock offset removed."""
    return add_duration(col(f"window.{name}"), -_CLOCK_OFFSET)
