"""Message counts over event-time windows, and reports built on those counts.

Windows are epoch-aligned and end-exclusive. The counting functions accept batch or streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, session_window, struct

from brookmill.functions.event_clock import (
    EVENT_CLOCK,
    event_window,
    window_bound,
    with_event_clock,
)
from brookmill.functions.payloads import extract_message_key
from brookmill.functions.text import word_count
from brookmill.functions.times import (
    MILLISECOND,
    to_interval_string,
    period_index,
    explode_reporting_periods,
    add_duration,
    utc_date,
)
from brookmill.operators.ordering import top_per_key

WINDOW_SIZE = timedelta(minutes=5)


def with_window_day(df: DataFrame) -> DataFrame:
    """Add ``window_day``, the UTC date of ``window_start``, used to partition windowed tables."""
    return df.select(utc_date(col("window_start")).alias("window_day"), "*")


def count_keys(
    messages: DataFrame,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``window_start``, ``window_end``, ``msg_key`` and ``msg_count`` per window, key and ``group_cols``."""
    bounds = window_bound("start").alias("window_start"), window_bound("end").alias(
        "window_end"
    )
    return (
        with_event_clock(messages)
        .select(
            *group_cols,
            EVENT_CLOCK,
            extract_message_key(col("payload")).alias("msg_key"),
        )
        .groupBy(*group_cols, event_window(size, slide), "msg_key")
        .agg(F.count("*").alias("msg_count"))
        .select(*group_cols, *bounds, "msg_key", "msg_count")
    )


def count_words_per_window(
    messages: DataFrame, size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Count messages and words per window. ``window_timestamp`` is the window's last millisecond."""
    return (
        with_event_clock(messages)
        .select(EVENT_CLOCK, word_count(col("payload")).alias("words"))
        .groupBy(event_window(size, slide))
        .agg(F.count("*").alias("messages"), F.sum("words").alias("num_words"))
        .select(
            window_bound("start").alias("window_start"),
            add_duration(window_bound("end"), -MILLISECOND).alias("window_timestamp"),
            "messages",
            "num_words",
        )
    )


def sessionize_runs(messages: DataFrame, gap_duration: timedelta) -> DataFrame:
    """Group each run's messages into sessions. Only a gap longer than ``gap_duration`` starts a new session."""
    return (
        with_event_clock(messages)
        .filter(col("run_id").isNotNull())
        .groupBy(
            "run_id", session_window(EVENT_CLOCK, to_interval_string(gap_duration))
        )
        .agg(
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
            F.count("*").alias("deliveries"),
        )
        .drop("session_window")
    )


def get_top_keys(counts: DataFrame, places: int) -> DataFrame:
    """Return each window's top keys by count, with their rank (``place``) and ``share`` of the window's messages."""
    top_keys = top_per_key(
        counts, ["window_start"], [desc("msg_count"), "msg_key"], places, into="place"
    )
    totals = counts.groupBy("window_start").agg(F.sum("msg_count").alias("total"))
    share = (col("msg_count") / col("total")).alias("share")
    return top_keys.join(totals, "window_start").select(
        "window_start", "place", "msg_key", "msg_count", share
    )


def roll_up(counts: DataFrame) -> DataFrame:
    """Compute each key's total, active window count and earliest peak at hourly, daily and all-time grains."""
    peak = F.min(struct((-col("msg_count")).alias("negated"), "window_start"))
    return (
        counts.select("*", explode_reporting_periods(col("window_start")))
        .groupBy("grain", "period", "msg_key")
        .agg(
            F.sum("msg_count").alias("msg_count"),
            F.count("*").alias("active_windows"),
            F.max("msg_count").alias("peak_count"),
            peak["window_start"].alias("peak_start"),
        )
    )


def detect_key_bursts(
    messages: DataFrame,
    lookback: int,
    factor: int,
    min_count: int,
    size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Find windows where a key's count is at least ``min_count`` and exceeds ``factor`` times its trailing average.

    The average covers the preceding ``lookback`` windows, including empty ones. The first ``lookback`` windows of
    the input lack a full history and are excluded.
    """
    window_index = period_index(col("window_start"), size)
    first_window = messages.select(period_index(F.min("publish_time"), size)).scalar()
    # Skew is not a concern: after aggregation, even a hot key has only one row per window.
    lookback_window = (
        Window.partitionBy("msg_key").orderBy(window_index).rangeBetween(-lookback, -1)
    )
    count = col("msg_count")
    prior = col("prior_count")
    return (
        count_keys(messages, size)
        .withColumn("prior_count", coalesce(F.sum(count).over(lookback_window), lit(0)))
        .filter(
            (count >= min_count)
            & (count * lookback > prior * factor)
            & (window_index >= first_window + lookback)
        )
        .select("window_start", "msg_key", "msg_count", "prior_count")
    )
