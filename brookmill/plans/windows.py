"""Plans for windowed aggregation of the message stream by publish time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import DAY
from brookmill.jobs.backfill import backfill_window_counts
from brookmill.operators.forecast import backtest_last_day
from brookmill.operators.windows import (
    count_keys,
    detect_key_bursts,
    roll_up,
    get_top_keys,
)
from brookmill.session import materialize, new_work_path
from brookmill.sinks.tables import read_table
from brookmill.sinks.topics import Topics
from brookmill.sources.dataset import load_table
from brookmill.streaming.playback import open_playback
from brookmill.streaming.replay import replay
from brookmill.streaming.subscription import wait_until_caught_up, subscribe
from brookmill.streaming.windows import (
    count_windows,
    count_windows_to_envelope,
    count_window_words,
    track_run_sessions,
    upsert_window_counts,
)

SLIDE = timedelta(seconds=30)
SESSION_GAP = timedelta(minutes=5)
FIRST_PHASE_CUTOFF = datetime(2024, 3, 10, 4, tzinfo=UTC)


def stream_window_counts_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages per key in 5-minute tumbling windows, and return closed windows in the envelope schema."""
    return _run_in_publish_order(spark, sf_dir, count_windows_to_envelope)


def stream_sliding_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages per key in 1-minute windows that slide every 30 seconds."""
    return _run_in_publish_order(
        spark, sf_dir, count_windows, size=timedelta(minutes=1), slide=SLIDE
    )


def stream_sliding_word_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages and words in 2-minute windows that slide every 30 seconds."""
    return _run_in_publish_order(
        spark, sf_dir, count_window_words, size=timedelta(minutes=2), slide=SLIDE
    )


def stream_run_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each run's messages, starting a new session after a gap of more than five minutes."""
    return _run_in_publish_order(spark, sf_dir, track_run_sessions, pause=SESSION_GAP)


def stream_window_counts_drop_late(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages in delivery order, dropping late rows for closed windows. The last window stays open."""
    return _run_in_delivery_order(spark, sf_dir, count_windows).drop("window_end")


def stream_window_counts_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages in delivery order, upserting the counts of earlier windows when late rows arrive."""
    return _run_in_delivery_order(spark, sf_dir, upsert_window_counts).drop(
        "window_day"
    )


def stream_close_idle_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages published in two phases, each followed by an idle period that closes its windows.

    The table is snapshotted after each idle period while the query is still running. ``phase`` identifies the
    first snapshot that contains the row.
    """
    topics = Topics(spark, new_work_path(spark, "topics"))
    table_path = new_work_path(spark, "windows")
    messages = load_table(spark, sf_dir, "topic_messages").select(
        "message_id", "publish_time", "payload"
    )
    query = count_windows(
        subscribe(spark, topics.root, new_work_path(spark, "checkpoint")), table_path
    )
    snapshots = []
    try:
        with open_playback(messages, topics, "names") as playback:
            for cutoff in (FIRST_PHASE_CUTOFF, None):
                playback.publish(cutoff)
                playback.stay_silent()
                wait_until_caught_up(query)
                snapshots.append(
                    materialize(read_table(spark, table_path).drop("window_end"))
                )
    finally:
        query.stop()
    first, second = snapshots
    return first.withColumn("phase", lit(1)).union(
        second.exceptAll(first).withColumn("phase", lit(2))
    )


def window_counts_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill window counts in batch, including late messages and excluding redeliveries, and return the table."""
    table_path = new_work_path(spark, "window-counts")
    backfill_window_counts(load_table(spark, sf_dir, "topic_messages"), table_path)
    return read_table(spark, table_path)


def window_top_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three keys by message count in each 5-minute window."""
    return get_top_keys(
        count_keys(load_table(spark, sf_dir, "topic_messages")), places=3
    )


def window_count_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up each key's 5-minute counts to hourly, daily and all-time totals."""
    return roll_up(count_keys(load_table(spark, sf_dir, "topic_messages")))


def window_key_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag windows where a key's message count is at least three and over four times its mean for the prior hour."""
    return detect_key_bursts(
        load_table(spark, sf_dir, "topic_messages"), lookback=12, factor=4, min_count=3
    )


def forecast_window_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the latest day's volume per window from earlier days, and return forecasts alongside actuals."""
    return backtest_last_day(load_table(spark, sf_dir, "topic_messages"))


def _run_in_publish_order(
    spark: SparkSession, sf_dir: str, job: Callable[..., StreamingQuery], **options
) -> DataFrame:
    """Replay messages through ``job`` in publish order, followed by an idle period, and return its output table."""
    table_path = new_work_path(spark, "windows")
    messages = load_table(spark, sf_dir, "topic_messages").select(
        "run_id", "publish_time", "payload"
    )
    replay(
        lambda source: job(source, table_path, **options),
        {"publish_time": messages},
        quiet=DAY,
    )
    return read_table(spark, table_path)


def _run_in_delivery_order(
    spark: SparkSession, sf_dir: str, job: Callable[..., StreamingQuery]
) -> DataFrame:
    """Replay messages through ``job`` in delivery order, one batch per 12 hours, and return its output table."""
    path = new_work_path(spark, "windows")
    messages = load_table(spark, sf_dir, "topic_messages").select(
        "delivery_time", "publish_time", "payload"
    )
    replay(
        lambda source: job(source, path),
        {"delivery_time": messages},
        slice_by_slice=True,
        slice_length=DAY / 2,
    )
    return read_table(spark, path)
