"""Windowed streaming jobs.

Most jobs emit each result once, when the watermark closes its window, and drop rows that arrive later. The watermark
only advances with new data, so the last windows of an idle topic are closed by a heartbeat, which rate-limited
publishers send automatically, or by wall-clock time if the subscription sets ``close_after``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import MILLISECOND
from brookmill.operators.messages import build_window_envelope
from brookmill.operators.windows import (
    WINDOW_SIZE,
    count_keys,
    sessionize_runs,
    count_words_per_window,
    with_window_day,
)
from brookmill.sinks.tables import KeyedTable
from brookmill.streaming.subscription import NO_LATENESS, Subscription

_REVISED_COUNTS_SCHEMA = "window_day date, window_start timestamp, msg_key string, msg_count bigint, first_count bigint, revisions bigint"


def count_windows_to_envelope(
    source: Subscription,
    table: str,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = NO_LATENESS,
) -> StreamingQuery:
    """Count messages per key in tumbling windows and append each closed window as envelope rows."""
    return source.append_to(
        table,
        build_window_envelope(count_keys(source.timed_rows(lateness=lateness), size)),
    )


def count_windows(
    source: Subscription,
    table: str,
    size: timedelta = WINDOW_SIZE,
    slide: timedelta | None = None,
    lateness: timedelta = NO_LATENESS,
    by: Sequence[str] = (),
) -> StreamingQuery:
    """Count messages per key and ``by`` columns in tumbling or sliding windows, and append the counts as typed rows."""
    return source.append_to(
        table, count_keys(source.timed_rows(lateness=lateness), size, slide, by)
    )


def count_window_words(
    source: Subscription,
    table: str,
    size: timedelta,
    slide: timedelta | None = None,
    lateness: timedelta = NO_LATENESS,
) -> StreamingQuery:
    """Append the message and word counts of each closed window."""
    return source.append_to(
        table, count_words_per_window(source.timed_rows(lateness=lateness), size, slide)
    )


def track_run_sessions(
    source: Subscription,
    table: str,
    pause: timedelta,
    lateness: timedelta = NO_LATENESS,
) -> StreamingQuery:
    """Sessionize messages by run and append each session once its inactivity gap exceeds ``pause``."""
    # A gap of exactly `pause` still extends a session, so the watermark must be strictly past the session end.
    sessions_df = sessionize_runs(
        source.timed_rows(lateness=lateness + MILLISECOND), pause
    )
    # Merge sessions before the shuffle to avoid task skew when one run sends most of the traffic.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return source.append_to(table, sessions_df, settings=local_merge_conf)


def upsert_window_counts(
    source: Subscription, table: str, size: timedelta = WINDOW_SIZE
) -> StreamingQuery:
    """Upsert running message counts per window and key into ``table``, including arbitrarily late messages.

    Each row also stores its ``first_count`` and, in ``revisions``, the number of later batches that updated it. The
    table is the only state, and a batch writes just one row per affected window and key.
    """
    key_columns = ["window_day", "window_start", "msg_key"]
    merge_rules = {"msg_count": "sum", "first_count": "first", "revisions": "rewrites"}
    upsert = KeyedTable.open_or_create(
        source.spark,
        table,
        _REVISED_COUNTS_SCHEMA,
        key_columns[:1],
        key_columns,
        merge_rules,
    ).batch_writer()

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        counts_df = with_window_day(count_keys(batch_df, size).drop("window_end"))
        upsert(
            counts_df.withColumns(
                {"first_count": col("msg_count"), "revisions": lit(0)}
            ),
            commit_id,
        )

    return source.start(
        source.whole_commits().rows().select("publish_time", "payload"), write_batch
    )
