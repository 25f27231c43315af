"""Streaming jobs for the JSON game events topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from brookmill.operators.game_events import (
    EVENT_COLUMNS,
    parse_events,
    get_scorable_events,
    stamp_attributes,
    compute_team_totals,
)
from brookmill.operators.windows import WINDOW_SIZE, with_window_day
from brookmill.session import cached
from brookmill.sinks.catalog import get_append_target
from brookmill.sinks.tables import KeyedTable
from brookmill.sinks.topics import TopicSink
from brookmill.streaming.ingest import DELIVERY_COLUMNS
from brookmill.streaming.keyed import deduplicate_by_key
from brookmill.streaming.subscription import Subscription

_TEAM_SCORES_SCHEMA = "window_day date, window_start timestamp, team string, events bigint, wins bigint, total_score double"


def ingest_game_events(
    source: Subscription, table: str, quarantine: str
) -> StreamingQuery:
    """Append parsed events to ``table``. Messages that are not JSON objects go to ``quarantine`` unchanged."""
    parsed_df = parse_events(source.rows().select(*DELIVERY_COLUMNS))
    output_columns = ("message_id", *EVENT_COLUMNS)
    events_sink = get_append_target(
        source.spark, table, parsed_df.select(*output_columns).schema
    )
    quarantine_sink = get_append_target(
        source.spark, quarantine, parsed_df.select(*DELIVERY_COLUMNS).schema
    )

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        with cached(batch_df):
            events_sink.append(
                batch_df.filter("readable").select(*output_columns), commit_id
            )
            quarantine_sink.append(
                batch_df.filter("NOT readable").select(*DELIVERY_COLUMNS), commit_id
            )

    return source.start(
        parsed_df.withColumn("payload", when(~col("readable"), col("payload"))),
        write_batch,
    )


def track_team_scores(
    source: Subscription, table: str, size: timedelta = WINDOW_SIZE
) -> StreamingQuery:
    """Maintain team totals per event-time window, deduplicating by ``event_id`` and keeping the first arrival."""
    key_columns = ["window_day", "window_start", "team"]
    aggregations = dict.fromkeys(("events", "wins", "total_score"), "sum")
    merge_totals = KeyedTable.open_or_create(
        source.spark,
        table,
        _TEAM_SCORES_SCHEMA,
        ["window_day"],
        key_columns,
        aggregations,
    ).batch_writer()

    def write_batch(new_events_df: DataFrame, commit_id: str) -> bool:
        return merge_totals(
            with_window_day(compute_team_totals(new_events_df)), commit_id
        )

    scorable_df = get_scorable_events(source.whole_commits().rows(), size)
    deduplicated_df = deduplicate_by_key(
        scorable_df, "event_id", ["delivery_time", "message_id"]
    )
    return source.start(deduplicated_df, write_batch, mode="update")


def republish_with_attributes(
    source: Subscription, topics: TopicSink, topic: str
) -> StreamingQuery:
    """Republish every message to ``topic``, adding the event ID and event time to its attributes."""
    enriched_df = stamp_attributes(
        source.rows().select("message_id", "run_id", "payload", "msg_attributes")
    )
    return source.start(enriched_df.withColumn("topic", lit(topic)), topics.publish)
