"""Plans for parsing, scoring and validating JSON game events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, sort_array, transform

from brookmill.operators.conformance import count_field_conformance
from brookmill.operators.json_profile import profile_fields
from brookmill.plans.inputs import subscribe_to_table
from brookmill.session import new_work_path
from brookmill.sinks.tables import read_table
from brookmill.sinks.topics import Topics
from brookmill.sources.dataset import load_table
from brookmill.sources.templates import named_texts, valid_templates
from brookmill.streaming.game_events import (
    ingest_game_events,
    republish_with_attributes,
    track_team_scores,
)
from brookmill.streaming.replay import replay

STAMPED_TOPIC = "games-stamped"


def stream_game_events_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream game events into a typed table, quarantining malformed payloads, and return the table."""
    table_path = new_work_path(spark, "game-events")
    source = subscribe_to_table(spark, sf_dir, "game_messages")
    ingest_game_events(
        source, table_path, new_work_path(spark, "quarantine")
    ).awaitTermination()
    return read_table(spark, table_path)


def stream_team_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay game events in delivery order and return team totals per 5-minute window."""
    table_path = new_work_path(spark, "team-scores")
    messages = load_table(spark, sf_dir, "game_messages").select(
        "message_id", "delivery_time", "payload"
    )
    replay(
        lambda source: track_team_scores(source, table_path),
        {"delivery_time": messages},
    )
    return read_table(spark, table_path).drop("window_day")


def stream_stamp_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish game events with event ID and time attributes, returned as sorted ``name=value`` strings."""
    topics = Topics(spark, new_work_path(spark, "topics"))
    source = subscribe_to_table(spark, sf_dir, "game_messages")
    republish_with_attributes(source, topics, STAMPED_TOPIC).awaitTermination()
    attributes = transform(
        "msg_attributes",
        lambda entry: concat_ws("=", entry["attr_name"], entry["attr_value"]),
    )
    return topics.read().select(
        "message_id", "payload", sort_array(attributes).alias("attributes")
    )


def template_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the received messages that pass and fail each template field's rule."""
    runs = load_table(spark, sf_dir, "publish_runs")
    templates = dict(
        valid_templates(
            named_texts(load_table(spark, sf_dir, "message_templates"), runs)
        )
    )
    return count_field_conformance(
        load_table(spark, sf_dir, "game_messages"), runs, templates
    )


def json_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the types and value ranges of every game message field to help define a schema or template."""
    return profile_fields(load_table(spark, sf_dir, "game_messages"))
