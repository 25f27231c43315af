"""Parse JSON game events, set their message attributes and aggregate team scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    reverse,
    struct,
)

from brookmill.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_object,
    as_string,
    as_string_array,
    with_json_object,
)
from brookmill.functions.times import parse_iso_timestamp, period_start

EVENT_COLUMNS = (
    "event_id",
    "seq",
    "event_time",
    "player_id",
    "team",
    "score",
    "won",
    "items",
)

# Maps each message attribute to the event field it is copied from.
STAMPED_ATTRIBUTES = {"eventId": "event_id", "eventTimestamp": "event_time"}


def parse_events(messages: DataFrame) -> DataFrame:
    """Add the typed event columns and a ``readable`` flag, true when the payload is one complete JSON object.

    A field that is missing or has the wrong JSON type becomes null without affecting the others.
    """
    fields = col("_fields")
    player = as_object(fields["player"])
    columns = {
        "readable": fields.isNotNull(),
        "event_id": as_string(fields["event_id"]),
        "seq": as_integer(fields["seq"]),
        "event_time": parse_iso_timestamp(as_string(fields["event_time"])),
        "player_id": as_integer(player["id"]),
        "team": as_string(player["team"]),
        "score": as_number(fields["score"]),
        "won": as_boolean(fields["won"]),
        "items": as_string_array(fields["items"]),
    }
    return (
        with_json_object(messages, "payload", into="_fields")
        .withColumns(columns)
        .drop("_fields")
    )


def stamp_attributes(messages: DataFrame) -> DataFrame:
    """Copy each event's ID and timestamp into ``msg_attributes`` so a broker can read them without parsing the payload.

    Attributes with a null name or value are dropped. The rest are deduplicated by name, keeping the last occurrence.
    """
    event_attrs = [
        struct(
            lit(attribute).alias("attr_name"),
            as_string(col("_fields")[field]).alias("attr_value"),
        )
        for attribute, field in STAMPED_ATTRIBUTES.items()
    ]
    all_attrs = coalesce(
        concat("msg_attributes", array(*event_attrs)), array(*event_attrs)
    )
    valid_attrs = F.filter(
        all_attrs,
        lambda attr: attr["attr_name"].isNotNull() & attr["attr_value"].isNotNull(),
    )

    def is_latest(attr: Column, index: Column) -> Column:
        return array_position("_newest_first.attr_name", attr["attr_name"]) == index + 1

    return (
        with_json_object(messages, "payload", into="_fields")
        .withColumn("_newest_first", reverse(valid_attrs))
        .withColumn("msg_attributes", reverse(F.filter("_newest_first", is_latest)))
        .drop("_fields", "_newest_first")
    )


def get_scorable_events(messages: DataFrame, window_size: timedelta) -> DataFrame:
    """Return the events that can be scored, with their event-time ``window_start`` and arrival order columns."""
    events = parse_events(messages).dropna(
        subset=["event_id", "event_time", "team", "score"]
    )
    window_start = period_start(col("event_time"), window_size).alias("window_start")
    return events.select(
        "event_id", "delivery_time", "message_id", window_start, "team", "score", "won"
    )


def compute_team_totals(events: DataFrame) -> DataFrame:
    """Aggregate ``events``, ``wins`` and ``total_score`` per window and team."""
    return events.groupBy("window_start", "team").agg(
        count("*").alias("events"),
        count_if("won").alias("wins"),
        F.sum("score").alias("total_score"),
    )
