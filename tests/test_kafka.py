"""Tests for conversion between messages and Kafka records. No broker is required."""

import pytest
from pyspark.sql.functions import lit

from brookmill.session import create_literal_df, scoped_settings
from brookmill.sinks.tables import read_table
from brookmill.streaming.kafka import (
    get_connection_options,
    messages_from_records,
    records_from_messages,
    get_source_options,
)
from brookmill.streaming.subscription import subscribe
from tests.support import utc_timestamp, records

RECORD_SCHEMA = "value binary, partition int, offset long, timestamp timestamp, headers array<struct<key: string, value: binary>>"


def test_record_to_message_round_trip(spark):
    headers = [{"key": "eventId", "value": "é".encode()}]
    rows = [
        ("Oru, é".encode(), 0, 7, utc_timestamp("00:01"), headers),
        (None, 1, 7, utc_timestamp("00:02"), None),
    ]
    messages_df = messages_from_records(create_literal_df(spark, rows, RECORD_SCHEMA))
    first, second = records(messages_df)
    assert (first["payload"], first["publish_time"]) == (
        "Oru, é",
        utc_timestamp("00:01"),
    )
    assert first["msg_attributes"] == [{"attr_name": "eventId", "attr_value": "é"}]
    assert first["message_id"] != second["message_id"]
    round_tripped = records(
        records_from_messages(messages_df.withColumn("topic", lit("t")))
    )
    assert [(record["value"], record["headers"]) for record in round_tripped] == [
        (row[0], row[-1]) for row in rows
    ]


def test_messages_without_attributes_have_empty_headers(spark):
    messages_df = create_literal_df(spark, [("t", "a")], "topic string, payload string")
    assert records(records_from_messages(messages_df)) == [
        {"topic": "t", "value": b"a", "headers": []}
    ]


def test_source_url_requires_topic(spark, path):
    with pytest.raises(ValueError, match="<servers>/<topic>"):
        subscribe(spark, "kafka://broker.invalid:9092", path("checkpoint"))


def test_options_are_merged_from_session_config_and_url(spark):
    settings = {
        "spark.brookmill.kafka.kafka.security.protocol": "SSL",
        "spark.brookmill.kafka.minPartitions": "4",
    }
    common_options = {
        "kafka.bootstrap.servers": "a.invalid:1,b.invalid:2",
        "kafka.security.protocol": "SSL",
    }
    with scoped_settings(spark, settings):
        assert get_connection_options(
            spark, "kafka://a.invalid:1,b.invalid:2"
        ) == common_options | {"minPartitions": "4"}
        actual = get_source_options(
            spark,
            "kafka://a.invalid:1,b.invalid:2/names?minPartitions=9&startingTimestamp=5",
        )
    source_options = {
        "minPartitions": "9",
        "startingTimestamp": "5",
        "subscribe": "names",
        "includeHeaders": "true",
    }
    assert actual == common_options | source_options
    assert (
        get_source_options(spark, "kafka://a.invalid:1/names")["startingOffsets"]
        == "earliest"
    )


def test_heartbeats_are_not_sent_as_records(spark):
    df = create_literal_df(
        spark,
        [("t", "a", None), ("t", None, True)],
        "topic string, payload string, heartbeat boolean",
    )
    assert records_from_messages(df).count() == 1
