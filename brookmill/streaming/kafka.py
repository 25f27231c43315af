"""Kafka as an alternative to file-based topics. Requires Spark's ``spark-sql-kafka`` connector on the classpath.

Any connector option can be passed in the URL query, as in ``kafka://broker:9092/names?startingOffsets=latest``, or
set on the session as ``spark.brookmill.kafka.<option>``, which keeps credentials off the command line.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, lit, shiftleft

from brookmill.functions.times import EPOCH, MILLISECOND
from brookmill.sinks.topics import ATTRIBUTES_TYPE, drop_heartbeats

KAFKA_SCHEME = "kafka://"
OPTIONS_PREFIX = "spark.brookmill.kafka."

# Number of low bits of a message ID that hold the offset. The high bits hold the partition.
_OFFSET_BITS = 48


def messages_from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, mapping the timestamp to the publish time and headers to attributes."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records_df.select(
        message_id.alias("message_id"),
        lit(None).cast("bigint").alias("run_id"),
        col("timestamp").alias("publish_time"),
        current_timestamp().alias("delivery_time"),
        col("value").cast("string").alias("payload"),
        col("headers").cast(ATTRIBUTES_TYPE).alias("msg_attributes"),
    )


def records_from_messages(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. No key is set, so even one long run is distributed across all partitions."""
    attributes = (
        col("msg_attributes") if "msg_attributes" in messages_df.columns else array()
    )
    headers = attributes.cast("array<struct<key: string, value: binary>>")
    value = col("payload").cast("binary").alias("value")
    return drop_heartbeats(messages_df).select("topic", value, headers.alias("headers"))


def get_connection_options(spark: SparkSession, url: str) -> dict[str, str]:
    """Return the connector options for ``url``. Options in the URL override those set on the session."""
    base_url, _, query = url.removeprefix(KAFKA_SCHEME).partition("?")
    settings = spark.conf.getAll.items()
    session_options = {
        name.removeprefix(OPTIONS_PREFIX): value
        for name, value in settings
        if name.startswith(OPTIONS_PREFIX)
    }
    return {
        **session_options,
        **dict(parse_qsl(query)),
        "kafka.bootstrap.servers": base_url.partition("/")[0],
    }


def get_source_options(spark: SparkSession, url: str) -> dict[str, str]:
    """The options to read ``kafka://<servers>/<topic>``, by default from the earliest that the brokers still hold."""
    options = get_connection_options(spark, url)
    topic = url.removeprefix(KAFKA_SCHEME).partition("?")[0].partition("/")[2]
    if not options["kafka.bootstrap.servers"] or not topic:
        raise ValueError(
            f"expected {KAFKA_SCHEME}<servers>/<topic>, not {url.partition('?')[0]!r}"
        )
    if not any(name.lower().startswith("starting") for name in options):
        options["startingOffsets"] = "earliest"
    return {**options, "subscribe": topic, "includeHeaders": "true"}


def with_starting_timestamp(
    options: Mapping[str, str], start: datetime
) -> dict[str, str]:
    """Return ``options`` with the starting position replaced, so that records before ``start`` are not fetched."""
    base_options = {
        name: value
        for name, value in options.items()
        if not name.lower().startswith("starting")
    }
    millis_rounded_up = max(-((EPOCH - start) // MILLISECOND), 0)
    # Use the latest offset for a partition with no record at or after the timestamp. By default the job would fail.
    return base_options | {
        "startingTimestamp": str(millis_rounded_up),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def stream_kafka_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream messages from Kafka using the options returned by ``get_source_options``."""
    return messages_from_records(
        spark.readStream.format("kafka").options(**options).load()
    )


class KafkaTopics:
    """A ``TopicSink`` that publishes to topics at ``kafka://<servers>``."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self._options = get_connection_options(spark, url)

    def publish(self, messages: DataFrame, commit_id: str | None = None) -> bool:
        """Publish rows with at-least-once delivery. Spark's Kafka sink has no transactions, so ``commit_id`` is ignored."""
        records_from_messages(messages).write.format("kafka").options(
            **self._options
        ).save()
        return True
