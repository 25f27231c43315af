"""File-backed topics: Parquet directories that publishers append to and streams consume."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    lit,
    sha2,
    when,
    xxhash64,
)

from brookmill.functions.times import add_duration
from brookmill.session import create_literal_df
from brookmill.sinks.tables import LogTable

ATTRIBUTES_TYPE = "array<struct<attr_name: string, attr_value: string>>"

# A row with ``heartbeat`` set is not a message. It only signals that time has advanced to its publish_time.
MESSAGE_SCHEMA = (
    "message_id bigint, run_id bigint, publish_time timestamp, delivery_time timestamp, payload string, "
    f"msg_attributes {ATTRIBUTES_TYPE}, topic string, seq bigint, heartbeat boolean"
)

# Topic names that are safe to use as directory names. Other topics are stored under a SHA-256 hash of the name.
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]{0,199}"


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Filter out heartbeat rows and drop the ``heartbeat`` column, if present."""
    return (
        df.filter("heartbeat IS NOT TRUE").drop("heartbeat")
        if "heartbeat" in df.columns
        else df
    )


def to_heartbeats(timestamps_df: DataFrame) -> DataFrame:
    """Convert ``topic`` and ``publish_time`` rows to heartbeats, which signal that no older messages will follow."""
    null_bigint = lit(None).cast("bigint")
    return timestamps_df.withColumns(
        {"run_id": null_bigint, "seq": null_bigint, "heartbeat": lit(True)}
    )


def get_topic_glob(root: str, topic: str) -> str:
    """Return a glob that matches the topic's directory in every commit under ``root``."""
    name = (
        topic
        if re.fullmatch(_SAFE_NAME_PATTERN, topic)
        else f"~{hashlib.sha256(topic.encode()).hexdigest()}"
    )
    return f"{root}/commit=*/name={name}"


def _folder_name(topic: Column) -> Column:
    return when(topic.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), topic).otherwise(
        concat(lit("~"), sha2(topic, 256))
    )


class TopicSink(Protocol):
    """Interface for publishing messages to topics."""

    spark: SparkSession

    def publish(self, messages: DataFrame, commit_id: str | None = None) -> bool:
        """Publish each row's ``payload`` to its ``topic``. Returns False if ``commit_id`` was already published."""


class Topics:
    """A collection of topics under one root directory.

    Each publish is atomic across topics. Otherwise, a reader that saw a partial commit could advance its watermark
    and drop the remaining messages as late data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._table = LogTable.open_or_create(
            spark, root, f"{MESSAGE_SCHEMA}, name string", ["name"]
        )

    def path(self, topic: str) -> str:
        """Return the glob for subscribing to one topic. Subscribe to the root to receive all topics."""
        return get_topic_glob(self.root, topic)

    def publish(self, messages: DataFrame, commit_id: str | None = None) -> bool:
        """Publish each row's ``payload`` to its ``topic``, at most once per ``commit_id``.

        A missing ``message_id`` is derived from ``run_id`` and ``seq``. Timestamps default to the current time and
        attributes to an empty array.
        """
        defaults = {
            "message_id": xxhash64("run_id").bitwiseXOR(col("seq")),
            "publish_time": current_timestamp(),
            "delivery_time": current_timestamp(),
            "msg_attributes": array().cast(ATTRIBUTES_TYPE),
        }
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        return self._table.append(
            messages.withColumns({**missing, "name": _folder_name(col("topic"))}),
            commit_id,
        )

    def heartbeat(self, topic: str, timestamp: datetime) -> None:
        """Signal that no messages older than ``timestamp`` will follow, so that an idle topic's windows close."""
        self._beat(
            create_literal_df(
                self.spark, [(topic, timestamp)], "topic string, publish_time timestamp"
            )
        )

    def announce_silence(self, duration: timedelta) -> None:
        """Send each topic a heartbeat timestamped ``duration`` after its latest message. Used to end a test."""
        self._beat(
            self.read()
            .groupBy("topic")
            .agg(add_duration(F.max("publish_time"), duration).alias("publish_time"))
        )

    def read(self) -> DataFrame:
        """Return all published messages, excluding heartbeats."""
        return drop_heartbeats(self._table.read()).drop("name")

    def _beat(self, timestamps_df: DataFrame) -> None:
        self.publish(to_heartbeats(timestamps_df))
