"""Publish recorded messages to a live topic, sending heartbeats when it is idle so that downstream windows close."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brookmill.functions.times import HOUR, SECOND
from brookmill.session import get_micro_batch_bytes, scratch_path
from brookmill.sinks.topics import Topics
from brookmill.storage import Location
from brookmill.streaming.replay import get_batch_boundaries, write_time_slices

_POLL_SECONDS = 0.02


class Playback:
    """Partitions recorded messages by hour in one pass and publishes them oldest first with their original timestamps.

    The topic's event time follows the recording, advancing to the end of the last published hour. When nothing has been
    sent for ``idle_after``, a background thread sends a heartbeat with that time. It never advances past an unsent
    message, so publisher pauses cannot cause late data.
    """

    def __init__(
        self,
        messages: DataFrame,
        topics: Topics,
        topic: str,
        staging_dir: str,
        idle_after: timedelta,
    ):
        self._topics = topics
        self._topic = topic
        self._schema = messages.schema
        self._idle_seconds = idle_after.total_seconds()
        self._hours = write_time_slices(
            messages,
            "publish_time",
            Location(topics.spark, staging_dir) / "hours",
            HOUR,
        )
        self._clock: datetime | None = None
        self._announced: datetime | None = None
        self._last_sent = time.monotonic()
        self._sending = threading.Lock()
        self._closed = threading.Event()
        self._thread = ThreadPoolExecutor(1)
        self._watch = self._thread.submit(self._announce_silences)

    def publish(self, until: datetime | None = None) -> None:
        """Publish the hourly partitions that end by ``until`` (default: all remaining) in micro-batch-sized commits."""
        spark = self._topics.spark
        sizes = {
            end: partition.size()
            for end, partition in self._hours.items()
            if until is None or end <= until
        }
        for batch_end in get_batch_boundaries(sizes, get_micro_batch_bytes(spark)):
            batch_hours = [end for end in self._hours if end <= batch_end]
            batch_df = spark.read.schema(self._schema).parquet(
                *(self._hours[end].path for end in batch_hours)
            )
            with self._sending:
                self._topics.publish(batch_df.withColumn("topic", lit(self._topic)))
                self._clock, self._last_sent = batch_end, time.monotonic()
            self._hours = {
                end: partition
                for end, partition in self._hours.items()
                if end > batch_end
            }

    def stay_silent(self) -> None:
        """Block until the idle heartbeat has been sent. Re-raise the background thread's error if sending failed."""
        while self._announced != self._clock:
            if self._watch.done():
                raise self._watch.exception() or InterruptedError(
                    "the playback is closed"
                )
            time.sleep(_POLL_SECONDS)

    def close(self) -> None:
        """Stop the heartbeat thread."""
        self._closed.set()
        self._thread.shutdown()

    def _announce_silences(self) -> None:
        while not self._closed.wait(_POLL_SECONDS):
            with self._sending:
                if (
                    self._announced != self._clock
                    and time.monotonic() - self._last_sent >= self._idle_seconds
                ):
                    self._topics.heartbeat(self._topic, self._clock)
                    self._announced = self._clock


@contextmanager
def open_playback(
    messages: DataFrame, topics: Topics, topic: str, idle_after: timedelta = SECOND / 4
) -> Iterator[Playback]:
    """Yield a ``Playback`` of ``messages`` and close it on exit."""
    with scratch_path(topics.spark, "playback") as staging_dir:
        playback = Playback(messages, topics, topic, staging_dir, idle_after)
        try:
            yield playback
        finally:
            playback.close()


def play_back(messages: DataFrame, topics: Topics, topic: str) -> None:
    """Republish messages in time order with their original timestamps, then close the last windows with a heartbeat."""
    with open_playback(messages, topics, topic) as playback:
        playback.publish()
        playback.stay_silent()
