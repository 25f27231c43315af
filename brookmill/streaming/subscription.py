"""Subscriptions: a streaming DataFrame paired with the checkpoint that tracks its read progress."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.event_clock import EVENT_CLOCK, with_event_clock
from brookmill.functions.times import to_interval_string, add_duration
from brookmill.session import scoped_settings
from brookmill.sinks.catalog import get_append_target
from brookmill.sinks.topics import MESSAGE_SCHEMA, get_topic_glob, drop_heartbeats
from brookmill.sources.sequences import stream_clock_ticks
from brookmill.sources.text_files import FILE_STREAM_OPTIONS
from brookmill.storage import Location
from brookmill.streaming.kafka import (
    KAFKA_SCHEME,
    get_source_options,
    stream_kafka_topic,
)
from brookmill.streaming.notes import CheckpointMetadata

# Writes one micro-batch under a commit id, and returns False if it skipped the batch as already written.
BatchWriter = Callable[[DataFrame, str], bool | None]

NO_LATENESS = timedelta(0)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Hadoop already checksums local files, and Spark's default checkpoint file manager spawns a process per rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Subscription:
    """The input of a streaming job. Restarting the job with the same ``checkpoint`` resumes it.

    ``stream`` can be any replayable streaming DataFrame with the columns the job needs. With ``drain``, the job
    processes the available data and stops; otherwise it polls for new input once per ``trigger_interval``.
    ``splits_commits`` indicates that a published commit may span micro-batches. With ``close_after``, windows close
    that long after their end in wall-clock time, even if the topic is idle. State is stored in RocksDB, so it can
    exceed the heap size.
    """

    stream: DataFrame
    checkpoint: str
    drain: bool = False
    trigger_interval: timedelta = timedelta(0)
    splits_commits: bool = False
    close_after: timedelta | None = None

    @property
    def spark(self) -> SparkSession:
        """The session that reads the stream."""
        return self.stream.sparkSession

    @property
    def notes(self) -> CheckpointMetadata:
        """The checkpoint metadata persisted when the job first starts."""
        return CheckpointMetadata(self.spark, self.checkpoint)

    def rows(self) -> DataFrame:
        """Return the stream with heartbeats filtered out."""
        return drop_heartbeats(self.stream)

    def whole_commits(self) -> Subscription:
        """Return this subscription, or raise ``ValueError`` if a commit may span micro-batches.

        Use this for jobs whose result depends on batch boundaries.
        """
        if self.splits_commits:
            raise ValueError(
                "this job must read each publish whole, so its batches cannot be limited in size"
            )
        return self

    def timed_rows(
        self, time_column: str = "publish_time", lateness: timedelta = NO_LATENESS
    ) -> DataFrame:
        """Like ``rows``, but add a watermarked event-time column derived from ``time_column``.

        The watermark trails the latest event time by ``lateness``. Heartbeats also advance it.
        """
        stream = self.whole_commits().stream
        if self.close_after is not None:
            heartbeat_time = add_duration(col("until"), -self.close_after).alias(
                time_column
            )
            heartbeats_df = stream_clock_ticks(self.spark).select(
                heartbeat_time, lit(True).alias("heartbeat")
            )
            stream = stream.unionByName(heartbeats_df, allowMissingColumns=True)
        watermarked_df = with_event_clock(stream, time_column).withWatermark(
            EVENT_CLOCK, to_interval_string(lateness)
        )
        # observe() blocks predicate pushdown, so every row can advance the watermark before it is filtered.
        return drop_heartbeats(
            watermarked_df.observe(time_column, F.max(time_column).alias("newest"))
        )

    def start(
        self,
        df: DataFrame,
        batch_writer: BatchWriter,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch of ``df`` to ``batch_writer``.

        Commit ids are unique across batches and subscriptions, and a batch replayed after a restart keeps its id.
        Writers that are idempotent on the commit id therefore get exactly-once semantics.
        """
        stream_id = self.notes.remember("stream-id", uuid.uuid4().hex)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_writer(batch_df, f"{stream_id}-{batch_id}") is False:
                # Spark can only advance an operator's state if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": to_interval_string(self.trigger_interval)}
        )
        stream_writer = (
            df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
        )
        with scoped_settings(
            self.spark, {**self._default_settings(), **(settings or {})}
        ):
            return stream_writer.foreachBatch(write_batch).start()

    def append_to(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Append ``df`` to a table exactly once, creating the table from its schema if it does not exist."""
        target = get_append_target(self.spark, table, df.schema, partition_by)
        return self.start(df, target.append, settings=settings)

    def _default_settings(self) -> dict[str, str]:
        """Return the default Spark settings for keys that the session has not set."""
        local_conf = (
            _LOCAL_CHECKPOINT_CONF
            if Location(self.spark, self.checkpoint).is_local()
            else {}
        )
        defaults = local_conf | _ROCKSDB_STATE_CONF
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed everything published before this call."""
    # The first call may return because of a source poll that started before the latest publish.
    query.processAllAvailable()
    query.processAllAvailable()


def subscribe(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    drain: bool = False,
    trigger_interval: timedelta = timedelta(0),
    batch_bytes: int | None = None,
    source_topic: str | None = None,
    close_after: timedelta | None = None,
) -> Subscription:
    """Subscribe to a folder of Parquet message files, or to ``kafka://<servers>/<topic>?<options>``.

    ``source_topic`` picks one topic out of a folder of topics. ``batch_bytes`` limits how much of a folder one
    micro-batch reads; jobs whose result could change by that refuse it.
    """
    if source.startswith(KAFKA_SCHEME):
        options = get_source_options(spark, source)
        stream = stream_kafka_topic(spark, options)
        is_rate_limited = "maxoffsetspertrigger" in map(str.lower, options)
    else:
        limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            **FILE_STREAM_OPTIONS, **limit_options
        )
        stream = reader.parquet(
            get_topic_glob(source, source_topic) if source_topic else source
        )
        is_rate_limited = bool(limit_options)
    return Subscription(
        stream, checkpoint, drain, trigger_interval, is_rate_limited, close_after
    )
