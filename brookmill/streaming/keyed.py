"""Stateful streaming jobs whose per-key state never expires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.payloads import extract_message_key
from brookmill.operators.sketches import (
    build_distinct_sketches,
    merge_distinct_sketches,
)
from brookmill.sinks.catalog import get_append_target
from brookmill.sinks.tables import KeyedTable, SnapshotTable
from brookmill.streaming.ingest import DELIVERY_COLUMNS
from brookmill.streaming.subscription import Subscription

_DISTINCT_COUNTS_SCHEMA = (
    "day string, grain string, period string, deliveries bigint, distinct_keys bigint, distinct_messages bigint, "
    "key_sketch binary, message_sketch binary"
)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per ``key``: the first by ``order_by`` in the earliest batch containing it. Requires update mode.

    ``dropDuplicates`` would pick an arbitrary row from that batch and send all duplicates of a hot key to one task. An
    aggregation gets a map-side combine instead. A key is new while its first and latest batch timestamps are equal;
    Spark reuses the original timestamp for a replayed batch. The first row is kept in state, so it should be small.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    state_df = (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            F.min(struct("batch_time", *order_by, *value_columns)).alias("first"),
            F.max("batch_time").alias("latest"),
        )
    )
    return (
        state_df.filter(col("first.batch_time") == col("latest"))
        .select(key, "first.*")
        .drop("batch_time")
    )


def deduplicate_messages(source: Subscription, table: str) -> StreamingQuery:
    """Append the first delivery of each ``message_id``, dropping redeliveries no matter how late they arrive.

    State holds IDs but no payloads. New IDs are unioned with their batch's rows and used to filter those rows.
    """
    messages_df = source.whole_commits().rows().select(*DELIVERY_COLUMNS)
    sink = get_append_target(source.spark, table, messages_df.schema)
    new_ids_df = deduplicate_by_key(
        messages_df.select("message_id"), "message_id"
    ).withColumn("is_new", lit(True))
    deliveries_df = messages_df.select(
        "message_id",
        struct("delivery_time", "run_id", "publish_time", "payload").alias("row"),
    )

    def write_batch(batch_df: DataFrame, commit_id: str) -> bool:
        first_deliveries_df = batch_df.groupBy("message_id").agg(
            F.min("row").alias("row"), bool_or("is_new").alias("is_new")
        )
        return sink.append(
            first_deliveries_df.filter("is_new").select("message_id", "row.*"),
            commit_id,
        )

    return source.start(
        deliveries_df.unionByName(new_ids_df, allowMissingColumns=True),
        write_batch,
        mode="update",
    )


def track_latest_messages(source: Subscription, table: str) -> StreamingQuery:
    """Maintain a key-value table of each key's most recently published message and its ``deliveries`` count.

    Running totals are kept in streaming state, and each batch upserts only the keys that changed.
    """
    latest = F.max(struct("publish_time", "message_id", "delivery_time", "payload"))
    latest_messages_df = (
        source.rows()
        .groupBy(extract_message_key(col("payload")).alias("msg_key"))
        .agg(latest.alias("latest"), count("*").alias("deliveries"))
        .select(
            "msg_key",
            "latest.message_id",
            "latest.publish_time",
            "latest.payload",
            "deliveries",
        )
    )
    sink = KeyedTable.open_or_create(
        source.spark, table, latest_messages_df.schema, key=["msg_key"]
    )
    return source.start(latest_messages_df, sink.batch_writer(), mode="update")


def track_distinct_counts(source: Subscription, table: str) -> StreamingQuery:
    """Maintain approximate distinct counts of keys and message IDs per hour, per day and overall.

    The table stores each period's sketches alongside its counts, and every batch is merged into them.
    """
    sink = SnapshotTable.open_or_create(
        source.spark, table, _DISTINCT_COUNTS_SCHEMA, ["day"]
    )

    def with_day(sketches_df: DataFrame) -> DataFrame:
        return sketches_df.withColumn("day", substring_index("period", "T", 1))

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        sink.merge(
            with_day(build_distinct_sketches(batch_df)),
            lambda df: with_day(merge_distinct_sketches(df)),
            commit_id,
        )

    return source.start(
        source.rows().select("message_id", "publish_time", "payload"), write_batch
    )
