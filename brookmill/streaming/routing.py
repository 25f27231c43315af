"""Streaming jobs that route messages by keyword."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import period_start
from brookmill.operators.routing import keyword_label
from brookmill.operators.rules import RuleMatcher
from brookmill.operators.windows import WINDOW_SIZE, with_window_day
from brookmill.session import cached
from brookmill.sinks.catalog import get_append_target
from brookmill.sinks.tables import KeyedTable
from brookmill.streaming.ingest import DELIVERY_COLUMNS, publish_day
from brookmill.streaming.subscription import Subscription

_RULE_COUNTS_SCHEMA = "window_day date, window_start timestamp, rule_id bigint, label string, msg_count bigint"


def route_to_folders(
    source: Subscription, output_folder: str, keywords: Sequence[str]
) -> StreamingQuery:
    """Append each message to its ``label=<label>/publish_day=<day>`` partition.

    The output is Parquet rather than text because a payload may be null or contain line breaks.
    """
    label = keyword_label(col("payload"), keywords).alias("label")
    labeled_df = source.rows().select(label, publish_day(), "message_id", "payload")
    return source.append_to(
        output_folder, labeled_df, partition_by=["label", "publish_day"]
    )


def archive_and_count_rules(
    source: Subscription,
    matcher: RuleMatcher,
    archive_table: str,
    counts_table: str,
    size: timedelta = WINDOW_SIZE,
) -> StreamingQuery:
    """Archive every message and count messages per window and winning rule, reading the source only once.

    Each batch is written to both tables exactly once, so after every batch the counts sum to the archive's row count.
    """
    messages_df = source.rows().select(*DELIVERY_COLUMNS)
    archive_sink = get_append_target(source.spark, archive_table, messages_df.schema)
    key_columns = ["window_day", "window_start", "rule_id", "label"]
    counts_sink = KeyedTable.open_or_create(
        source.spark,
        counts_table,
        _RULE_COUNTS_SCHEMA,
        key_columns[:1],
        key_columns,
        {"msg_count": "sum"},
    )
    merge_counts = counts_sink.batch_writer()

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        with cached(batch_df):
            archive_sink.append(batch_df, commit_id)
            windowed_df = batch_df.select(
                period_start(col("publish_time"), size).alias("window_start"), "payload"
            )
            routed_df = with_window_day(matcher.with_winner(windowed_df, "payload"))
            merge_counts(
                routed_df.groupBy(*key_columns).agg(count("*").alias("msg_count")),
                commit_id,
            )

    return source.start(messages_df, write_batch)
