"""Plans for ingesting the message stream into tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brookmill.operators.messages import extract_numbers, add_progress_markers
from brookmill.plans.inputs import subscribe_to_table
from brookmill.session import scratch_path, new_work_path
from brookmill.sinks.tables import append_rows, read_table
from brookmill.sources.dataset import load_table
from brookmill.streaming.ingest import (
    archive_messages,
    ingest_from,
    ingest_measured,
    ingest_messages,
    load_test_table,
    quarantine_poison,
    total_measures,
)
from brookmill.streaming.keyed import deduplicate_messages, track_latest_messages
from brookmill.streaming.replay import ReplaySource, replay

READER_START = datetime(2024, 3, 10, tzinfo=UTC)
FIRST_RUN_CUTOFF = datetime(2024, 3, 10, 12, tzinfo=UTC)
POISON_MARKER = "50"
MARKER_INTERVALS = {"testing": 1_000_000, "testing_1000": 1_000}


def stream_messages_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream every payload into a new table with the five-column envelope schema, and return the table."""
    table_path = new_work_path(spark, "messages")
    ingest_messages(
        subscribe_to_table(spark, sf_dir, "topic_messages"), table_path
    ).awaitTermination()
    return read_table(spark, table_path)


def stream_bulk_rows_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load-test a new table with one constant row per streamed message, and return the table."""
    table_path = new_work_path(spark, "bulk-rows")
    load_test_table(
        subscribe_to_table(spark, sf_dir, "topic_messages"), table_path
    ).awaitTermination()
    return read_table(spark, table_path)


def stream_from_start_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and return only the messages published at or after a fixed start time."""
    table_path = new_work_path(spark, "messages")
    ingest_from(
        subscribe_to_table(spark, sf_dir, "topic_messages"), table_path, READER_START
    ).awaitTermination()
    return read_table(spark, table_path)


def stream_poison_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the stream, quarantining poison messages, and union both tables with a ``destination`` column."""
    main_path = new_work_path(spark, "messages")
    quarantine_path = new_work_path(spark, "quarantine")
    source = subscribe_to_table(spark, sf_dir, "topic_messages")
    quarantine_poison(
        source, main_path, quarantine_path, POISON_MARKER
    ).awaitTermination()
    valid_messages = read_table(spark, main_path).select(
        lit("main").alias("destination"), "*"
    )
    return valid_messages.union(
        read_table(spark, quarantine_path).select(lit("quarantine"), "*")
    )


def stream_ingest_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the stream while recording per-batch metrics, and return the aggregated metrics."""
    metrics_path = new_work_path(spark, "metrics")
    source = subscribe_to_table(spark, sf_dir, "topic_messages")
    ingest_measured(
        source, new_work_path(spark, "messages"), metrics_path
    ).awaitTermination()
    return total_measures(read_table(spark, metrics_path))


def stream_archive_with_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive deliveries up to a cutoff, restart the query to process the rest, and return the archive."""
    table_path = new_work_path(spark, "archive")
    with scratch_path(spark, "replay") as replay_dir:
        source = ReplaySource(
            load_table(spark, sf_dir, "topic_messages"), "delivery_time", replay_dir
        )
        for run_number, cutoff in enumerate((FIRST_RUN_CUTOFF, None), start=1):
            source.release(cutoff)
            archive_messages(
                source.subscription, table_path, run_number
            ).awaitTermination()
    return read_table(spark, table_path)


def stream_dedup_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay messages in delivery order, deduplicate redeliveries, and return the resulting table."""
    table_path = new_work_path(spark, "messages")
    messages = load_table(spark, sf_dir, "topic_messages")
    replay(
        lambda source: deduplicate_messages(source, table_path),
        {"delivery_time": messages},
    )
    return read_table(spark, table_path)


def stream_latest_message_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay messages in delivery order and return the latest message and delivery count for each key."""
    table_path = new_work_path(spark, "latest")
    messages = load_table(spark, sf_dir, "topic_messages")
    replay(
        lambda source: track_latest_messages(source, table_path),
        {"delivery_time": messages},
    )
    return read_table(spark, table_path)


def mark_every_millionth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load messages numbered in delivery order, marking every millionth and thousandth row, and return them."""
    marked_messages = add_progress_markers(
        load_table(spark, sf_dir, "topic_messages"), MARKER_INTERVALS
    )
    return append_rows(marked_messages, new_work_path(spark, "marked")).read()


def message_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the number from each ``<name>, <n>`` message, or report why parsing failed."""
    return extract_numbers(load_table(spark, sf_dir, "topic_messages"))
