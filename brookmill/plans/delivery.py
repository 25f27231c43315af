"""Plans for auditing message delivery and estimating subscription traffic metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brookmill.operators.delivery import (
    compute_run_throughput,
    compute_allowed_lateness_losses,
    audit_runs,
    compute_backlog_by_minute,
    get_late_messages,
    find_sequence_gaps,
)
from brookmill.operators.sketches import estimate_delay_quantiles, find_heavy_hitters
from brookmill.plans.inputs import subscribe_to_table
from brookmill.session import new_work_path
from brookmill.sinks.tables import read_table
from brookmill.sources.dataset import load_table
from brookmill.streaming.keyed import track_distinct_counts

ALLOWED_LATENESS_CANDIDATES = tuple(
    timedelta(minutes=minutes) for minutes in (0, 1, 5, 30, 120, 1440)
)


def late_message_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deliveries that arrived after their window closed, with the fields needed to replay them."""
    late_messages = get_late_messages(
        load_table(spark, sf_dir, "topic_messages").drop("run_id")
    )
    return late_messages.select(
        "message_id", "delivery_time", "window_end", "late_micros", "payload"
    )


def lateness_allowance_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the data dropped at each allowed lateness from zero to one day, to help tune the windowed jobs."""
    return compute_allowed_lateness_losses(
        load_table(spark, sf_dir, "topic_messages"), ALLOWED_LATENESS_CANDIDATES
    )


def subscription_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-minute backlog of published but undelivered messages."""
    return compute_backlog_by_minute(load_table(spark, sf_dir, "topic_messages"))


def run_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare requested and delivered message counts for each run that publishes names."""
    return audit_runs(
        load_table(spark, sf_dir, "topic_messages"),
        load_table(spark, sf_dir, "publish_runs"),
    )


def run_sequence_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ranges of missing sequence numbers for each run."""
    return find_sequence_gaps(load_table(spark, sf_dir, "topic_messages"))


def run_achieved_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare achieved and target throughput for each run that publishes game events."""
    return compute_run_throughput(
        load_table(spark, sf_dir, "game_messages"),
        load_table(spark, sf_dir, "publish_runs"),
    )


def approx_delivery_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the hourly median and tail publish-to-delivery latency."""
    return estimate_delay_quantiles(
        load_table(spark, sf_dir, "topic_messages"), percentiles=(50, 90, 99)
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: keys with at least 1% of a day's messages, which would overload a per-key file or counter."""
    return find_heavy_hitters(
        load_table(spark, sf_dir, "topic_messages"), min_share=0.01, error=0.001
    )


def stream_approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the messages through distinct-count sketches and return hourly, daily and all-time estimates."""
    table_path = new_work_path(spark, "distinct-counts")
    track_distinct_counts(
        subscribe_to_table(spark, sf_dir, "topic_messages"), table_path
    ).awaitTermination()
    return read_table(spark, table_path).select(
        "grain", "period", "deliveries", "distinct_keys", "distinct_messages"
    )
