"""Message delivery audits: late data, duplicates, backlog, throughput and message loss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from brookmill.functions.columns import prevent_inlining
from brookmill.functions.payloads import extract_message_number
from brookmill.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    period_index,
    period_start,
    add_duration,
)
from brookmill.operators.ordering import first_per_key, running_max, running_sum
from brookmill.operators.skew import HotKeys, join_skewed
from brookmill.operators.windows import WINDOW_SIZE
from brookmill.session import materialize

# Sequence numbers have 31 bits, so a block size of 2**16 gives at most 2**15 blocks per run.
_BLOCK_BITS = 16


def deduplicate_deliveries(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest delivery of each message, with ``message_id``, ``delivery_time`` and the given columns."""
    return first_per_key(
        messages.select("message_id", "delivery_time", *columns),
        ["message_id"],
        ["delivery_time"],
    )


def with_lateness(
    messages: DataFrame, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Add ``window_end`` and, for rows that arrived after their window closed, ``late_micros``.

    Lateness is the watermark (the maximum publish time among strictly earlier deliveries) minus the window end.
    """
    # Ties on delivery time are ordered by publish time. A row and the tied rows preceding it were all published before
    # its window end, so including them in the running maximum does not affect its lateness.
    watermarked_df = running_max(
        messages,
        unix_micros("publish_time"),
        unix_micros("delivery_time"),
        into="high_mark",
    )
    window_end = add_duration(
        period_start(col("publish_time"), window_size), window_size
    )
    lateness = col("high_mark") - unix_micros(window_end)
    late_micros = when(lateness >= 0, lateness)
    return watermarked_df.select(
        *messages.columns,
        window_end.alias("window_end"),
        late_micros.alias("late_micros"),
    )


def get_late_messages(
    messages: DataFrame, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Return the deliveries that a windowed job with no allowed lateness would drop."""
    return with_lateness(messages, window_size).filter(col("late_micros").isNotNull())


def compute_allowed_lateness_losses(
    messages: DataFrame,
    thresholds: Sequence[timedelta],
    window_size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """For each allowed-lateness threshold, compute dropped rows, affected windows and the fraction of rows dropped."""
    dropped_counts = [
        count_if(col("late_micros") >= to_micros(threshold)) for threshold in thresholds
    ]
    window_stats = (
        with_lateness(messages.select("delivery_time", "publish_time"), window_size)
        .groupBy("window_end")
        .agg(count("*").alias("rows"), array(*dropped_counts).alias("lost"))
    )
    loss_metrics = [
        struct(
            lit(threshold // SECOND).alias("allowance_seconds"),
            zeroifnull(F.sum(col("lost")[index])).alias("lost_rows"),
            count_if(col("lost")[index] > 0).alias("affected_windows"),
            zeroifnull(F.sum(col("lost")[index]) / F.sum("rows")).alias("lost_share"),
        )
        for index, threshold in enumerate(thresholds)
    ]
    return window_stats.agg(array(*loss_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def compute_backlog_by_minute(messages: DataFrame) -> DataFrame:
    """For each active minute, count messages ``published`` and first ``delivered``, and the closing ``backlog``."""
    minute_cols = [
        period_start(col(name), MINUTE) for name in ("publish_time", "delivery_time")
    ]
    minute_counts = (
        deduplicate_deliveries(messages, "publish_time")
        .select(posexplode(array(*minute_cols)).alias("step", "minute_start"))
        .groupBy("minute_start")
        .agg(
            count_if(col("step") == 0).alias("published"),
            count_if(col("step") == 1).alias("delivered"),
        )
        .withColumn("growth", col("published") - col("delivered"))
    )
    return running_sum(minute_counts, "growth", ["minute_start"], into="backlog").drop(
        "growth"
    )


def audit_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile requested and delivered counts for each run that has deliveries or sends names (has no template).

    ``deliveries`` > ``messages`` indicates redeliveries. ``messages`` > ``numbers_seen`` indicates resends or
    unparseable sequence numbers. ``missing`` counts requested sequence numbers that were never delivered.
    """
    sequence_number = col("number")
    requested = col("requested")
    requests = runs.select(
        "run_id", col("num_messages").alias("requested"), "template_name"
    )
    run_messages = messages.filter(col("run_id").isNotNull())
    delivery_counts = run_messages.groupBy("run_id").agg(
        count("*").alias("deliveries"), count_distinct("message_id").alias("messages")
    )
    sequence_counts = (
        join_skewed(
            _extract_sequence_numbers(messages),
            requests.drop("template_name"),
            "run_id",
            hot=HotKeys.find(run_messages, "run_id"),
        )
        .filter(requested.isNull() | (sequence_number <= requested))
        .groupBy("run_id")
        .agg(count_distinct(sequence_number).alias("numbers_seen"))
    )
    missing_count = when(
        requested.isNotNull(), greatest(requested - col("numbers_seen"), lit(0))
    )
    return (
        delivery_counts.join(sequence_counts, "run_id", "left")
        .join(requests, "run_id", "full")
        .filter(col("deliveries").isNotNull() | col("template_name").isNull())
        .fillna(0, ["deliveries", "messages", "numbers_seen"])
        .select(
            "run_id",
            "requested",
            "deliveries",
            "messages",
            "numbers_seen",
            missing_count.alias("missing"),
        )
    )


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find the maximal ranges of missing sequence numbers below each run's highest delivered number.

    One run may send most of the messages, so sequence numbers are partitioned into blocks to avoid skew. Gaps are
    found within each block, then between blocks using only each block's minimum and maximum.
    """
    sequence_numbers = (
        _extract_sequence_numbers(messages)
        .distinct()
        .withColumn("block", shiftright("number", _BLOCK_BITS))
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("number")
    neighbour_cols = {
        "before": lag("number").over(block_window),
        "next": lead("number").over(block_window),
    }
    is_interior = (
        coalesce(col("before") + 1 == col("number"), lit(False))
        & col("next").isNotNull()
    )
    boundaries = materialize(
        sequence_numbers.withColumns(neighbour_cols).filter(~is_interior)
    )
    intra_block_pairs = boundaries.select(
        "run_id", "before", col("number").alias("after")
    )
    block_bounds = boundaries.groupBy("run_id", "block").agg(
        F.min("number").alias("after"), F.max("number").alias("last")
    )
    previous_block_max = lag("last", default=0).over(
        Window.partitionBy("run_id").orderBy("block")
    )
    inter_block_pairs = block_bounds.select(
        "run_id", previous_block_max.alias("before"), "after"
    )
    before, after = col("before"), col("after")
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .filter(after - before > 1)
        .select(
            "run_id",
            (before + 1).alias("first_missing"),
            (after - 1).alias("last_missing"),
            (after - before - 1).alias("missing"),
        )
    )


def find_undelivered(expected_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the rows of ``expected_df`` with no matching delivery on (``run_id``, ``seq``)."""
    delivered_df = (
        _extract_sequence_numbers(messages)
        .withColumnRenamed("number", "seq")
        .distinct()
    )
    return expected_df.join(delivered_df, ["run_id", "seq"], "anti")


def compute_run_throughput(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run with a target rate, compute mean and peak QPS and the number of seconds that met the target."""
    counts_per_second = (
        deduplicate_deliveries(messages, "run_id", "publish_time")
        .groupBy("run_id", period_index(col("publish_time"), SECOND).alias("second"))
        .count()
    )
    target_rates = runs.filter(col("qps") > 0).select(
        "run_id", col("qps").alias("target_qps")
    )
    return (
        counts_per_second.join(target_rates, "run_id")
        .groupBy("run_id", "target_qps")
        .agg(
            F.sum("count").alias("messages"),
            (F.max("second") - F.min("second") + 1).alias("span_seconds"),
            F.max("count").alias("peak_qps"),
            count_if(col("count") >= col("target_qps")).alias("seconds_on_target"),
        )
        .withColumn("achieved_qps", col("messages") / col("span_seconds"))
    )


def _extract_sequence_numbers(messages: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``number`` for each delivery with a non-null run id and a positive sequence number."""
    sequence_number = prevent_inlining(
        extract_message_number(col("payload")).cast("bigint")
    )
    run_messages = messages.filter(col("run_id").isNotNull())
    return run_messages.select("run_id", sequence_number.alias("number")).filter(
        col("number") >= 1
    )
