"""Generate number sequences, distributing even a single long range across the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
)

from brookmill.session import get_shuffle_partitions

_BLOCK_SIZE = 1 << 12
_SPAN_SIZE = _BLOCK_SIZE << 16


def _split_ranges(ranges_df: DataFrame, size: int) -> DataFrame:
    starts_df = ranges_df.withColumn(
        "_first", explode(sequence("_first", "_last", lit(size)))
    )
    return starts_df.withColumn(
        "_last", col("_first") + least(col("_last") - col("_first"), lit(size - 1))
    )


def expand_ranges(df: DataFrame, first: Column, last: Column, into: str) -> DataFrame:
    """Explode each row into one row per number from ``first`` to ``last`` inclusive, or none if ``last < first``.

    Ranges are split into blocks and repartitioned before the final explode, so a single long range uses every core
    and the expanded rows are never shuffled.
    """
    ranges_df = df.withColumns(
        {"_first": first.cast("bigint"), "_last": last.cast("bigint")}
    )
    blocks_df = _split_ranges(
        _split_ranges(ranges_df.filter(col("_first") <= col("_last")), _SPAN_SIZE),
        _BLOCK_SIZE,
    )
    repartitioned_df = blocks_df.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned_df.withColumn(into, explode(sequence("_first", "_last"))).drop(
        "_first", "_last"
    )


def stream_clock_ticks(spark: SparkSession) -> DataFrame:
    """Return an unbounded stream with one row per wall-clock second, emitted after that second ends.

    ``since`` and ``until`` are the interval bounds. ``since`` is null in the first row, which covers all earlier time.
    The start time is checkpointed, so a restart replays the same rows and backfills the downtime.
    """
    ticks_df = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", 1)
        .option("numPartitions", 1)
        .load()
    )
    return ticks_df.select(
        when(col("value") > 0, col("timestamp")).alias("since"),
        timestamp_millis(unix_millis("timestamp") + 1000).alias("until"),
    )
