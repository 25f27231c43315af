"""Cluster capacity planning for scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
)

from brookmill.functions.columns import integer_divide
from brookmill.functions.times import HOUR, to_micros, period_index, period_start
from brookmill.operators.generation import due_time
from brookmill.operators.ordering import running_sum
from brookmill.sources.sequences import expand_ranges

# Publisher sizing heuristic: messages per second that one core can reliably sustain.
QPS_PER_CORE = 2500


def scheduled_load(runs: DataFrame, qps_per_core: int = QPS_PER_CORE) -> DataFrame:
    """Return the combined ``peak_qps`` and required ``cores`` for each UTC hour with an active rate-limited run.

    The combined rate changes only when a run starts or ends, so a running sum over those events and the hour
    boundaries between them avoids a self-join. Runs without a topic are never published and are excluded.
    Runs without ``num_messages`` are unbounded; the report stops at the last start or end of any run.
    """
    qps = col("qps")
    num_messages = col("num_messages")
    rate_limited_runs = runs.filter(
        col("topic").isNotNull()
        & (qps > 0)
        & (num_messages.isNull() | (num_messages > 0))
    )
    start_event = struct(col("start_time").alias("instant"), qps.alias("change"))
    end_event = struct(due_time(num_messages).alias("instant"), (-qps).alias("change"))
    events = rate_limited_runs.select(inline(array(start_event, end_event))).filter(
        col("instant").isNotNull()
    )
    hour_index = period_index(col("instant"), HOUR)
    hour_bounds = events.agg(
        F.min(hour_index).alias("first"), F.max(hour_index).alias("last")
    )
    hours = expand_ranges(hour_bounds, col("first"), col("last"), into="hour_no")
    rate_changes = (
        events.union(
            hours.select(timestamp_micros(col("hour_no") * to_micros(HOUR)), lit(0))
        )
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    return (
        running_sum(rate_changes, "change", ["instant"], into="rate")
        .groupBy(period_start(col("instant"), HOUR).alias("hour_start"))
        .agg(F.sum("starts").alias("runs_started"), F.max("rate").alias("peak_qps"))
        .filter((col("runs_started") > 0) | (col("peak_qps") > 0))
        .withColumn("cores", integer_divide(col("peak_qps") - 1, qps_per_core) + 1)
    )
