"""Forecast message volume from its daily seasonality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from brookmill.functions.times import DAY, HOUR, to_micros, period_index, period_start
from brookmill.operators.windows import WINDOW_SIZE
from brookmill.session import materialize

# Window volume is capped at this multiple of (hour-of-day median + 1). The +1 keeps the cap positive in quiet hours.
_BURST_FACTOR = 3


def compute_window_volumes(
    messages: DataFrame, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Return ``day``, ``window_start`` and zero-filled ``volume`` for every window of each UTC day with messages."""
    counts = materialize(
        messages.groupBy(
            period_start(col("publish_time"), window_size).alias("window_start")
        ).count()
    )
    days = counts.select(period_start(col("window_start"), DAY).alias("day")).distinct()
    midnight = unix_micros("day")
    starts = days.withColumn(
        "start",
        explode(
            sequence(
                midnight, midnight + to_micros(DAY) - 1, lit(to_micros(window_size))
            )
        ),
    )
    time_spine = starts.select("day", timestamp_micros("start").alias("window_start"))
    volume = zeroifnull("count").alias("volume")
    return time_spine.join(counts, "window_start", "left").select(
        "day", "window_start", volume
    )


def predict_volumes(history: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``windows``: the mean volume in ``history`` for the same hour of day, or 0 if there is none.

    Bursts do not recur at the same hour, so they are capped before averaging.
    """
    hour = pmod(period_index(col("window_start"), HOUR), lit(DAY // HOUR))
    volume_cap = _BURST_FACTOR * (
        percentile_approx("volume", 0.5).over(Window.partitionBy("hour")) + 1
    )
    capped = history.withColumn("hour", hour).withColumn(
        "volume", least("volume", volume_cap)
    )
    hourly_means = capped.groupBy("hour").agg(avg("volume").alias("predicted"))
    predictions = windows.withColumn("hour", hour).join(
        broadcast(hourly_means), "hour", "left"
    )  # At most 24 rows to broadcast
    return predictions.drop("hour").fillna(0.0, ["predicted"])


def backtest_last_day(
    messages: DataFrame, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Return ``actual`` and ``predicted`` volume for each window of the latest day, training only on earlier days."""
    volumes = materialize(compute_window_volumes(messages, window_size))
    last_day = volumes.select(F.max("day")).scalar()
    holdout = volumes.filter(col("day") == last_day).select(
        "window_start", col("volume").alias("actual")
    )
    return predict_volumes(volumes.filter(col("day") < last_day), holdout)
