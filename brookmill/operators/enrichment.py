"""Enrich lines with UUIDs from a lookup service and compute the service's health metrics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from brookmill.functions.times import HOUR, period_start, utc_date
from brookmill.operators.ordering import last_per_key, running_sum
from brookmill.operators.skew import join_skewed
from brookmill.session import materialize
from brookmill.sources.lookup import HTTP_OK, LookupService, call_succeeded

# Sentinel written instead of a UUID when the lookup fails.
LOOKUP_FAILED = "ERROR"


def mark_failures(df: DataFrame) -> DataFrame:
    """Fill null ``uuid`` values with ``LOOKUP_FAILED``."""
    return df.fillna({"uuid": LOOKUP_FAILED})


def enrich(lines: DataFrame, service: LookupService) -> DataFrame:
    """Add each line's ``uuid``. The service is called once per distinct line, so duplicates get the same value."""
    return mark_failures(
        join_skewed(lines, service(lines.select("line").distinct()), "line")
    )


def resolve_with_retries(
    lines: DataFrame, service_factory: Callable[[int], LookupService], max_attempts: int
) -> DataFrame:
    """Look up each distinct ``line`` with retries, returning its ``attempts``, ``resolved`` flag and ``uuid``.

    ``service_factory`` returns the service for a 1-based attempt number. Only unresolved lines are retried.
    """
    if max_attempts < 1:
        raise ValueError("at least one attempt is needed")
    is_resolved = col("uuid").isNotNull()
    pending = lines.select("line").distinct()
    results = []
    for attempt in range(1, max_attempts + 1):
        responses = materialize(service_factory(attempt)(pending))
        pending = responses.filter(~is_resolved).select("line")
        completed = (
            responses if attempt == max_attempts else responses.filter(is_resolved)
        )
        results.append(
            completed.select(
                "line",
                lit(attempt).alias("attempts"),
                is_resolved.alias("resolved"),
                "uuid",
            )
        )
    return mark_failures(reduce(DataFrame.unionByName, results))


def enrich_as_of(lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``uuid`` and ``answered_at`` from each line's latest successful call as of the end of its load date.

    Only the last successful call of a day can be selected, so each key's calls are reduced to a timeline with one
    entry per day. This turns the as-of join into a lookup that cannot fan out.
    """
    successful_calls = calls.filter(call_succeeded()).select(
        col("lookup_key").alias("line"),
        utc_date(col("called_at")).alias("day"),
        col("called_at").alias("answered_at"),
        "call_id",
        col("response_body").alias("uuid"),
    )
    latest_per_day = last_per_key(
        successful_calls, ["line", "day"], ["answered_at", "call_id"]
    )
    timeline_desc = sort_array(
        collect_list(struct("day", "answered_at", "uuid")), asc=False
    )
    timelines = latest_per_day.groupBy("line").agg(timeline_desc.alias("timeline"))
    as_of_entry = get(
        F.filter("timeline", lambda entry: entry["day"] <= col("load_date")), 0
    )
    enriched = join_skewed(lines, timelines, "line").withColumn("current", as_of_entry)
    return mark_failures(
        enriched.select(*lines.columns, "current.uuid", "current.answered_at")
    )


def compute_hourly_service_health(
    calls: DataFrame, percentiles: Sequence[int] = (50, 99)
) -> DataFrame:
    """Compute calls, distinct keys, failures by type and exact nearest-rank latencies (``p<n>_ms``) per UTC hour."""
    status = col("http_status")
    hourly = calls.withColumn("hour_start", period_start(col("called_at"), HOUR))
    totals = hourly.groupBy("hour_start").agg(
        count("*").alias("calls"),
        count_distinct("lookup_key").alias("distinct_keys"),
        count_if(status.isNull()).alias("io_failures"),
        count_if(status != HTTP_OK).alias("error_pages"),
        count_if(
            (status == HTTP_OK) & (coalesce("response_body", lit("")) == "")
        ).alias("empty_answers"),
    )
    # Use a cumulative histogram because Spark's exact percentile holds a group's values in one task's memory.
    histogram = (
        hourly.filter(col("latency_ms").isNotNull())
        .groupBy("hour_start", "latency_ms")
        .count()
    )
    ranked = running_sum(
        histogram, "count", ["latency_ms"], into="rank", by=["hour_start"]
    )
    sample_counts = ranked.groupBy("hour_start").agg(F.sum("count").alias("measured"))
    reaches_percentile = {
        p: col("rank") * 100 >= col("measured") * p for p in percentiles
    }
    percentile_cols = [
        F.min(when(reaches_percentile[p], col("latency_ms"))).alias(f"p{p}_ms")
        for p in percentiles
    ]
    latencies = (
        ranked.join(sample_counts, "hour_start")
        .groupBy("hour_start")
        .agg(*percentile_cols)
    )
    return totals.join(latencies, "hour_start", "left")
