"""Enrichment jobs that persist state between runs: a lookup cache and a table of unresolved lines to replay."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from brookmill.operators.enrichment import mark_failures, resolve_with_retries
from brookmill.sinks.tables import AppendTable, replace_rows
from brookmill.sources.lookup import LookupService


class LookupCache:
    """Table-backed cache of successful lookups, so that a resolved line is never requested again."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable.open_or_create(
            spark, path, "line string, uuid string, cached_on date"
        )

    def resolve(
        self, lines: DataFrame, load_date: date, service: LookupService
    ) -> None:
        """Look up each distinct uncached line once and cache the successful results. Failures are not cached."""
        cache_misses_df = (
            lines.select("line").distinct().join(self.table.read(), "line", "anti")
        )
        resolved_df = service(cache_misses_df).filter(col("uuid").isNotNull())
        self.table.append(resolved_df.withColumn("cached_on", lit(load_date)))

    def served(self, lines: DataFrame) -> DataFrame:
        """Return the ``uuid`` and ``source`` ('cache', 'service' or 'failed') per resolved load and distinct line."""
        load_date = col("load_date")
        cached_on = col("cached_on")
        source = (
            when(cached_on < load_date, "cache")
            .when(cached_on == load_date, "service")
            .otherwise("failed")
        )
        uuid = when(cached_on <= load_date, col("uuid"))
        requests_df = (
            lines.select("load_date", "line")
            .distinct()
            .join(self.table.read(), "line", "left")
        )
        return mark_failures(
            requests_df.select(
                "load_date", "line", source.alias("source"), uuid.alias("uuid")
            )
        )


def retry_lookups(
    lines: DataFrame,
    service_factory: Callable[[int], LookupService],
    max_attempts: int,
    unresolved_table: str,
) -> DataFrame:
    """Look up lines using ``resolve_with_retries``, and save the unresolved ones to a table for replay."""
    results_df = resolve_with_retries(lines, service_factory, max_attempts)
    replace_rows(
        results_df.filter(~col("resolved")).select("line", "attempts"), unresolved_table
    )
    return results_df
