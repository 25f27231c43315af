"""Plans for enriching contact lines with lookup service UUIDs. Where noted, the call log simulates the service."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brookmill.functions.times import DAY, is_on_utc_day, utc_midnight
from brookmill.jobs.enrichment import LookupCache, retry_lookups
from brookmill.operators.contact_history import get_load_dates
from brookmill.operators.enrichment import (
    enrich,
    enrich_as_of,
    compute_hourly_service_health,
)
from brookmill.operators.ordering import top_per_key
from brookmill.operators.skew import HotKeys
from brookmill.session import materialize, new_work_path
from brookmill.sinks.tables import read_table
from brookmill.sources.dataset import load_table
from brookmill.sources.lookup import (
    CONF_PREFIX,
    LookupService,
    call_succeeded,
    create_client_service,
    create_http_service,
    create_log_replay_service,
    offline_client,
)
from brookmill.streaming.contacts import join_lines_with_lookup_calls
from brookmill.streaming.replay import replay

ENDPOINT_SETTING = f"{CONF_PREFIX}.endpoint"
MAX_ATTEMPTS = 4


def enrich_by_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each line with a UUID by calling the offline client from the executors."""
    lines = load_table(spark, sf_dir, "contact_lines").select("line_id", "line")
    return enrich(lines, create_client_service(lambda: offline_client)).select(
        "line_id", "line", "uuid"
    )


def enrich_by_live_service(
    spark: SparkSession, sf_dir: str, connect: Callable | None = None
) -> DataFrame:
    """Give every line a UUID from the remote service that the setting ``spark.brookmill.lookup.endpoint`` names.

    ``connect`` replaces the standard HTTP connection, for instance with one that goes through a proxy.
    """
    endpoint = spark.conf.get(ENDPOINT_SETTING, None)
    if not endpoint:
        raise ValueError(f"set {ENDPOINT_SETTING} to the address of the lookup service")
    lines = load_table(spark, sf_dir, "contact_lines").select("line_id", "line")
    return enrich(lines, create_http_service(spark, endpoint, connect)).select(
        "line_id", "line", "uuid"
    )


def enrich_with_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each distinct line, making up to four attempts. Attempt k replays the line's k-th logged call."""
    calls = load_table(spark, sf_dir, "lookup_calls").drop("latency_ms")
    attempts = top_per_key(
        calls, ["lookup_key"], ["called_at", "call_id"], MAX_ATTEMPTS, into="attempt"
    )
    successful_calls = materialize(attempts.filter(call_succeeded()))

    def create_service(attempt: int) -> LookupService:
        return create_log_replay_service(
            successful_calls.filter(col("attempt") == attempt)
        )

    lines = load_table(spark, sf_dir, "contact_lines")
    return retry_lookups(
        lines, create_service, MAX_ATTEMPTS, new_work_path(spark, "unresolved")
    )


def enrich_with_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the loads in date order using a cache. A miss replays that day's first successful logged response."""
    lines = load_table(spark, sf_dir, "contact_lines")
    successful_calls = load_table(spark, sf_dir, "lookup_calls").filter(
        call_succeeded()
    )
    cache = LookupCache(spark, new_work_path(spark, "lookup-cache"))
    for load_date in get_load_dates(lines):
        service = create_log_replay_service(
            successful_calls.filter(is_on_utc_day(col("called_at"), load_date))
        )
        cache.resolve(lines.filter(col("load_date") == load_date), load_date, service)
    return cache.served(lines)


def enrich_as_of_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each line with its latest UUID in the call log as of the end of its load date."""
    lines = load_table(spark, sf_dir, "contact_lines")
    return enrich_as_of(lines, load_table(spark, sf_dir, "lookup_calls")).select(
        "line_id", "uuid", "answered_at"
    )


def stream_match_lines_to_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a stream-stream join of lines, timestamped at the start of their load date, with logged responses."""
    requested_at = utc_midnight(col("load_date")).alias("requested_at")
    lines = load_table(spark, sf_dir, "contact_lines").select(requested_at, "line")
    calls = load_table(spark, sf_dir, "lookup_calls").drop("latency_ms")
    hot_keys = HotKeys.find(
        lines.select("line").union(calls.select("lookup_key")), "line"
    )
    table_path = new_work_path(spark, "matches")
    job = partial(join_lines_with_lookup_calls, table=table_path, hot_lines=hot_keys)
    replay(job, {"requested_at": lines, "called_at": calls}, quiet=DAY)
    return read_table(spark, table_path)


def lookup_service_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the lookup service's hourly call counts, failures, and median and tail latency."""
    return compute_hourly_service_health(load_table(spark, sf_dir, "lookup_calls"))
