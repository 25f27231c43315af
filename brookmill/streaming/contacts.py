"""Streaming jobs for contact files and their lookups."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.event_clock import event_window, window_bound
from brookmill.functions.times import DAY, utc_date, utc_midnight
from brookmill.operators.cells import build_line_cells, format_load_tag
from brookmill.operators.contacts import CONTACT_COLUMNS, CONTACT_SCHEMA, parse_contacts
from brookmill.operators.enrichment import LOOKUP_FAILED
from brookmill.operators.skew import HotKeys
from brookmill.session import cached
from brookmill.sinks.catalog import get_append_target
from brookmill.sinks.cells import CellStore
from brookmill.sources.lookup import HTTP_OK
from brookmill.sources.text_files import stream_landing_folder
from brookmill.streaming.subscription import Subscription

_ORIGIN_SCHEMA = "load_date date, file_name string"
_MATCH_SCHEMA = "load_date date, line string, call_id bigint, uuid string"


def watch_landing_folder(
    spark: SparkSession, landing_dir: str, checkpoint: str, drain: bool = False
) -> Subscription:
    """Subscribe to CSV files under ``<landing_dir>/load_date=<day>/``. Each is read once and can be left in place."""
    return Subscription(stream_landing_folder(spark, landing_dir), checkpoint, drain)


def append_contact_files(
    source: Subscription, table: str, rejects_table: str, cells_table: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``table`` and invalid lines, with file name and reason, to ``rejects_table``.

    If ``cells_table`` is set, every non-empty line is also upserted there, versioned by load date, so the latest load
    wins regardless of arrival order. If the job stops between writes, the replayed batch skips those already committed.
    """
    spark = source.spark
    contacts_sink = get_append_target(
        spark, table, f"{_ORIGIN_SCHEMA}, {CONTACT_SCHEMA}"
    )
    rejects_sink = get_append_target(
        spark, rejects_table, f"{_ORIGIN_SCHEMA}, line string, reason string"
    )
    upsert_cells = CellStore(spark, cells_table).batch_writer() if cells_table else None
    is_valid = col("reason").isNull()

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        with cached(batch_df):
            contacts_sink.append(
                batch_df.filter(is_valid).select(
                    "load_date", "file_name", *CONTACT_COLUMNS
                ),
                commit_id,
            )
            rejects_sink.append(
                batch_df.filter(~is_valid).select(
                    "load_date", "file_name", "line", "reason"
                ),
                commit_id,
            )
            if upsert_cells:
                upsert_cells(
                    build_line_cells(
                        batch_df,
                        utc_midnight(col("load_date")),
                        format_load_tag(col("load_date")),
                    ),
                    commit_id,
                )

    return source.start(parse_contacts(source.rows()), write_batch)


def join_lines_with_lookup_calls(
    lines: Subscription, calls: Subscription, table: str, hot_lines: HotKeys = HotKeys()
) -> StreamingQuery:
    """Join a stream of lines (``requested_at``, ``line``) with a stream of logged lookup calls.

    Lines are deduplicated into one request per line and UTC day. Each request emits a row per HTTP 200 response on that
    day, or one failure row if none has arrived once both streams pass the end of the day. It is then evicted from state.

    ``hot_lines`` are salted across tasks. The state layout depends on them, so the value from the first run is
    reused on restart. The job uses the checkpoint of ``lines``.
    """
    hot_keys = HotKeys(
        **json.loads(lines.notes.remember("hot-lines", json.dumps(asdict(hot_lines))))
    )
    requests_df = lines.timed_rows("requested_at").select(event_window(DAY), "line")
    if hot_keys.hashes:
        # Streaming deduplication has no map-side combine, so salt hot keys and pre-deduplicate them across tasks.
        requests_df = (
            hot_keys.spread(requests_df, "line", by=spark_partition_id())
            .dropDuplicates()
            .drop("salt")
        )
    responses_df = (
        calls.timed_rows("called_at")
        .filter(col("http_status") == HTTP_OK)
        .select(
            event_window(DAY),
            col("lookup_key").alias("line"),
            "call_id",
            "response_body",
        )
    )
    joined_df = hot_keys.replicate(requests_df.dropDuplicates(), "line").join(
        hot_keys.spread(responses_df, "line", by=xxhash64("call_id")),
        ["window", "line", "salt"],
        "left",
    )
    load_date = utc_date(window_bound("start")).alias("load_date")
    results_df = joined_df.select(
        load_date, "line", "call_id", col("response_body").alias("uuid")
    )
    sink = get_append_target(lines.spark, table, _MATCH_SCHEMA)

    def write_batch(batch_df: DataFrame, commit_id: str) -> bool:
        # All salted replicas of a request expire together. The request has timed out only if none of them matched.
        is_matched = col("call_id").isNotNull()
        resolved_df = (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .filter(is_matched | (col("count") == hot_keys.copies("line")))
        )
        uuid = when(is_matched, col("uuid")).otherwise(LOOKUP_FAILED)
        return sink.append(
            resolved_df.drop("count").withColumn("uuid", uuid), commit_id
        )

    return lines.start(results_df, write_batch)
