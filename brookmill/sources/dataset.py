"""Readers for a stored dataset: a directory of named Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brookmill.session import get_micro_batch_bytes
from brookmill.sources.text_files import FILE_STREAM_OPTIONS

_DELIVERY_SCHEMA = "message_id bigint, run_id bigint, publish_time timestamp, delivery_time timestamp, payload string"

SCHEMAS = {
    "topic_messages": _DELIVERY_SCHEMA,
    "game_messages": f"{_DELIVERY_SCHEMA}, msg_attributes array<struct<attr_name: string, attr_value: string>>",
    "publish_runs": (
        "run_id bigint, topic string, template_name string, qps bigint, num_messages bigint, "
        "start_time timestamp"
    ),
    "message_templates": "template_name string, template_text string, sample_message string",
    "text_lines": "line_id bigint, file_name string, line string",
    "text_files": "file_id bigint, file_text string",
    "keyword_rules": "rule_id bigint, keyword string",
    "contact_lines": "line_id bigint, load_date date, file_name string, line string",
    "contact_rows": "name string, email string, count bigint",
    "contact_cells": (
        "row_key binary, column_family string, qualifier string, written_at timestamp, cell_value binary"
    ),
    "lookup_calls": (
        "call_id bigint, lookup_key string, called_at timestamp, http_status int, response_body string, "
        "latency_ms bigint"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` as a stream, with no ordering guarantee."""
    # The file stream source accepts a directory or a glob, but not a plain file path. A glob may match
    # nothing, so load the table first to fail fast if it is missing.
    reader = spark.readStream.schema(load_table(spark, data_dir, name).schema).options(
        **FILE_STREAM_OPTIONS
    )
    return reader.option("maxBytesPerTrigger", get_micro_batch_bytes(spark)).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
