"""Transform messages into warehouse rows. Everything except row numbering also supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    when,
)

from brookmill.functions.payloads import has_second_field, extract_message_number
from brookmill.functions.times import MILLISECOND, format_iso_timestamp, add_duration
from brookmill.operators.ordering import number_rows

# Warehouse table constants: the envelope's timestamp columns, their placeholder value for raw messages,
# the load-test row values, and the progress markers for numbered rows.
ENVELOPE_TIME_COLUMNS = (
    "event_timestamp",
    "processing_timestamp",
    "start_window_timestamp",
    "end_window_timestamp",
)
RAW_PLACEHOLDER = "PubSubTesting"
LOAD_TEST_QUARTER = "1"
LOAD_TEST_SALES = 2
MARKED = "mark"
UNMARKED = "testing"


def current_timestamp_string() -> Column:
    """Return the current timestamp as an ISO string. The value is constant within a query or micro-batch."""
    return format_iso_timestamp(current_timestamp())


def build_raw_envelope(messages: DataFrame) -> DataFrame:
    """Return each payload as ``message``, with the placeholder in all four timestamp columns."""
    time_cols = [lit(RAW_PLACEHOLDER).alias(name) for name in ENVELOPE_TIME_COLUMNS]
    return messages.select(*time_cols, col("payload").alias("message"))


def build_window_envelope(counts: DataFrame) -> DataFrame:
    """Convert window counts to envelope rows, using the window's last millisecond as the event time.

    ``message`` concatenates key and count without a separator. That is ambiguous, so both are kept as typed columns.
    """
    start = col("window_start")
    end = col("window_end")
    timestamps = (add_duration(end, -MILLISECOND), current_timestamp(), start, end)
    time_cols = [
        format_iso_timestamp(ts).alias(name)
        for name, ts in zip(ENVELOPE_TIME_COLUMNS, timestamps, strict=True)
    ]
    message = concat("msg_key", col("msg_count").cast("string"))
    return counts.select(*time_cols, message.alias("message"), "msg_key", "msg_count")


def build_load_test_rows(messages: DataFrame) -> DataFrame:
    """Return one constant row per message, ignoring the payload. ``year`` holds the full current timestamp."""
    return messages.select(
        lit(LOAD_TEST_QUARTER).alias("qtr"),
        lit(LOAD_TEST_SALES).cast("bigint").alias("sales"),
        current_timestamp_string().alias("year"),
    )


def add_progress_markers(
    messages: DataFrame, intervals: Mapping[str, int]
) -> DataFrame:
    """Assign ``row_no`` in arrival order and, for each (column, n) in ``intervals``, mark every nth row."""
    order_cols = ["delivery_time", "message_id"]
    numbered = number_rows(
        messages.select(*order_cols, "payload"), order_cols, into="row_no"
    )
    marker_cols = [
        when(col("row_no") % interval == 0, MARKED).otherwise(UNMARKED).alias(name)
        for name, interval in intervals.items()
    ]
    return numbered.select("row_no", col("payload").alias("message"), *marker_cols)


def extract_numbers(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each payload into ``number`` and ``number_text``, or set ``fault`` to 'missing' or 'not_an_int'.

    With ``strict``, an invalid message fails the job instead.
    """
    number = col("number")
    parse_error = when(
        number.isNull(),
        when(has_second_field(col("payload")), "not_an_int").otherwise("missing"),
    )
    parsed = messages.withColumn("number", extract_message_number(col("payload")))
    numbers = parsed.select(
        "message_id",
        number,
        number.cast("string").alias("number_text"),
        parse_error.alias("fault"),
    )
    return (
        fail_on(numbers, col("fault").isNotNull(), "has no valid number")
        if strict
        else numbers
    )


def is_poison(marker: str) -> Column:
    """Return whether the payload contains ``marker``, or false for a null payload."""
    return coalesce(col("payload").contains(marker), lit(False))


def fail_on(messages: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Pass messages through unchanged, failing the job on the first one that matches ``condition``."""
    error = concat_ws(
        " ", lit("message"), col("message_id").cast("string"), lit(reason)
    )
    return messages.filter(assert_true(~condition, error).isNull())
