"""Track contact changes across loads, where each load is a full snapshot."""

from __future__ import annotations

from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from brookmill.operators.contacts import CONTACT_COLUMNS, get_contacts_with_email
from brookmill.operators.ordering import last_per_key
from brookmill.operators.skew import join_skewed
from brookmill.session import create_literal_df, materialize


def get_load_dates(lines: DataFrame) -> list[date]:
    """Return the distinct load dates in ascending order. With at most one per day, they are safe to collect."""
    return sorted(
        load_date for (load_date,) in lines.select("load_date").distinct().collect()
    )


def diff_consecutive_loads(lines: DataFrame) -> DataFrame:
    """For each load after the first, return the raw lines whose occurrence count differs from the previous load."""
    calendar = _build_load_calendar(lines)
    after_entry = struct(
        when(col("load_no") > 0, col("load_date")).alias("day"),
        lit(True).alias("after"),
    )
    before_entry = struct(col("next_load").alias("day"), lit(False).alias("after"))
    line_counts = (
        lines.join(calendar, "load_date")
        .select("line", inline(array(after_entry, before_entry)))
        .filter(col("day").isNotNull())
        .groupBy(col("day").alias("load_date"), "line")
        .agg(
            count_if(~col("after")).alias("copies_before"),
            count_if("after").alias("copies_after"),
        )
    )
    count_before = col("copies_before")
    count_after = col("copies_after")
    change_type = (
        when(count_before == 0, "added")
        .when(count_after == 0, "removed")
        .otherwise("recounted")
    )
    return line_counts.filter(count_before != count_after).withColumn(
        "change", change_type
    )


def build_contact_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per email and span of consecutive loads with the same name and count.

    Each load is deduplicated to the last line per email. ``valid_to`` is the first load date after the span, or null.
    """
    daily_contacts = last_per_key(
        get_contacts_with_email(lines).select("load_date", "line_id", *CONTACT_COLUMNS),
        ["email", "load_date"],
        ["line_id"],
    )
    # After deduplication each email has at most one row per load, so window partitions stay small.
    email_window = Window.partitionBy("email").orderBy("load_no")
    previous = lag(struct("name", "count", (col("load_no") + 1).alias("load_no"))).over(
        email_window
    )
    is_new_version = ~previous.eqNullSafe(struct("name", "count", "load_no"))
    return (
        daily_contacts.join(_build_load_calendar(lines), "load_date")
        .withColumn("opened", when(is_new_version, col("load_date")))
        .withColumn("valid_from", F.max("opened").over(email_window))
        .groupBy("email", "valid_from", "name", "count")
        .agg(max_by("next_load", "load_no").alias("valid_to"))
        .select("email", "valid_from", "valid_to", "name", "count")
    )


def merge_by_email(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the result of upserting ``lines`` into ``table`` by email.

    The line with the greatest ``load_date`` and ``line_id`` replaces all rows for its email. The table stores both
    columns, so stale or replayed updates are no-ops. ``action`` is 'kept', 'updated' or 'inserted', relative to the
    original table before any merge.
    """
    incoming_df = (
        get_contacts_with_email(lines)
        .withColumn("action", lit("inserted"))
        .select(*table.columns)
    )
    latest_record = F.max(struct("load_date", "line_id", "name", "count"))
    action = when(bool_or(col("action") != "inserted"), "updated").otherwise("inserted")
    merged_df = materialize(
        incoming_df.unionByName(table.filter(col("email") != ""))
        .groupBy("email")
        .agg(latest_record.alias("newest"), action.alias("action"))
        .select("email", "action", "newest.*")
        .filter(col("load_date").isNotNull())
    )
    return join_skewed(table, merged_df.select("email"), "email", "anti").unionByName(
        merged_df
    )


def _build_load_calendar(lines: DataFrame) -> DataFrame:
    """Build a lookup of each load's index and next load date. At one row per day, it is safe to broadcast."""
    load_dates = get_load_dates(lines)
    rows = zip_longest(range(len(load_dates)), load_dates, load_dates[1:])
    return broadcast(
        create_literal_df(
            lines.sparkSession, rows, "load_no int, load_date date, next_load date"
        )
    )
