"""Flag stored rows that belong to contacts no longer present in the export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, substring_index, when

from brookmill.operators.skew import join_skewed


def extract_email(line: Column) -> Column:
    """Return a line's second comma-separated field as binary, or null. The line need not be valid UTF-8."""
    # The cast preserves the raw bytes, and contains and substring_index search them without decoding.
    text = line.cast("string")
    return when(
        text.contains(","), substring_index(substring_index(text, ",", 2), ",", -1)
    ).cast("binary")


def get_exported_emails(lines: DataFrame, load_date: date) -> DataFrame:
    """Return the distinct ``email`` values of one load as binary, including those on lines that would fail to load."""
    return (
        lines.filter(col("load_date") == load_date)
        .select(extract_email(col("line")).alias("email"))
        .distinct()
    )


def mark_departed(
    df: DataFrame, email: Column, exported_emails: DataFrame
) -> DataFrame:
    """Add a ``departed`` flag, true when ``email`` is non-empty and missing from ``exported_emails``."""
    keyed = df.withColumn("_email", coalesce(email.cast("binary"), lit(b"")))
    email_lookup = exported_emails.select(
        col("email").alias("_email"), lit(True).alias("_present")
    )
    is_departed = (length("_email") > 0) & col("_present").isNull()
    return join_skewed(keyed, email_lookup, "_email").select(
        *df.columns, is_departed.alias("departed")
    )
