"""Parsing contact exports: headerless ``name,email,count`` lines without quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    replace,
    size,
    trim,
    when,
)

from brookmill.functions.columns import prevent_inlining
from brookmill.functions.text import extract_ascii_words, parse_integer, split_fields

# Fields in the order they appear in a line.
CONTACT_COLUMNS = ("name", "email", "count")
CONTACT_SCHEMA = "name string, email string, count bigint"

TOO_MANY_FIELDS = "too_many_fields"
BAD_COUNT = "bad_count"

# Matches an unquoted or fully quoted CSV field. Possessive quantifiers avoid a stack overflow on long lines.
_QUOTED_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_QUOTED_LINE = rf"\A{_QUOTED_FIELD},{_QUOTED_FIELD},{_QUOTED_FIELD}\z"


def parse_contacts(lines: DataFrame) -> DataFrame:
    """Add ``name``, ``email``, ``count``, ``field_count`` and a rejection ``reason`` (null for valid lines).

    Fields are not trimmed, and missing fields are null. A line is invalid if it has extra fields or a count that is
    not a 64-bit integer.
    """
    field_count = size("_fields")
    count = parse_integer(get("_fields", 2))
    reason = when(field_count > 3, TOO_MANY_FIELDS).when(
        (field_count == 3) & count.isNull(), BAD_COUNT
    )
    columns = {
        "name": get("_fields", 0),
        "email": get("_fields", 1),
        "count": count,
        "field_count": field_count,
        "reason": reason,
    }
    return (
        lines.withColumn("_fields", prevent_inlining(split_fields(col("line"))))
        .withColumns(columns)
        .drop("_fields")
    )


def get_valid_contacts(lines: DataFrame) -> DataFrame:
    """Return valid lines with their parsed fields."""
    return (
        parse_contacts(lines)
        .filter(col("reason").isNull())
        .select(*lines.columns, *CONTACT_COLUMNS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their rejection ``reason``."""
    return (
        parse_contacts(lines)
        .filter(col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def get_contacts_with_email(lines: DataFrame) -> DataFrame:
    """Return valid contacts that have a non-empty email to use as a key."""
    return get_valid_contacts(lines).filter(col("email") != "")


def validate_files(lines: DataFrame) -> DataFrame:
    """Summarize validation errors per ``load_date`` and ``file_name``, and flag files a strict load would accept."""
    reason = col("reason")
    file_stats = (
        parse_contacts(lines)
        .groupBy("load_date", "file_name")
        .agg(
            F.count("*").alias("total_lines"),
            count_if(reason == TOO_MANY_FIELDS).alias("too_many_fields"),
            count_if(reason == BAD_COUNT).alias("bad_counts"),
            count_if(col("field_count") < 3).alias("short_lines"),
            F.min(when(reason.isNotNull(), col("line_id"))).alias("first_bad_line_id"),
        )
    )
    return file_stats.withColumn("loadable", col("first_bad_line_id").isNull())


def recover_rejects(rejected_lines: DataFrame) -> DataFrame:
    """Reparse rejected lines as quoted CSV, trimming the count. Add ``recovered`` and the fields (null on failure)."""
    name, email, count_text = (
        _unquote(regexp_extract("line", _QUOTED_LINE, group)) for group in (1, 2, 3)
    )
    parsed_df = rejected_lines.withColumn("count", parse_integer(trim(count_text)))
    is_recovered = col("count").isNotNull()
    return parsed_df.withColumns(
        {
            "recovered": is_recovered,
            "name": when(is_recovered, name),
            "email": when(is_recovered, email),
        }
    )


def build_contacts_from_words(lines: DataFrame, domain: str) -> DataFrame:
    """Build one contact per distinct lowercased word: the word as its name, an email at ``domain`` and its count."""
    words = lines.select(explode(extract_ascii_words(col("line"))).alias("word"))
    word_counts = words.groupBy(lower("word").alias("name")).count()
    return word_counts.select(
        "name", concat("name", lit(f"@{domain}")).alias("email"), "count"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
