"""Parsing and formatting of ``<name>, <n>`` payloads. Either field may be padded with spaces and control characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
)

_PADDING_CHARS = "".join(chr(code) for code in range(0x21))

# Possessive quantifiers prevent backtracking, so a payload of any length is scanned in one pass.
_SECOND_FIELD_PATTERN = r"\A[^,]*+,[\x00-\x20]*+[^,]"
_NUMBER_PATTERN = r"\A[^,]*+,[\x00-\x20]*+([+-]?[0-9]++)[\x00-\x20]*+(?:,|\z)"


def extract_message_key(payload: Column) -> Column:
    """Return the trimmed text before the first comma, or an empty string for a null payload."""
    return btrim(
        substring_index(coalesce(payload, lit("")), ",", 1), lit(_PADDING_CHARS)
    )


def has_second_field(payload: Column) -> Column:
    """Check whether the payload has a second comma-separated field that is non-empty after trimming."""
    return coalesce(payload.rlike(_SECOND_FIELD_PATTERN), lit(False))


def extract_message_number(payload: Column) -> Column:
    """Parse the trimmed second field as an optionally signed 32-bit integer in ASCII digits, or return null."""
    return nullif(regexp_extract(payload, _NUMBER_PATTERN, 1), lit("")).try_cast("int")


def format_name_payload(name: Column, number: Column) -> Column:
    """Format a name and number as a payload like ``Oru, 17``."""
    return concat(name, lit(", "), number.cast("string"))
