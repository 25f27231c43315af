"""Splitting, trimming and number parsing for unquoted, delimited text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
WORD_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def strip_trailing(text: Column, character: str) -> Column:
    """Remove all trailing occurrences of ``character``."""
    # The lookbehind anchors matches to the start of a run, so a long run mid-string is scanned only once.
    trailing_pattern = rf"(?<!{re.escape(character)}){re.escape(character)}++\z"
    return when(
        text.endswith(character), regexp_replace(text, trailing_pattern, "")
    ).otherwise(text)


def split_fields(text: Column, separator: str = ",") -> Column:
    """Split on every ``separator`` character and drop trailing empty fields. Quotes are ordinary characters.

    ``a,b,,`` has two fields and ``,,`` has none, but an empty string has one empty field.
    """
    trimmed = strip_trailing(text, separator)
    only_separators = (trimmed == "") & (text != "")
    empty_array = array().cast("array<string>")
    return when(only_separators, empty_array).otherwise(
        split(trimmed, re.escape(separator))
    )


def word_count(text: Column) -> Column:
    """Count the fields delimited by single spaces. Null and the empty string both count as one."""
    return size(split_fields(coalesce(text, lit("")), " "))


def extract_ascii_words(text: Column) -> Column:
    """Extract all maximal runs of ASCII letters, preserving case."""
    return regexp_extract_all(text, lit("[A-Za-z]+"), 0)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``, returning null on invalid input or overflow.

    A plain cast is too lenient because it accepts surrounding whitespace.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(sql_type))


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a path. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
