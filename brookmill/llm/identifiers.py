"""Detect direct identifiers in text: email addresses, IPv4 addresses, payment cards and international phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from brookmill.llm.spans import bind, find_match_spans

# Luhn checksum lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class IdentifierKind(NamedTuple):
    """Detection rules for one kind of identifier. ``clue`` is a cheap regex prefilter applied before ``pattern``."""

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        terms = transform(
            reversed_digits,
            lambda d, i: when(i % 2 == 1, lit(list(_LUHN_DOUBLED_DIGITS))[d]).otherwise(
                d
            ),
        )
        return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0

    return bind(
        _extract_digits(value),
        lambda digits: length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic runtime and stack
# overflows on long runs of letters or digits.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    IdentifierKind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        lambda value: value,
    ),
    IdentifierKind(
        "card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits
    ),
    IdentifierKind(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits
    ),
)


def find_identifiers(text: Column) -> Column:
    """Return the valid matches in ``text``, ordered by kind and then position. Null text gives an empty array.

    Each match has ``kind``, ``start``, ``end``, ``value`` and ``entity``, a hash of the canonical form shared by all
    variants of an identifier. Matches of the same kind never overlap. A match that fails validation is dropped
    without retrying a shorter one.
    """

    def find_by_kind(kind: IdentifierKind) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        identifiers = transform(
            valid_matches,
            lambda match: struct(
                lit(kind.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                match["value"].alias("value"),
                xxhash64(lit(kind.name), kind.canonical(match["value"])).alias(
                    "entity"
                ),
            ),
        )
        return when(text.rlike(kind.clue), identifiers).otherwise(array())

    return when(
        text.rlike("[0-9@]"), concat(*map(find_by_kind, IDENTIFIER_KINDS))
    ).otherwise(array())
