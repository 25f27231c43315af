"""Column expressions that find and replace text spans in time linear in the text length.

Offsets are 0-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

_SCAN_BLOCK = 32
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A direct reference in a lambda is evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z, so that the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the matches of a pattern in non-null text, as structs of ``start``, ``end`` and ``value``.

    The pattern must not produce empty matches.
    """

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
            ),
        )

    return bind(
        struct(
            find_matches(text, pattern).alias("values"),
            split(text, pattern).alias("gaps"),
        ),
        build_spans,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span's ``start:end`` with its ``replacement``. Overlapping spans merge and use the first one's."""

    def apply_replacements(inputs: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = _slice_code_points(
                inputs["points"], max_ends[i], span["start"]
            )
            return when(
                span["start"] >= max_ends[i],
                concat(preceding_text, span["replacement"]),
            )

        tail = _slice_code_points(
            inputs["points"], element_at(max_ends, -1), length(text)
        )
        return concat(array_join(transform(inputs["spans"], build_segment), ""), tail)

    def replace_sorted_spans(inputs: Column) -> Column:
        max_ends = concat(array(lit(0)), prefix_scan(inputs["spans"]["end"], greatest))
        return bind(max_ends, lambda bound: apply_replacements(inputs, bound))

    sorted_spans = array_sort(
        spans,
        lambda a, b: when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        ),
    )
    # UTF-32 is fixed-width, so slicing is linear in the slice length; UTF-8 would need a scan from the start.
    return bind(
        struct(encode(text, "UTF-32").alias("points"), sorted_spans.alias("spans")),
        replace_sorted_spans,
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column], levels: int = 2
) -> Column:
    """Compute an inclusive prefix scan (running sum or maximum) over an array of non-negative integers.

    Appending to an array copies it, so the array is scanned in short blocks with a carry for each. The carries
    are computed recursively, ``levels`` deep.
    """

    def scan(items: Column, carry: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return aggregate(
            items, array(carry), accumulate, lambda acc: F.slice(acc, 2, size(acc))
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: combine(a, b))
        )
        carries = F.slice(
            concat(array(lit(0)), prefix_scan(totals, combine, levels - 1)),
            1,
            size(blocks),
        )
        return flatten(zip_with(blocks, carries, scan))

    return (
        bind(bind(values, split_into_blocks), scan_blocks)
        if levels
        else scan(values, lit(0))
    )


def _slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte-order mark, so prepend one to preserve any that belongs to the text.
    with_bom = concat(
        lit(_UTF32_BYTE_ORDER_MARK),
        substring(code_points, 4 * start + 1, 4 * (end - start)),
    )
    return decode(with_bom, "UTF-32")
