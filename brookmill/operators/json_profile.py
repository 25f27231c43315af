"""Profile the fields, types and value ranges of JSON messages with an unknown schema."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brookmill.session import register_pickle_by_value

ROOT = "$"

_PARTIAL_PROFILE_SCHEMA = pa.schema(
    {
        "field_path": pa.string(),
        "json_type": pa.string(),
        "messages": pa.int64(),
        "occurrences": pa.int64(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
    }
)
_PATH_SPECIAL_CHARS = re.compile(r"[.\[\\]")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")

# A task flushes its stats at this many entries, so IDs used as field names cannot exhaust its memory.
_MAX_BUFFERED_STATS = 50_000


class _JsonInteger(float):
    """A JSON number of any length written without a fraction or exponent."""


_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    _JsonInteger: "integer",
    float: "double",
}


@dataclass
class _FieldStats:
    min_value: float | None
    max_value: float | None
    last_message: int
    messages: int = 1
    occurrences: int = 1

    def add(self, metric: float | None, message_index: int) -> None:
        self.messages += message_index != self.last_message
        self.occurrences += 1
        self.last_message = message_index
        if metric is not None:
            self.min_value, self.max_value = min(self.min_value, metric), max(
                self.max_value, metric
            )


def profile_fields(messages: DataFrame) -> DataFrame:
    """List every field of the JSON payloads, at any depth, with its types, frequency and range.

    A ``field_path`` starts at ``$`` and appends ``[]`` for array elements or ``.name`` for an object field. Dots,
    opening brackets and backslashes in names are backslash-escaped. Each path and ``json_type`` reports its
    ``messages`` and ``occurrences`` counts, plus the ``min_value`` and ``max_value`` of numbers or array lengths.
    A payload that is null, is not exactly one JSON value or is nested thousands of levels deep is reported as
    ``unreadable`` at ``$``. For duplicate keys, the last value is used.

    Payloads are parsed once regardless of depth, and only each task's partial aggregates are shuffled.
    """
    register_pickle_by_value(__name__)
    partial_stats = messages.select("payload").mapInArrow(
        _profile_partition, from_arrow_schema(_PARTIAL_PROFILE_SCHEMA)
    )
    return partial_stats.groupBy("field_path", "json_type").agg(
        F.sum("messages").alias("messages"),
        F.sum("occurrences").alias("occurrences"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _profile_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stats_by_field: dict[tuple[str, str], _FieldStats] = {}
    walk = _JsonWalker()
    for message_index, payload in enumerate(
        text for batch in batches for text in batch["payload"].to_pylist()
    ):
        for key, metric in walk(payload):
            if stats := stats_by_field.get(key):
                stats.add(metric, message_index)
            else:
                stats_by_field[key] = _FieldStats(metric, metric, message_index)
        if len(stats_by_field) >= _MAX_BUFFERED_STATS:
            yield _to_record_batch(stats_by_field)
            stats_by_field = {}
    yield _to_record_batch(stats_by_field)


class _JsonWalker:
    """Traverse a payload, yielding each value's path, type and metric (numeric value, array length or None)."""

    def __init__(self):
        self._decode = json.JSONDecoder(
            parse_int=_JsonInteger, parse_constant=_reject_constant
        ).decode
        self._step = lru_cache(_MAX_BUFFERED_STATS)(_format_path_segment)

    def __call__(
        self, payload: str | None
    ) -> Iterator[tuple[tuple[str, str], float | None]]:
        try:
            stack = [(ROOT, self._decode(payload or ""))]
        except (ValueError, RecursionError):
            yield (ROOT, "unreadable"), None
            return
        while stack:
            path, value = stack.pop()
            metric = value if isinstance(value, float) else None
            if isinstance(value, dict):
                stack += [
                    (path + self._step(name), child) for name, child in value.items()
                ]
            elif isinstance(value, list):
                metric, child_path = float(len(value)), f"{path}[]"
                stack += [(child_path, child) for child in value]
            yield (path, _TYPE_NAMES[type(value)]), metric


def _format_path_segment(name: str) -> str:
    # A JSON escape can decode to a lone surrogate, which cannot be stored in a UTF-8 column.
    return "." + _PATH_SPECIAL_CHARS.sub(
        r"\\\g<0>", _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", name)
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _to_record_batch(
    stats_by_field: dict[tuple[str, str], _FieldStats],
) -> pa.RecordBatch:
    rows = [
        {"field_path": path, "json_type": json_type, **vars(stats)}
        for (path, json_type), stats in stats_by_field.items()
    ]
    return pa.RecordBatch.from_pylist(rows, _PARTIAL_PROFILE_SCHEMA)
