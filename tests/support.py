"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import itertools
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from brookmill.streaming.subscription import Subscription, subscribe
from tests import brute_force

LONG = pa.int64()
TEXT = pa.string()
BYTES = pa.binary()
INSTANT = pa.timestamp("us", "UTC")
_DELIVERY_COLUMNS = {
    "message_id": LONG,
    "run_id": LONG,
    "publish_time": INSTANT,
    "delivery_time": INSTANT,
    "payload": TEXT,
}

COLUMNS = {
    "topic_messages": _DELIVERY_COLUMNS,
    "game_messages": _DELIVERY_COLUMNS
    | {"msg_attributes": pa.list_(pa.struct({"attr_name": TEXT, "attr_value": TEXT}))},
    "publish_runs": dict(
        run_id=LONG,
        topic=TEXT,
        template_name=TEXT,
        qps=LONG,
        num_messages=LONG,
        start_time=INSTANT,
    ),
    "message_templates": dict(
        template_name=TEXT, template_text=TEXT, sample_message=TEXT
    ),
    "text_lines": dict(line_id=LONG, file_name=TEXT, line=TEXT),
    "text_files": dict(file_id=LONG, file_text=TEXT),
    "keyword_rules": dict(rule_id=LONG, keyword=TEXT),
    "contact_lines": dict(
        line_id=LONG, load_date=pa.date32(), file_name=TEXT, line=TEXT
    ),
    "contact_rows": dict(name=TEXT, email=TEXT, count=LONG),
    "contact_cells": dict(
        row_key=BYTES,
        column_family=TEXT,
        qualifier=TEXT,
        written_at=INSTANT,
        cell_value=BYTES,
    ),
    "lookup_calls": dict(
        call_id=LONG,
        lookup_key=TEXT,
        called_at=INSTANT,
        http_status=pa.int32(),
        response_body=TEXT,
        latency_ms=LONG,
    ),
}


def utc_timestamp(time: str, day: int = 9) -> datetime:
    """Return a UTC timestamp for the given time and day in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02d}T{time}").replace(tzinfo=UTC)


def write_parquet(path: Path, columns: dict, rows) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        field.with_type(INSTANT) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect rows as a multiset of tuples."""

    def normalize_value(value):
        if isinstance(value, list):
            return tuple(value)
        return round(value, 7) if isinstance(value, float) else value

    return Counter(tuple(map(normalize_value, row.values())) for row in records(result))


def assert_rows(result: DataFrame, expected) -> None:
    """Assert that the result contains exactly the expected rows, including duplicates, in any order."""
    if isinstance(expected, pa.Table):
        assert result.columns == expected.column_names
    actual_rows = to_multiset(result)
    expected_rows = (
        to_multiset(expected)
        if isinstance(expected, pa.Table | DataFrame)
        else Counter(expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"unexpected: {str(extra[:5]):.1000}\nmissing: {str(missing[:5]):.1000}"


def assert_timestamp_strings_since(df: DataFrame, start: datetime) -> None:
    """Assert that a single-column DataFrame contains only timestamp strings between ``start`` and now."""
    for (text,) in df.distinct().collect():
        assert (
            start - timedelta(milliseconds=1)
            <= brute_force.parse_timestamp(text)
            <= datetime.now(UTC)
        )


def get_valid_templates(dataset: Dataset) -> dict[str, dict]:
    """Return the test dataset's known valid templates, keyed by name."""
    valid_names = [
        "game_event",
        "lobby_ping",
        "shop_order",
        "chat_note",
        "every_kind",
        "extremes",
        "no_fields",
    ]
    rows = dataset.records(
        f"FROM message_templates WHERE template_name IN {valid_names}"
    )
    return {row["template_name"]: json.loads(row["template_text"]) for row in rows}


class Dataset:
    """A directory of Parquet tables, also registered as DuckDB views."""

    def __init__(self, directory: Path):
        self.path = str(directory)
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in COLUMNS:
            self._database.read_parquet(f"{directory}/{name}.parquet").create_view(name)

    @classmethod
    def build(cls, directory: Path, rows_by_table: dict[str, list]) -> Dataset:
        for name, columns in COLUMNS.items():
            write_parquet(
                directory / f"{name}.parquet", columns, rows_by_table.get(name, [])
            )
        return cls(directory)

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def records(self, sql: str) -> list[dict]:
        return records(self.query(sql))


class TopicFolder:
    """A file-backed topic that tests publish to one file at a time."""

    def __init__(self, spark, base_dir: Path):
        self._spark = spark
        self._numbers = itertools.count(1)
        self.folder = base_dir / "topic"
        self.folder.mkdir(parents=True)

    def send(self, *messages: tuple[str, str | None] | dict) -> None:
        """Publish messages as one file. Each is a (time, payload) tuple or a dictionary of column overrides."""
        rows = []
        for message in messages:
            if isinstance(message, tuple):
                message = {
                    "publish_time": utc_timestamp(message[0]),
                    "payload": message[1],
                }
            time = message.get("publish_time", utc_timestamp("00:00"))
            rows.append(
                {
                    "message_id": next(self._numbers),
                    "publish_time": time,
                    "delivery_time": time,
                }
                | message
            )
        staging_path = self.folder / "_draft"
        write_parquet(
            staging_path, COLUMNS["game_messages"] | {"heartbeat": pa.bool_()}, rows
        )
        staging_path.rename(self.folder / f"{next(self._numbers)}.parquet")

    def heartbeat(self, time: str) -> None:
        self.send(
            {"message_id": None, "publish_time": utc_timestamp(time), "heartbeat": True}
        )

    def subscription(self, name: str = "reader", drain: bool = True) -> Subscription:
        return subscribe(
            self._spark, str(self.folder), str(self.folder.parent / name), drain
        )

    def run(self, job, *args, **kwargs) -> None:
        """Start or resume a streaming job and wait until it has processed all available data."""
        job(self.subscription(), *args, **kwargs).awaitTermination()

    def run_with_crash(self, job, *args, **kwargs) -> None:
        """Like ``run``, but simulate a crash after the last batch is written, then restart to replay it."""
        self.run(job, *args, **kwargs)
        delete_last_commit(self.folder.parent / "reader")
        self.run(job, *args, **kwargs)


def delete_last_commit(checkpoint: Path | str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def inject_failure(owner: type, method: str):
    """Patch a method to raise an error, and assert that the enclosed block fails with it."""
    with mock.patch.object(
        owner, method, side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield
