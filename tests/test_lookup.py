import io
import time
from datetime import date
from http.client import IncompleteRead
from pathlib import Path
from urllib.parse import unquote

import pytest

from brookmill.jobs.enrichment import LookupCache, retry_lookups
from brookmill.operators.enrichment import enrich
from brookmill.plans import enrichment
from brookmill.session import (
    create_literal_df,
    scoped_settings,
    register_pickle_by_value,
)
from brookmill.sinks.tables import read_table
from brookmill.sources.lookup import HttpClient, create_client_service
from tests.support import assert_rows

register_pickle_by_value(__name__)


class EchoConnection:
    """A fake in-memory HTTP connection that echoes the request target and simulates failures for specific keys."""

    def __init__(self, host, timeout):
        self.settings, self.target = (host, timeout), None

    def request(self, method, target):
        self.target = target
        if target.endswith("=slow"):
            raise TimeoutError(self.settings)
        if target.endswith("=cut"):
            raise IncompleteRead(b"")

    def getresponse(self):
        response = io.BytesIO(self.target.encode("ascii"))
        response.status = 503 if self.target.endswith("=solo") else 200
        return response

    def close(self):
        self.target = None


def _make_lines_df(spark, *lines):
    return create_literal_df(spark, [(line,) for line in lines], "line string")


def _make_recording_service(log_path: str, failing=()):
    def lookup(key):
        with open(log_path, "a") as file:
            file.write(f"{key}\n")
        if key in failing:
            raise OSError("unreachable")
        return key.upper()

    return create_client_service(lambda: lookup, clients_per_task=2)


def _read_requested_keys(log_path: str) -> list[str]:
    return sorted(Path(log_path).read_text().split())


def test_http_client_url_encodes_keys_and_raises_on_errors():
    client = HttpClient("https://lookup.invalid:8443/ids?v=1", 2.5, EchoConnection)
    assert client("a,b &c=/é#") == "/ids?v=1&key=a%2Cb%20%26c%3D%2F%C3%A9%23"
    with pytest.raises(OSError, match="503"):
        client("solo")
    with pytest.raises(TimeoutError, match="lookup.invalid:8443.*2.5"):
        client("slow")
    with pytest.raises(IncompleteRead):
        client("cut")
    with pytest.raises(ValueError, match="not an HTTP address"):
        HttpClient("lookup.invalid")


def test_live_enrichment_requires_endpoint_and_sends_lines_unmodified(spark, awkward):
    with pytest.raises(ValueError, match="lookup.endpoint"):
        enrichment.enrich_by_live_service(spark, awkward.path)
    with scoped_settings(spark, {enrichment.ENDPOINT_SETTING: "http://lookup.invalid"}):
        rows = enrichment.enrich_by_live_service(
            spark, awkward.path, EchoConnection
        ).collect()
    assert len(rows) == len(awkward.query("FROM contact_lines"))
    assert all(
        unquote(row.uuid) == ("ERROR" if row.line == "solo" else f"/?key={row.line}")
        for row in rows
    )


def test_each_distinct_line_is_looked_up_once_across_actions(spark, path):
    enriched_df = enrich(
        _make_lines_df(spark, "a", "a", "b", "c"),
        _make_recording_service(path("log"), failing={"b"}),
    )
    for _ in range(2):
        assert_rows(enriched_df, [("a", "A"), ("a", "A"), ("b", "ERROR"), ("c", "C")])
    assert _read_requested_keys(path("log")) == ["a", "b", "c"]


def test_rate_limit_applies_across_all_tasks(spark):
    service = create_client_service(
        lambda: lambda _: str(time.time()),
        requests_per_second=60,
        tasks=3,
        clients_per_task=2,
    )
    call_times = [
        float(row.uuid)
        for row in service(_make_lines_df(spark, *map(str, range(120)))).collect()
    ]
    assert len(call_times) == 120
    assert (
        max(
            sum(start <= call_time < start + 0.95 for call_time in call_times)
            for start in call_times
        )
        <= 60
    )


def test_retries_only_failed_lookups_and_dead_letters_unresolved_lines(spark, path):
    failing_keys = {1: {"b", "c"}, 2: {"c"}, 3: {"c"}}
    lines_df = _make_lines_df(spark, "a", "b", "c", "c")
    result_df = retry_lookups(
        lines_df,
        lambda attempt: _make_recording_service(path("log"), failing_keys[attempt]),
        3,
        path("open"),
    )
    assert_rows(
        result_df, [("a", 1, True, "A"), ("b", 2, True, "B"), ("c", 3, False, "ERROR")]
    )
    assert _read_requested_keys(path("log")) == ["a", "b", "b", "c", "c", "c"]
    assert_rows(read_table(spark, path("open")), [("c", 3)])


def test_cache_persists_across_runs_and_excludes_failures(spark, path):
    march_6 = date(2024, 3, 6)
    march_7 = date(2024, 3, 7)
    for load_date, failing_keys in ((march_6, {"b"}), (march_7, ()), (march_7, ())):
        service = _make_recording_service(path("log"), failing_keys)
        LookupCache(spark, path("cache")).resolve(
            _make_lines_df(spark, "a", "b"), load_date, service
        )
    assert _read_requested_keys(path("log")) == ["a", "b", "b"]
    assert_rows(
        read_table(spark, path("cache")), [("a", "A", march_6), ("b", "B", march_7)]
    )
