"""Lookup services that resolve a key (a full CSV line) to a UUID.

A ``LookupService`` takes a DataFrame of distinct ``line`` values and adds a ``uuid`` column, which is null where the
lookup failed. Implementations either call a client on the executors or replay a log of earlier calls.
"""

from __future__ import annotations

import hashlib
import http.client
import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from functools import partial
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from brookmill.operators.ordering import first_per_key
from brookmill.session import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

LookupClient = Callable[[str], str]
LookupService = Callable[[DataFrame], DataFrame]

HTTP_OK = 200

CONF_PREFIX = "spark.brookmill.lookup"


class HttpClient:
    """Sends ``GET <endpoint>?key=<URL-encoded key>`` over one keep-alive connection. Raises on a non-200 status."""

    def __init__(
        self,
        endpoint: str,
        timeout_seconds: float = 5.0,
        connect: Callable | None = None,
    ):
        url = urlsplit(endpoint)
        if url.scheme not in ("http", "https") or not url.netloc:
            raise ValueError(f"not an HTTP address: {endpoint!r}")
        connect = connect or (
            http.client.HTTPSConnection
            if url.scheme == "https"
            else http.client.HTTPConnection
        )
        self._connection = connect(url.netloc, timeout=timeout_seconds)
        self._prefix = f"{url.path or '/'}?{url.query + '&' if url.query else ''}key="

    def __call__(self, key: str) -> str:
        try:
            self._connection.request("GET", self._prefix + quote(key, safe=""))
            response = self._connection.getresponse()
            body = response.read()
        except (OSError, http.client.HTTPException):
            self.close()
            raise
        if response.status != HTTP_OK:
            raise OSError(f"the lookup service answered with status {response.status}")
        return body.decode()

    def close(self) -> None:
        """Close the connection. The next call reconnects."""
        self._connection.close()


def offline_client(key: str) -> str:
    """Return the key's MD5 digest, as a stub client for offline dry runs. Fails for one in 16 keys."""
    digest = hashlib.md5(key.encode(), usedforsecurity=False).hexdigest()
    if digest.startswith("0"):
        raise OSError("the offline client fails for this key")
    return digest


class _RateLimitedClient:
    """Limits a client to at most one call every ``pause`` seconds."""

    def __init__(self, client: LookupClient, pause: float):
        self._client = client
        self._pause = pause
        self._next_call = time.monotonic() + pause
        self._has_failed = False

    def ask_all(self, keys: list[str]) -> list[str | None]:
        return [self._ask(key) for key in keys]

    def _ask(self, key: str) -> str | None:
        if self._pause:
            time.sleep(max(0.0, self._next_call - time.monotonic()))
            self._next_call = time.monotonic() + self._pause
        try:
            return self._client(key)
        except Exception as error:
            if not self._has_failed:
                log.warning(
                    "a lookup failed, further failures of this client go unlogged: %r",
                    error,
                )
                self._has_failed = True
            return None

    def close(self) -> None:
        if hasattr(self._client, "close"):
            self._client.close()


def create_client_service(
    client_factory: Callable[[], LookupClient],
    requests_per_second: float | None = None,
    tasks: int | None = None,
    clients_per_task: int = 1,
) -> LookupService:
    """Create a service that calls clients on the executors. An exception fails only the lookup for that key.

    Each of the ``tasks`` tasks runs ``clients_per_task`` clients concurrently. Every client is limited to an equal
    share of ``requests_per_second``, which enforces a cluster-wide rate limit without coordination. Results are
    materialized eagerly, so neither later actions nor executor loss repeat the calls.
    """

    def lookup_keys(keys_df: DataFrame) -> DataFrame:
        num_tasks = tasks or get_shuffle_partitions(keys_df.sparkSession)
        interval_seconds = (
            num_tasks * clients_per_task / requests_per_second
            if requests_per_second
            else 0.0
        )

        def lookup_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ExitStack() as stack:
                clients = [
                    stack.enter_context(
                        closing(_RateLimitedClient(client_factory(), interval_seconds))
                    )
                    for _ in range(clients_per_task)
                ]
                pool = stack.enter_context(ThreadPoolExecutor(clients_per_task))
                for batch in batches:
                    lines = batch["line"].to_pylist()
                    shards = [
                        lines[start::clients_per_task]
                        for start in range(clients_per_task)
                    ]
                    for shard, results in zip(
                        shards,
                        pool.map(_RateLimitedClient.ask_all, clients, shards),
                        strict=True,
                    ):
                        yield pa.record_batch(
                            {
                                "line": pa.array(shard, "string"),
                                "uuid": pa.array(results, "string"),
                            }
                        )

        return materialize(
            keys_df.select("line")
            .repartition(num_tasks, "line")
            .mapInArrow(lookup_partition, "line string, uuid string")
        )

    return lookup_keys


def create_http_service(
    spark: SparkSession, endpoint: str, connect: Callable | None = None
) -> LookupService:
    """Create a service that calls ``endpoint``, with the timeout, rate limit and concurrency from the Spark config."""
    timeout_seconds = float(spark.conf.get(f"{CONF_PREFIX}.timeoutSeconds", "5"))
    requests_per_second = float(
        spark.conf.get(f"{CONF_PREFIX}.requestsPerSecond", "1000")
    )
    clients_per_task = int(spark.conf.get(f"{CONF_PREFIX}.clientsPerTask", "4"))
    client_factory = partial(HttpClient, endpoint, timeout_seconds, connect)
    # Clients connect lazily, so this only validates the endpoint URL before any task starts.
    client_factory().close()
    return create_client_service(
        client_factory, requests_per_second, clients_per_task=clients_per_task
    )


def create_table_service(lookup_df: DataFrame) -> LookupService:
    """Create a service backed by a lookup table with at most one ``uuid`` per ``line``."""
    return lambda keys_df: keys_df.select("line").join(
        lookup_df.select("line", "uuid"), "line", "left"
    )


def create_log_replay_service(calls_df: DataFrame) -> LookupService:
    """Create a service that replays the response body of the earliest logged call for each key."""
    order_by = ["called_at", "call_id"]
    responses_df = calls_df.select(
        col("lookup_key").alias("line"), col("response_body").alias("uuid"), *order_by
    )
    return create_table_service(first_per_key(responses_df, ["line"], order_by))


def call_succeeded() -> Column:
    """Return a predicate matching logged calls with status 200 and a non-empty body."""
    return (col("http_status") == HTTP_OK) & (col("response_body") != "")
