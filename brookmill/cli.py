"""Command-line interface. Each command maps to a job function, and its options to that function's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brookmill.jobs import backfill, contacts, grep, models, publishing
from brookmill.jobs.enrichment import LookupCache, retry_lookups
from brookmill.jobs.purge import purge_removed_contacts
from brookmill.jobs.warehouse import load_catalog_table
from brookmill.operators.json_profile import profile_fields
from brookmill.operators.rules import RuleMatcher
from brookmill.session import build_session
from brookmill.sinks.cells import CellStore
from brookmill.sinks.tables import (
    KeyedTable,
    MissingTableError,
    SnapshotTable,
    open_table,
    read_table,
)
from brookmill.sinks.topics import Topics, TopicSink, drop_heartbeats
from brookmill.sources.lookup import (
    LookupService,
    create_http_service,
    create_log_replay_service,
)
from brookmill.sources.text_files import read_lines
from brookmill.streaming import game_events, ingest, keyed, routing, windows
from brookmill.streaming.contacts import append_contact_files, watch_landing_folder
from brookmill.streaming.kafka import KAFKA_SCHEME, KafkaTopics
from brookmill.streaming.playback import play_back
from brookmill.streaming.publisher import publish_templated_runs, template_publisher
from brookmill.streaming.subscription import Subscription, subscribe
from brookmill.streaming.throughput import measure_sustained_rate

_MAX_DISPLAY_ROWS = 20


def write_keyword_report(
    spark: SparkSession, source: str, prefix: str, keywords: Sequence[str]
) -> None:
    """Write the lines of text files to a single report, <prefix>.txt, grouped by keyword."""
    grep.write_report(read_lines(spark, source), keywords, prefix)


def route_by_rules(
    spark: SparkSession, source: str, rules: DataFrame, output_folder: str
) -> None:
    """Route the lines of text files into one folder per rule in a rule table."""
    grep.route_by_rules(read_lines(spark, source), rules, output_folder)


def append_contacts(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    checkpoint: str,
    cells: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Ingest each new CSV file under <landing>/load_date=<day>/ once, writing invalid lines to a rejects table."""
    return append_contact_files(
        watch_landing_folder(spark, landing, checkpoint, drain), table, rejects, cells
    )


def enrich_with_retries(
    lines: DataFrame, lookup: LookupService, unresolved: str, attempts: int = 4
) -> DataFrame:
    """Look up each distinct line with retries, and save unresolved lines to a table for replay."""
    return retry_lookups(lines, lambda _: lookup, attempts, unresolved)


def enrich_with_cache(
    lines: DataFrame, lookup: LookupService, cache: str, load_date: date
) -> DataFrame:
    """Look up the distinct lines for a load date, calling the service only on cache misses."""
    lookup_cache = LookupCache(lines.sparkSession, cache)
    load_df = lines.filter(lines.load_date == load_date)
    lookup_cache.resolve(load_df, load_date, lookup)
    return lookup_cache.served(load_df)


def publish_template(
    topics: TopicSink,
    topic: str,
    template: str,
    qps: int,
    checkpoint: str,
    num_messages: int | None = None,
    seed: int = 0,
) -> None:
    """Publish JSON messages from a template file at a fixed rate, indefinitely unless a message count is given."""
    template_publisher(
        topics, topic, template, qps, checkpoint, num_messages, seed=seed
    ).run()


def heartbeat(topics: Topics, topic: str, instant: datetime | None = None) -> None:
    """Publish a heartbeat that advances an idle topic's event time (to now by default) so that windows close."""
    topics.heartbeat(topic, instant or datetime.now(UTC))


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create the table of a replacing load, from a schema like 'name string, email string, count bigint'."""
    SnapshotTable.open_or_create(spark, table, schema)


def clean_cells(spark: SparkSession, cells: str, versions: int = 2) -> None:
    """Keep only the latest versions of each cell in a cell store."""
    CellStore(spark, cells, must_exist=True).keep_newest(versions)


def compact(spark: SparkSession, table: str) -> None:
    """Compact the upserts of a key-value table into a single version."""
    KeyedTable(spark, table).compact()


def list_superseded(spark: SparkSession, table: str) -> None:
    """Print a table's superseded folders, which readers no longer need and a retention policy can expire."""
    for folder in open_table(spark, table).superseded():
        print(folder)


def show(table: DataFrame) -> DataFrame:
    """Print the first rows of a table."""
    return table


def run_plan(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a plan, such as windows.window_top_keys, over a stored dataset."""
    try:
        plan_fn = pkgutil.resolve_name(f"brookmill.plans.{name}")
    except AttributeError as error:
        raise ValueError(f"there is no plan {name}") from error
    return plan_fn(spark, data)


COMMANDS: dict[str, Callable] = {
    "grep": grep.grep_files,
    "grep-sharded": grep.grep_folders,
    "report": write_keyword_report,
    "route-by-rules": route_by_rules,
    "save-router": models.train_and_save_router,
    "suggest-labels": models.suggest_with_router,
    "route-stream": routing.route_to_folders,
    "count-rules": routing.archive_and_count_rules,
    "ingest": ingest.ingest_messages,
    "ingest-from": ingest.ingest_from,
    "ingest-broker": ingest.ingest_from_broker,
    "ingest-measured": ingest.ingest_measured,
    "ingest-guarded": ingest.quarantine_poison,
    "ingest-once": keyed.deduplicate_messages,
    "archive": ingest.archive_messages,
    "load-test-table": ingest.load_test_table,
    "latest-messages": keyed.track_latest_messages,
    "distinct-counts": keyed.track_distinct_counts,
    "count-windows": windows.count_windows_to_envelope,
    "count-sliding": windows.count_windows,
    "count-words": windows.count_window_words,
    "count-with-revisions": windows.upsert_window_counts,
    "sessions": windows.track_run_sessions,
    "backfill": backfill.backfill_window_counts,
    "ingest-games": game_events.ingest_game_events,
    "team-scores": game_events.track_team_scores,
    "stamp-attributes": game_events.republish_with_attributes,
    "profile-json": profile_fields,
    "load-contacts": contacts.load_contacts,
    "load-enriched-contacts": contacts.load_enriched_contacts,
    "load-catalog-table": load_catalog_table,
    "purge-departed": purge_removed_contacts,
    "append-contacts": append_contacts,
    "enrich-with-retries": enrich_with_retries,
    "enrich-with-cache": enrich_with_cache,
    "start-merge-table": contacts.init_merge_table,
    "merge-contacts": contacts.merge_contacts,
    "export-word-contacts": contacts.export_word_contacts,
    "save-key-filter": models.save_bloom_filter,
    "screen-lines": models.check_bloom_filter,
    "seed-topic": publishing.seed_topic,
    "republish-missing": publishing.republish_missing,
    "repeat-sample": publishing.repeat_sample_file,
    "publish-template": publish_template,
    "check-runs": publishing.check_templated_runs,
    "publish-runs": publish_templated_runs,
    "play-back": play_back,
    "heartbeat": heartbeat,
    "measure-rate": measure_sustained_rate,
    "create-table": create_table,
    "clean-cells": clean_cells,
    "compact": compact,
    "list-superseded": list_superseded,
    "show": show,
    "plan": run_plan,
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _format_default(default: Any) -> str:
    return (
        f"{default.total_seconds():g}"
        if isinstance(default, timedelta)
        else str(default)
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, topic or other Parquet dataset, excluding heartbeats."""
    try:
        df = read_table(spark, path)
    except MissingTableError:
        df = spark.read.parquet(path)
    return drop_heartbeats(df)


def _open_topic_sink(spark: SparkSession, address: str) -> TopicSink:
    return (
        KafkaTopics(spark, address)
        if address.startswith(KAFKA_SCHEME)
        else Topics(spark, address)
    )


def _open_lookup(spark: SparkSession, source: str) -> LookupService:
    is_url = source.startswith(("http://", "https://"))
    return (
        create_http_service(spark, source)
        if is_url
        else create_log_replay_service(_read_dataset(spark, source))
    )


# argparse settings for each parameter type. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int, "metavar": "N"},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": _parse_timestamp, "metavar": "INSTANT"},
    timedelta: {"type": _parse_seconds, "metavar": "SECONDS"},
    Sequence[str]: {"nargs": "+"},
    DataFrame: {"metavar": "TABLE"},
    RuleMatcher: {"metavar": "RULE_TABLE"},
    LookupService: {"metavar": "URL_OR_CALL_LOG"},
    Topics: {"metavar": "FOLDER"},
    TopicSink: {"metavar": "FOLDER_OR_KAFKA_URL"},
}

# Loaders for parameter types that are built from a path or URL.
_LOADERS_BY_TYPE: dict[Any, Callable[[SparkSession, str], Any]] = {
    DataFrame: _read_dataset,
    RuleMatcher: lambda spark, path: RuleMatcher(_read_dataset(spark, path)),
    LookupService: _open_lookup,
    Topics: Topics,
    TopicSink: _open_topic_sink,
}


def _get_parameter_types(function: Callable) -> dict[str, Any]:
    """Return each parameter's type, resolving a union to its last non-None member."""
    hints = {
        name: hint
        for name, hint in get_type_hints(function).items()
        if name != "return"
    }
    return {
        name: (
            [arg for arg in get_args(hint) if arg is not NoneType][-1]
            if isinstance(hint, UnionType)
            else hint
        )
        for name, hint in hints.items()
    }


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    for name, param_type in _get_parameter_types(function).items():
        if param_type is Subscription:
            _add_options(parser, subscribe)
        elif param_type is not SparkSession:
            default = parameters[name].default
            required = default is inspect.Parameter.empty
            help_text = (
                None
                if required or not default
                else f"default: {_format_default(default)}"
            )
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                required=required,
                default=default,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE.get(param_type, {}),
            )


def _invoke_command(
    function: Callable, spark: SparkSession, options: argparse.Namespace
) -> Any:
    kwargs = {}
    for name, param_type in _get_parameter_types(function).items():
        if param_type is SparkSession:
            kwargs[name] = spark
        elif param_type is Subscription:
            kwargs[name] = _invoke_command(subscribe, spark, options)
        elif param_type in _LOADERS_BY_TYPE:
            kwargs[name] = _LOADERS_BY_TYPE[param_type](spark, getattr(options, name))
        else:
            kwargs[name] = getattr(options, name)
    return function(**kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="brookmill", description="Batch and streaming ingestion jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_options(subparser, function)
        if get_type_hints(function)["return"] is DataFrame:
            subparser.add_argument(
                "--output",
                help="save the result to this new Parquet folder instead of printing it",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A streaming job runs until it is interrupted or, with ``--drain``, has caught up."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("brookmill").setLevel(logging.INFO)
    try:
        result = _invoke_command(COMMANDS[options.command], build_session(), options)
    except (ValueError, OSError, AnalysisException) as error:
        raise SystemExit(f"brookmill {options.command}: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
