import os
import time
from dataclasses import replace
from datetime import date, timedelta

import pytest

from brookmill.functions.times import EPOCH, utc_midnight
from brookmill.jobs.backfill import backfill_window_counts
from brookmill.operators.rules import RuleMatcher
from brookmill.operators.skew import HotKeys
from brookmill.plans.enrichment_sql import STREAM_MATCH_LINES_TO_ANSWERS
from brookmill.session import create_literal_df, scoped_settings
from brookmill.sinks.tables import KeyedTable, read_table
from brookmill.sinks.topics import Topics
from brookmill.sources.dataset import load_table
from brookmill.streaming import windows
from brookmill.streaming.contacts import join_lines_with_lookup_calls
from brookmill.streaming.replay import ReplaySource
from brookmill.streaming.routing import archive_and_count_rules
from brookmill.streaming.subscription import wait_until_caught_up, subscribe
from tests.support import assert_rows, utc_timestamp, inject_failure


def test_running_stream_emits_each_window_once_and_drops_late_rows(spark, inbox, path):
    steps = [
        (["00:01", "00:04"], []),
        (["00:02"], []),
        (["00:06"], ["Oru3"]),
        (["00:03"], ["Oru3"]),
        (["00:11"], ["Oru3", "Oru1"]),
    ]
    query = windows.count_windows_to_envelope(
        inbox.subscription(drain=False), path("table")
    )
    try:
        for event_times, expected_messages in steps:
            inbox.send(*((event_time, "Oru, 1") for event_time in event_times))
            query.processAllAvailable()
            assert_rows(
                read_table(spark, path("table")).select("message"),
                [(text,) for text in expected_messages],
            )
    finally:
        query.stop()
    first_window = (
        read_table(spark, path("table"))
        .filter("msg_count = 3")
        .drop("processing_timestamp")
    )
    bounds = (
        "2024-03-09T00:04:59.999Z",
        "2024-03-09T00:00:00.000Z",
        "2024-03-09T00:05:00.000Z",
    )
    assert_rows(first_window, [(*bounds, "Oru3", "Oru", 3)])


@pytest.mark.parametrize("topic", [None, "t0"], ids=["all topics", "one topic"])
def test_no_data_loss_when_many_files_are_published_while_query_runs(
    spark, path, topic
):
    topics = Topics(spark, path("topics"))
    query = windows.count_windows(
        subscribe(spark, topics.root, path("counter"), source_topic=topic),
        path("table"),
    )
    try:
        for start in range(0, 180_000, 60_000):
            numbers = spark.range(start, start + 60_000, numPartitions=40).selectExpr(
                "1 AS run_id", "id AS seq"
            )
            columns = (
                "concat('t', seq DIV 500 % 3) AS topic",
                "'Oru' AS payload",
                "timestamp(seq) AS publish_time",
            )
            topics.publish(numbers.selectExpr("*", *columns))
        topics.announce_silence(timedelta(days=1))
        wait_until_caught_up(query)
    finally:
        query.stop()
    assert_rows(
        read_table(spark, path("table")).selectExpr("sum(msg_count)"),
        [(60_000 if topic else 180_000,)],
    )


@pytest.mark.parametrize("job", [windows.count_windows, windows.upsert_window_counts])
def test_batch_limit_is_rejected_when_it_could_change_results(spark, inbox, path, job):
    with pytest.raises(ValueError, match="each publish whole"):
        job(
            subscribe(spark, str(inbox.folder), path("counter"), batch_bytes=1000),
            path("table"),
        )


def test_counts_files_with_old_mtime_and_messages_with_heartbeat_false(
    spark, inbox, path
):
    inbox.send(("00:01", "Oru"))
    inbox.run(windows.count_windows, path("table"))
    inbox.send(
        {"publish_time": utc_timestamp("00:02"), "payload": "Oru", "heartbeat": False}
    )
    os.utime(max(inbox.folder.iterdir()), (1e9, 1e9))
    inbox.heartbeat("01:00")
    inbox.run(windows.count_windows, path("table"))
    assert_rows(read_table(spark, path("table")).select("msg_count"), [(2,)])


def test_wall_clock_closes_the_last_window_of_an_idle_topic(spark, inbox, path):
    inbox.send(("00:01", "Oru"), ("00:02", "Oru"))
    source = replace(inbox.subscription(drain=False), close_after=timedelta(minutes=1))
    query = windows.count_windows(source, path("table"))
    deadline = time.monotonic() + 60
    try:
        while (
            read_table(spark, path("table")).isEmpty() and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_rows(
        read_table(spark, path("table")).select("window_start", "msg_count"),
        [(utc_timestamp("00:00"), 2)],
    )


def test_windows_of_any_size_are_epoch_aligned_before_and_after_1970(
    spark, inbox, path
):
    size = timedelta(minutes=11)
    inbox.send(
        *(
            {"publish_time": EPOCH + n * size + size / 2, "payload": "Oru"}
            for n in (-1_000_000, -1, 0)
        )
    )
    inbox.heartbeat("00:00")
    inbox.run(windows.count_windows, path("table"), size)
    bounds = read_table(spark, path("table")).select("window_start", "window_end")
    assert_rows(
        bounds,
        [(EPOCH + n * size, EPOCH + (n + 1) * size) for n in (-1_000_000, -1, 0)],
    )


def test_one_late_message_writes_one_row(spark, inbox, path):
    inbox.send(*(("00:01", f"key {n}") for n in range(500)))
    inbox.run(windows.upsert_window_counts, path("table"))
    inbox.send(("00:02", "key 7"))
    inbox.run(windows.upsert_window_counts, path("table"))
    assert_rows(
        KeyedTable(spark, path("table")).writes().groupBy("write_no").count(),
        [(1, 500), (2, 1)],
    )


def test_restart_restores_open_windows_without_reopening_closed_ones(
    spark, inbox, path
):
    inbox.send(("00:01", "Oru"), ("00:05", "Oru"))
    inbox.run_with_crash(windows.count_windows, path("table"))
    inbox.send(("00:02", "never seen before"), ("00:09", "Oru"))
    inbox.heartbeat("00:10")
    inbox.heartbeat("00:20")
    inbox.run(windows.count_windows, path("table"))
    assert_rows(
        read_table(spark, path("table")).drop("window_end"),
        [(utc_timestamp("00:00"), "Oru", 1), (utc_timestamp("00:05"), "Oru", 2)],
    )


def test_late_row_is_counted_only_in_open_sliding_windows(spark, inbox, path):
    for event_times in (["00:01:10"], ["00:00:45", "01:00"]):
        inbox.send(*((event_time, "Oru") for event_time in event_times))
        inbox.run(
            windows.count_windows,
            path("table"),
            timedelta(seconds=60),
            timedelta(seconds=30),
        )
    counts = read_table(spark, path("table")).select("window_start", "msg_count")
    assert_rows(
        counts, [(utc_timestamp("00:00:30"), 2), (utc_timestamp("00:01:00"), 1)]
    )


def test_state_store_defaults_to_rocksdb_unless_session_overrides_it(
    spark, inbox, path
):
    def uses_rocksdb(name):
        query = windows.count_windows(inbox.subscription(name), path(f"{name} table"))
        query.awaitTermination()
        return "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics

    inbox.send(("00:01", "Oru"))
    assert uses_rocksdb("default")
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with scoped_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        assert not uses_rocksdb("chosen")


def test_allowed_lateness_keeps_a_window_open(spark, inbox, path):
    for event_times in (["00:01", "00:06"], ["00:02", "00:07"]):
        inbox.send(*((event_time, "Oru") for event_time in event_times))
        inbox.run(windows.count_windows, path("table"), lateness=timedelta(minutes=2))
    assert_rows(
        read_table(spark, path("table")).select("window_start", "msg_count"),
        [(utc_timestamp("00:00"), 2)],
    )


def test_gap_equal_to_timeout_extends_session_across_batches(spark, inbox, path):
    for batch in ([(1, "00:00"), (2, "00:05")], [(1, "00:05"), (None, "01:00")]):
        inbox.send(
            *(
                {"run_id": run_id, "publish_time": utc_timestamp(event_time)}
                for run_id, event_time in batch
            )
        )
        inbox.run(windows.track_run_sessions, path("table"), timedelta(minutes=5))
    assert_rows(
        read_table(spark, path("table")),
        [
            (1, utc_timestamp("00:00"), utc_timestamp("00:05"), 2),
            (2, utc_timestamp("00:05"), utc_timestamp("00:05"), 1),
        ],
    )


def test_window_count_upsert_is_idempotent_on_batch_replay(spark, inbox, path):
    for event_times in (["00:01", "00:02", "09:00"], ["00:03"]):
        inbox.send(*((event_time, "Oru") for event_time in event_times))
        inbox.run_with_crash(windows.upsert_window_counts, path("table"))
    counts = read_table(spark, path("table")).drop("window_day", "msg_key")
    assert_rows(
        counts, [(utc_timestamp("00:00"), 3, 2, 1), (utc_timestamp("09:00"), 1, 1, 0)]
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 2}], ids=["one shard", "several shards"]
)
def test_archive_and_counts_are_consistent_after_failure_between_writes(
    spark, inbox, path, options
):
    matcher = RuleMatcher(
        create_literal_df(spark, [(1, "Oru")], "rule_id long, keyword string"),
        **options,
    )
    inbox.send(("00:01", "Oru"), ("00:02", "Oru"), ("00:03", None))
    with inject_failure(RuleMatcher, "with_winner"):
        inbox.run(archive_and_count_rules, matcher, path("archive"), path("counts"))
    inbox.run(archive_and_count_rules, matcher, path("archive"), path("counts"))
    assert read_table(spark, path("archive")).count() == 3
    assert_rows(
        read_table(spark, path("counts")).select("label", "msg_count"),
        [("Oru", 2), ("Unknown", 1)],
    )


def test_salted_stream_join_preserves_salts_across_restart_and_evicts_all_state(
    spark, awkward, path
):
    lines = load_table(spark, awkward.path, "contact_lines")
    requests = ReplaySource(
        lines.withColumn("requested_at", utc_midnight(lines.load_date)),
        "requested_at",
        path("lines"),
    )
    responses = ReplaySource(
        load_table(spark, awkward.path, "lookup_calls"), "called_at", path("calls")
    )
    all_line_keys = HotKeys(
        [line_hash for (line_hash,) in lines.selectExpr("xxhash64(line)").collect()],
        ways=8,
    )
    first_run = (utc_timestamp("00:00", day=8), None, all_line_keys)
    second_run = (None, utc_timestamp("00:00", day=20), HotKeys())
    for until, heartbeat, hot_keys in (first_run, second_run):
        requests.release(until, heartbeat)
        responses.release(until, heartbeat)
        query = join_lines_with_lookup_calls(
            requests.subscription, responses.subscription, path("table"), hot_keys
        )
        query.awaitTermination()
    assert_rows(
        read_table(spark, path("table")), awkward.query(STREAM_MATCH_LINES_TO_ANSWERS)
    )
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
        0,
        0,
        0,
    ]


def test_backfill_overwrites_only_affected_day_partitions(spark, path):
    def backfill(*days):
        rows = [
            (n, utc_timestamp("00:01", day), utc_timestamp("00:02", day), "Oru")
            for n, day in enumerate(days)
        ]
        schema = "message_id long, publish_time timestamp, delivery_time timestamp, payload string"
        backfill_window_counts(create_literal_df(spark, rows, schema), path("table"))

    for days in ((9, 10), (10, 10), (10, 10)):
        backfill(*days)
    counts = read_table(spark, path("table")).select("window_day", "msg_count")
    assert_rows(counts, [(date(2024, 3, 9), 1), (date(2024, 3, 10), 2)])
