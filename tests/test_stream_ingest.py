import logging
from datetime import date

import pytest

from brookmill.operators.messages import extract_numbers
from brookmill.session import create_literal_df
from brookmill.sinks.tables import read_table
from brookmill.sinks.topics import Topics
from brookmill.streaming import game_events, keyed
from brookmill.streaming.routing import route_to_folders
from brookmill.streaming.subscription import subscribe
from tests.awkward import make_event_json
from tests.support import assert_rows, utc_timestamp


def test_strict_number_extraction_fails_on_malformed_message(spark):
    messages = create_literal_df(
        spark, [(1, "Oru, 7"), (2, "Oru, seven")], "message_id long, payload string"
    )
    assert_rows(extract_numbers(messages.limit(1), strict=True), [(1, 7, "7", None)])
    with pytest.raises(Exception, match="message 2 has no valid number"):
        extract_numbers(messages, strict=True).count()


def test_stream_output_is_partitioned_by_label_and_day(spark, inbox, tmp_path, path):
    inbox.send(("00:01", "two\nOru"), {"publish_time": utc_timestamp("00:00", day=10)})
    inbox.run_with_crash(route_to_folders, path("out"), ["Oru"])
    partition_dirs = {
        str(file.parents[1].relative_to(tmp_path / "out"))
        for file in (tmp_path / "out").rglob("*.parquet")
    }
    assert partition_dirs == {
        "label=Oru/publish_day=2024-03-09",
        "label=Unknown/publish_day=2024-03-10",
    }
    expected = [
        ("Oru", date(2024, 3, 9), 1, "two\nOru"),
        ("Unknown", date(2024, 3, 10), 2, None),
    ]
    assert_rows(read_table(spark, path("out")), expected)


def test_redeliveries_are_deduplicated_after_restart(spark, inbox, path):
    def make_delivery(message_id, day, payload):
        return {
            "message_id": message_id,
            "delivery_time": utc_timestamp("00:00", day),
            "payload": payload,
        }

    inbox.send(make_delivery(1, 2, "again"), make_delivery(1, 1, "first"))
    inbox.run_with_crash(keyed.deduplicate_messages, path("table"))
    inbox.send(make_delivery(1, 31, "a month later"), make_delivery(2, 31, "first"))
    inbox.run(keyed.deduplicate_messages, path("table"))
    assert_rows(
        read_table(spark, path("table")).select("message_id", "payload"),
        [(1, "first"), (2, "first")],
    )


def test_out_of_order_message_is_counted_but_does_not_overwrite_latest(
    spark, inbox, path
):
    inbox.send(("00:05", "Oru, new"))
    inbox.run_with_crash(keyed.track_latest_messages, path("table"))
    inbox.send(("00:01", "Oru, old"))
    inbox.run(keyed.track_latest_messages, path("table"))
    assert_rows(
        read_table(spark, path("table")),
        [("Oru", 1, utc_timestamp("00:05"), "Oru, new", 2)],
    )


def test_distinct_counts_merge_across_batches(spark, inbox, path):
    inbox.send(("00:01", "a"), ("00:02", ""))
    inbox.run_with_crash(keyed.track_distinct_counts, path("table"))
    inbox.send(("01:00", "a"))
    inbox.run(keyed.track_distinct_counts, path("table"))
    assert_rows(
        read_table(spark, path("table")).select(
            "period", "deliveries", "distinct_keys"
        ),
        [
            ("2024-03-09T00", 2, 2),
            ("2024-03-09T01", 1, 1),
            ("2024-03-09", 3, 2),
            ("all", 3, 2),
        ],
    )


def test_malformed_events_are_quarantined_unchanged(spark, inbox, path):
    truncated_json = make_event_json()[:30]
    inbox.send(
        ("00:01", make_event_json("a", score="41.5")),
        ("00:01", truncated_json),
        ("00:01", None),
    )
    inbox.run_with_crash(game_events.ingest_game_events, path("table"), path("aside"))
    assert_rows(
        read_table(spark, path("table")).select("event_id", "team", "score"),
        [("a", "moss", None)],
    )
    assert_rows(
        read_table(spark, path("aside")).select("message_id", "payload"),
        [(2, truncated_json), (3, None)],
    )


def test_duplicate_event_is_scored_once_across_restarts(spark, inbox, path):
    inbox.send(("00:01", make_event_json("a", score=1)))
    inbox.run_with_crash(game_events.track_team_scores, path("table"))
    inbox.send(
        ("23:00", make_event_json("a", score=10)),
        ("23:00", make_event_json("b", score=100, won=False)),
    )
    inbox.run(game_events.track_team_scores, path("table"))
    assert_rows(
        read_table(spark, path("table")).drop("window_day"),
        [(utc_timestamp("00:00"), "moss", 2, 1, 101.0)],
    )


def test_republished_topic_can_be_read_as_a_stream(spark, inbox, path):
    topics = Topics(spark, path("topics"))
    inbox.send(("00:01", make_event_json()))
    inbox.run_with_crash(game_events.republish_with_attributes, topics, "a/b")
    source = subscribe(spark, topics.path("a/b"), path("second checkpoint"), drain=True)
    source.append_to(
        path("table"), source.rows().select("payload", "msg_attributes.attr_name")
    ).awaitTermination()
    assert_rows(
        read_table(spark, path("table")),
        [(make_event_json(), ("eventId", "eventTimestamp"))],
    )
