"""Tests for replaying recorded messages into a streaming window count."""

import pytest

from brookmill.session import create_literal_df
from brookmill.sinks.tables import read_table
from brookmill.sinks.topics import Topics
from brookmill.streaming.playback import open_playback, play_back
from brookmill.streaming.subscription import wait_until_caught_up, subscribe
from brookmill.streaming.windows import count_windows
from tests.support import assert_rows, utc_timestamp, inject_failure


@pytest.fixture
def recording(spark):
    messages = [
        (1, utc_timestamp(time), "Oru")
        for time in ("01:00", "00:59:59.999999", "01:04", "00:55")
    ]
    return create_literal_df(
        spark, messages, "message_id long, publish_time timestamp, payload string"
    )


def test_pausing_mid_window_does_not_cause_late_messages(spark, path, recording):
    topics = Topics(spark, path("topics"))
    query = count_windows(
        subscribe(spark, topics.root, path("checkpoint")), path("counts")
    )
    first_window = (utc_timestamp("00:55"), 2)
    second_window = (utc_timestamp("01:00"), 2)
    try:
        with open_playback(recording, topics, "names") as playback:
            for until, closed_windows in [
                (utc_timestamp("01:02"), [first_window]),
                (None, [first_window, second_window]),
            ]:
                playback.publish(until)
                playback.stay_silent()
                wait_until_caught_up(query)
                assert_rows(
                    read_table(spark, path("counts")).select(
                        "window_start", "msg_count"
                    ),
                    closed_windows,
                )
    finally:
        query.stop()


def test_heartbeat_failure_propagates_to_publisher(spark, path, recording):
    with inject_failure(Topics, "heartbeat"):
        play_back(recording, Topics(spark, path("topics")), "names")
