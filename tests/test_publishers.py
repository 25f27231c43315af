import json
import time

import pytest
from brookmill.operators.capacity import scheduled_load
from brookmill.session import create_literal_df
from brookmill.sinks.tables import read_table
from brookmill.sinks.topics import Topics
from brookmill.sources.dataset import SCHEMAS
from brookmill.streaming.windows import count_windows
from tests.support import assert_rows, utc_timestamp


@pytest.fixture
def topics(spark, path):
    return Topics(spark, path("topics"))


def _make_runs_df(spark, *runs):
    return create_literal_df(
        spark,
        [(run_id, *run, utc_timestamp("00:00")) for run_id, run in enumerate(runs)],
        SCHEMAS["publish_runs"],
    )


def test_scheduled_load_covers_every_hour_of_long_run(spark):
    runs_df = _make_runs_df(
        spark,
        ("t", None, 3000, 3000 * 5 * 3600 + 1),
        ("t", None, 10, 10 * 3600),
        (None, None, 99, 99),
    )
    later_hours = [(utc_timestamp(f"0{hour}:00"), 0, 3000, 2) for hour in range(1, 6)]
    assert_rows(
        scheduled_load(runs_df), [(utc_timestamp("00:00"), 2, 3010, 2), *later_hours]
    )
