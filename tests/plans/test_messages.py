from collections import Counter
from datetime import UTC, datetime

from brookmill.plans import games, ingest, windows
from brookmill.plans.ingest_sql import BULK_ROWS_WITHOUT_CLOCK
from brookmill.plans.windows_sql import WINDOW_ENVELOPES_WITHOUT_CLOCK
from tests import brute_force
from tests.support import (
    assert_timestamp_strings_since,
    assert_rows,
    get_valid_templates,
)


def test_window_counts_are_written_in_envelope_format(spark, dataset):
    start_time = datetime.now(UTC)
    result_df = windows.stream_window_counts_to_table(spark, dataset.path)
    assert result_df.columns[1] == "processing_timestamp"
    assert_rows(
        result_df.drop("processing_timestamp"),
        dataset.query(WINDOW_ENVELOPES_WITHOUT_CLOCK),
    )
    assert_timestamp_strings_since(result_df.select("processing_timestamp"), start_time)


def test_each_message_produces_one_bulk_row_with_processing_timestamp(spark, dataset):
    start_time = datetime.now(UTC)
    result_df = ingest.stream_bulk_rows_to_table(spark, dataset.path)
    assert_rows(result_df.drop("year"), dataset.query(BULK_ROWS_WITHOUT_CLOCK))
    assert_timestamp_strings_since(result_df.select("year"), start_time)


def test_template_conformance_matches_brute_force(spark, dataset):
    templates = get_valid_templates(dataset)
    status_counts = Counter()
    for row in dataset.records(
        "SELECT template_name, payload FROM game_messages JOIN publish_runs USING (run_id)"
    ):
        message = brute_force.parse_json_object(row["payload"])
        for field, rule in templates.get(row["template_name"], {}).items():
            if message is None:
                status = "unreadable"
            elif message.get(field) is None:
                status = "missing"
            else:
                status = (
                    "conforming"
                    if brute_force.conforms_to_rule(message[field], rule)
                    else "violating"
                )
            status_counts[row["template_name"], field, status] += 1
    columns = ("unreadable", "missing", "conforming", "violating")
    expected = {
        (name, field, *(status_counts[name, field, column] for column in columns))
        for name, field, _ in status_counts
    }
    assert expected
    assert_rows(games.template_conformance(spark, dataset.path), expected)
