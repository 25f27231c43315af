from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, parse_json

from brookmill.functions import json_values, times
from brookmill.functions.payloads import extract_message_key, extract_message_number
from brookmill.functions.text import (
    parse_integer,
    percent_decode,
    split_fields,
    word_count,
)
from brookmill.operators.routing import keyword_label
from brookmill.session import create_literal_df
from tests.support import utc_timestamp, records


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, sql_type: str = "string") -> None:
        df = create_literal_df(
            spark, [(value,) for value in cases], f"value {sql_type}"
        )
        results = records(df.withColumn("result", column_fn(col("value"))))
        assert {row["value"]: row["result"] for row in results} == cases

    return assert_cases


def test_split_fields_drops_only_trailing_empty_fields(check):
    check(
        split_fields,
        {
            "a,b,,": ["a", "b"],
            ",,": [],
            "": [""],
            ",a,,b": ["", "a", "", "b"],
            '"a,b"': ['"a', 'b"'],
        },
    )


def test_word_count_splits_on_single_spaces(check):
    check(
        word_count,
        {" a b ": 3, "a  b": 3, "": 1, None: 1, "   ": 0, "a\tb\N{NO-BREAK SPACE}c": 1},
    )


def test_parse_integer_requires_ascii_digits_without_whitespace(check):
    check(
        parse_integer,
        {"+05": 5, "-0": 0} | dict.fromkeys([" 5", "5\n", "5.0", "٣", str(2**63), ""]),
    )


def test_message_key_and_number_are_trimmed(check):
    check(
        extract_message_key,
        {"\t Oru\x00, 1": "Oru", ",,": "", None: "", "a b": "a b", "\x7fa": "\x7fa"},
    )
    check(
        extract_message_number,
        {"Oru,\n+007 ,x": 7, "Oru": None, f"Oru, {2**31}": None, None: None},
    )


def test_keyword_order_determines_label_precedence(check):
    cases = {
        "Quilm met Oru": "Oru",
        "Orulen": "Oru",
        "Quilm": "Quilm",
        "oru": "Unknown",
        None: "Unknown",
    }
    check(lambda line: keyword_label(line, ["Oru", "Quilm"]), cases)
    check(lambda line: keyword_label(line, []), {"Oru": "Unknown"})


def test_percent_decode_preserves_plus_signs(check):
    check(percent_decode, {"a+b%20c%2F%25": "a+b c/%"})


def test_time_functions_use_utc_regardless_of_session_time_zone(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    dst_gap_time = utc_timestamp("02:30:00.000999", day=10)
    cases = {
        before_epoch: "1969-12-31T23:59:59.999Z",
        dst_gap_time: "2024-03-10T02:30:00.000Z",
    }
    check(times.format_iso_timestamp, cases, "timestamp")
    check(
        times.utc_date,
        {before_epoch: date(1969, 12, 31), dst_gap_time: date(2024, 3, 10)},
        "timestamp",
    )
    check(
        times.utc_midnight, {date(2024, 3, 10): utc_timestamp("00:00", day=10)}, "date"
    )


def test_parse_iso_timestamp_rejects_invalid_values_and_formats(check):
    invalid = ["2024-02-30T00:00:00.000Z", "2024-03-09T00:04:60.000Z"]
    invalid += ["2024-03-09T00:04:59Z", "0000-01-01T00:00:00.000Z"]
    check(
        times.parse_iso_timestamp,
        {"2024-03-09T00:04:59.999Z": utc_timestamp("00:04:59.999")}
        | dict.fromkeys(invalid),
    )


def test_json_parsing_requires_single_complete_value(spark):
    # Synthetic examples of malformed JSON.
    malformed = ["", " ", "{} x", "{}]", "{},1", "{},1]", "1 2"]
    malformed += ['{"a":1,}', "{'a':1}", "NaN", "01", '"a\nb"', "[", "[1", '"', None]
    valid = ["null", " 1 ", '"]"', "[]", '{"a":1,"a":2}', "{}\n"]
    df = create_literal_df(
        spark, [(text,) for text in malformed + valid], "text string"
    )
    accepted_df = (
        json_values.with_json_value(df, "text", into="value")
        .filter("value IS NOT NULL")
        .select("text")
    )
    assert sorted(text for (text,) in accepted_df.collect()) == sorted(valid)


@pytest.mark.parametrize(
    ("accessor", "accepted"),
    [
        (json_values.as_string, {'"7"': "7", '"true"': "true"}),
        (json_values.as_integer, {"7": 7}),
        (
            json_values.as_number,
            {"7": 7.0, "7.0": 7.0, "7e0": 7.0, str(2**63): 2.0**63},
        ),
        (json_values.as_boolean, {"true": True}),
        (json_values.as_string_array, {"[]": [], '["7"]': ["7"]}),
    ],
)
def test_json_values_are_never_coerced(check, accessor, accepted):
    texts = [
        '"7"',
        "7",
        "7.0",
        "7e0",
        str(2**63),
        "true",
        '"true"',
        "null",
        "{}",
        "[]",
        '["7"]',
        '["7",7]',
        "[null]",
    ]
    check(lambda text: accessor(parse_json(text)), dict.fromkeys(texts) | accepted)
