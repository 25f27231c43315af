"""Tests for JSON payload profiling. All payloads, including the malformed ones, are synthetic."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brookmill.operators.json_profile import profile_fields
from brookmill.plans.games import json_field_profile
from brookmill.session import create_literal_df
from tests.support import assert_rows


def _profile_payloads(spark, *payloads):
    return profile_fields(
        create_literal_df(
            spark, [(payload,) for payload in payloads], "payload string"
        ).coalesce(1)
    )


def test_numeric_types_are_inferred_from_literal_syntax(spark):
    expected = [
        ("$", "array", 2, 2, 2.0, 5.0),
        ("$[]", "integer", 2, 3, -7.0, 1e40),
        ("$[]", "double", 1, 2, 1.0, 100.0),
        ("$[]", "array", 1, 1, 0.0, 0.0),
        ("$[]", "boolean", 1, 1, None, None),
    ]
    assert_rows(
        _profile_payloads(spark, f"[1.0, 1e2, -7, {10**40}, []]", " [3, true]\n"),
        expected,
    )


def test_field_names_are_decoded_and_path_delimiters_escaped(spark):
    payload = r'{"a.b": {"[\\]": null}, "A": "x", "a": "y", "a": "z", "": {}, "\ud800": false}'
    paths = [
        "$",
        r"$.a\.b",
        r"$.a\.b.\[\\]",
        "$.A",
        "$.a",
        "$.",
        "$.\N{REPLACEMENT CHARACTER}",
    ]
    assert_rows(
        _profile_payloads(spark, payload).select("field_path", "occurrences"),
        [(path, 1) for path in paths],
    )


def test_malformed_json_is_reported_as_unreadable(spark):
    malformed = [
        None,
        "",
        '{"a": 1',
        "{} {}",
        "NaN",
        "[-Infinity]",
        "01",
        "{'a': 1}",
        '"a\nb"',
        "[1,]",
        "[" * 100_000,
    ]
    assert_rows(
        _profile_payloads(spark, *malformed),
        [("$", "unreadable", len(malformed), len(malformed), None, None)],
    )


def test_deeply_nested_and_wide_payloads_are_fully_profiled(spark):
    wide_json = json.dumps({f"id{i}": i for i in range(60_000)})
    counts_df = (
        _profile_payloads(spark, wide_json, "[" * 1500 + "]" * 1500, wide_json)
        .groupBy("json_type", "messages")
        .count()
    )
    assert_rows(
        counts_df, [("object", 2, 1), ("integer", 2, 60_000), ("array", 1, 1500)]
    )


def test_root_occurrences_match_message_count(spark, dataset):
    root_df = json_field_profile(spark, dataset.path).filter(col("field_path") == "$")
    assert_rows(
        root_df.agg(F.sum("occurrences").alias("n")),
        dataset.query("SELECT count(*) AS n FROM game_messages"),
    )
