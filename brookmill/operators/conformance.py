"""Validate received JSON messages against the templates that generated them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    inline_outer,
    lit,
    nullif,
    size,
    struct,
    when,
    zip_with,
)

from brookmill.functions import json_values
from brookmill.functions.columns import case_when
from brookmill.functions.times import parse_iso_timestamp
from brookmill.operators.skew import join_skewed
from brookmill.sources.templates import Rule, Template, template_groups

VERDICTS = ("unreadable", "missing", "conforming", "violating")

_UUID_PATTERN = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def conforms_to_rule(value: Column, truncated_value: Column, rule: Rule) -> Column:
    """Return whether the variant ``value`` satisfies ``rule``. The result is never null.

    ``truncated_value`` is the same value with overlong numbers truncated, or null if the message contains none.
    """
    match rule["kind"]:
        case "sequence":
            is_valid = json_values.as_integer(coalesce(truncated_value, value)) >= 0
        case "timestamp":
            is_valid = parse_iso_timestamp(json_values.as_string(value)).isNotNull()
        case "uuid":
            is_valid = json_values.as_string(value).rlike(_UUID_PATTERN)
        case "boolean":
            is_valid = json_values.as_boolean(value).isNotNull()
        case "integer":
            is_valid = json_values.as_integer(value).between(rule["min"], rule["max"])
        case "double":
            is_valid = json_values.as_number(value).between(
                float(rule["min"]), float(rule["max"])
            )
        case "choice":
            is_valid = json_values.as_string(value).isin(rule["values"])
        case "struct":
            fields, truncated_children = json_values.as_object(
                value
            ), json_values.as_object(truncated_value)
            checks = (
                conforms_to_rule(fields[name], truncated_children[name], field_rule)
                for name, field_rule in rule["fields"].items()
            )
            is_valid = reduce(and_, checks, fields.isNotNull())
        case _:
            elements, truncated_children = json_values.as_array(value), coalesce(
                json_values.as_array(truncated_value), array()
            )
            checks = zip_with(
                elements,
                truncated_children,
                lambda element, truncated: conforms_to_rule(
                    element, truncated, rule["of"]
                ),
            )
            is_valid = (size(elements) == rule["length"]) & ~array_contains(
                checks, False
            )
    return coalesce(is_valid, lit(False))


def count_field_conformance(
    messages: DataFrame, runs: DataFrame, templates: Mapping[str, Template]
) -> DataFrame:
    """Count messages by validation verdict for each template and top-level field.

    Payloads that are not JSON objects count as unreadable, and absent or null fields as missing. Extra fields are
    ignored, as are messages whose run has no valid template.
    """
    return reduce(
        DataFrame.union,
        (
            _check_group_conformance(messages, runs, group)
            for group in template_groups(templates)
        ),
    )


def _check_group_conformance(
    messages: DataFrame, runs: DataFrame, templates: Mapping[str, Template]
) -> DataFrame:
    run_templates = runs.filter(col("template_name").isin(*templates)).select(
        "run_id", "template_name"
    )
    joined_df = join_skewed(
        messages.select("run_id", "payload"), run_templates, "run_id", "inner"
    )
    truncated_df = joined_df.withColumn(
        "shortened",
        nullif(json_values.truncate_digit_runs(col("payload")), col("payload")),
    )
    parsed_df = json_values.with_json_object(truncated_df, "payload", into="fields")
    verdicts = case_when(
        (
            col("template_name") == name,
            array(*(_check_field(field, rule) for field, rule in template.items())),
        )
        for name, template in templates.items()
    )
    return (
        json_values.with_json_object(parsed_df, "shortened", into="forms")
        .withColumn(
            "verdicts",
            verdicts.cast("array<struct<field_name: string, verdict: string>>"),
        )
        .select(
            "template_name", inline_outer("verdicts")
        )  # Plain inline adds a filter that recomputes the verdicts
        .dropna()
        .groupBy("template_name", "field_name")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
    )


def _check_field(field: str, rule: Rule) -> Column:
    unreadable, missing, conforming, violating = VERDICTS
    value = col("fields")[field]
    verdict = (
        when(col("fields").isNull(), unreadable)
        .when(json_values.is_absent(value), missing)
        .when(conforms_to_rule(value, col("forms")[field], rule), conforming)
        .otherwise(violating)
    )
    return struct(lit(field).alias("field_name"), verdict.alias("verdict"))
