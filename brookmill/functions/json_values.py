"""Strictly typed JSON accessors built on Spark's variant type.

``from_json`` coerces types: it reads the number 7 as the string "7". These functions return a value only if its JSON
type matches, and null otherwise, so one mistyped field never affects the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    when,
    xxhash64,
)

from brookmill.functions.columns import prevent_inlining


def with_json_value(df: DataFrame, json_col: str, into: str) -> DataFrame:
    """Parse ``json_col`` into a variant column, which is null unless the input is exactly one complete JSON value.

    Duplicate object keys are valid JSON, so this configures the session to allow them. The last value is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores anything after the first value. To detect trailing content, parse "[json,sentinel]"
    # and check that the second element is the sentinel. The sentinel is the input's hash, so it cannot be forged.
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]")
    )
    parsed_df = df.withColumn(
        into, prevent_inlining(as_array(try_parse_json(wrapped_json)))
    )
    return parsed_df.withColumn(
        into, when(get(into, 1).try_cast("bigint") == sentinel, get(into, 0))
    )


def with_json_object(df: DataFrame, json_col: str, into: str) -> DataFrame:
    """Add a map of field names to variants, which is null unless ``json_col`` is exactly one complete JSON object."""
    return with_json_value(df, json_col, into).withColumn(
        into, prevent_inlining(as_object(col(into)))
    )


def is_absent(value: Column) -> Column:
    """Check whether a field is missing or JSON ``null``."""
    return value.isNull() | is_variant_null(value)


def as_object(value: Column) -> Column:
    """Return a JSON object as a map of case-sensitive field names to variants."""
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    """Return a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def _cast_if_type_matches(value: Column, sql_type: str) -> Column:
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string."""
    return _cast_if_type_matches(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean."""
    return _cast_if_type_matches(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer written without a fraction or exponent."""
    return _cast_if_type_matches(value, "BIGINT")


def truncate_digit_runs(text: Column) -> Column:
    """Truncate each digit run in JSON text to 18 digits, so that ``as_integer`` recognizes integers of any length.

    The parser alone cannot: beyond 64 bits it discards a zero fraction, and beyond 38 digits it returns a double.
    """
    return regexp_replace(text, "([0-9]{18})[0-9]+", "$1")


def as_number(value: Column) -> Column:
    """Return any JSON number as a double."""
    base_type = substring_index(schema_of_variant(value), "(", 1)
    return when(base_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def as_string_array(value: Column) -> Column:
    """Return the value if it is a JSON array containing only strings."""
    all_strings = forall(
        as_array(value), lambda element: schema_of_variant(element) == "STRING"
    )
    return when(all_strings, value.try_cast("array<string>"))
