"""Reconcile the table and the cell store written by a contact load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    decode,
    encode,
    lit,
    when,
)

from brookmill.functions.text import strip_trailing
from brookmill.operators.cells import is_line_cell
from brookmill.operators.contacts import CONTACT_COLUMNS


def reconcile_stores(table: DataFrame, cells: DataFrame) -> DataFrame:
    """Return contacts that do not appear exactly once in both the table and the cell store.

    Table rows are serialized back to their source lines for comparison. Trailing commas are ignored on both sides.
    """
    fields = [coalesce(col(name).cast("string"), lit("")) for name in CONTACT_COLUMNS]
    table_keys = table.select(
        concat_ws(",", *fields).cast("binary").alias("row_key"),
        lit(True).alias("in_table"),
    )
    cell_keys = (
        cells.filter(is_line_cell())
        .select("row_key")
        .distinct()
        .withColumn("in_table", lit(False))
    )
    # Row keys may not be valid UTF-8. Latin-1 maps each byte to one character, so the round trip is lossless.
    match_key = encode(
        strip_trailing(decode("row_key", "ISO-8859-1"), ","), "ISO-8859-1"
    )
    counts = (
        table_keys.unionByName(cell_keys)
        .groupBy(match_key.alias("match_key"))
        .agg(
            count_if("in_table").alias("table_rows"),
            count_if(~col("in_table")).alias("row_keys"),
        )
    )
    table_rows = col("table_rows")
    row_keys = col("row_keys")
    mismatch_type = (
        when(table_rows == 0, "cells_only")
        .when(row_keys == 0, "table_only")
        .otherwise("repeated")
    )
    return counts.filter((table_rows != 1) | (row_keys != 1)).withColumn(
        "finding", mismatch_type
    )
