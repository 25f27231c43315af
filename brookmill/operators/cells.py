"""Wide-column cells: versioned binary values keyed by row key, column family and qualifier."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from brookmill.operators.ordering import last_per_key

CELL_SCHEMA = "row_key binary, column_family string, qualifier string, written_at timestamp, cell_value binary"
CELL_KEY_COLUMNS = ("row_key", "column_family", "qualifier")

# Column that records a loaded line, and its value format: TAG_PREFIX followed by a number below TAG_LIMIT.
LINE_FAMILY = "cf"
LINE_QUALIFIER = "qualifier"
TAG_PREFIX = "value_"
TAG_LIMIT = 60


def generate_run_tag() -> str:
    """Generate a random cell value that identifies the cells written by one run."""
    return f"{TAG_PREFIX}{random.randrange(TAG_LIMIT * 10**12) / 10**12:.12f}"


def format_load_tag(load_date: Column) -> Column:
    """Format the load date as a cell value, e.g. ``value_2024-03-06``, so a replayed load gets the same tag."""
    return concat(lit(TAG_PREFIX), load_date.cast("string"))


def is_line_cell() -> Column:
    """Return a predicate matching cells that record a loaded line."""
    return (col("column_family") == LINE_FAMILY) & (col("qualifier") == LINE_QUALIFIER)


def build_line_cells(lines: DataFrame, written_at: Column, tag: Column) -> DataFrame:
    """Build one cell version per distinct line and timestamp, using the whole line as the row key.

    Empty lines are skipped because row keys cannot be empty.
    """
    cells = lines.filter(col("line") != "").select(
        col("line").cast("binary").alias("row_key"),
        lit(LINE_FAMILY).alias("column_family"),
        lit(LINE_QUALIFIER).alias("qualifier"),
        written_at.alias("written_at"),
        tag.cast("binary").alias("cell_value"),
    )
    return cells.distinct()


def row_snapshot(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each row key's ``visible_cells`` count, last write time and line cell ``run_tag`` at time ``as_of``."""
    latest_cells = last_per_key(
        versions.filter(col("written_at") <= lit(as_of)),
        CELL_KEY_COLUMNS,
        ["written_at"],
    )
    return latest_cells.groupBy("row_key").agg(
        count("*").alias("visible_cells"),
        F.max("written_at").alias("last_written"),
        F.max(when(is_line_cell(), col("cell_value"))).alias("run_tag"),
    )
