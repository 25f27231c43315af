"""A wide-column store on top of a key-value table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    length,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from brookmill.operators.cells import CELL_KEY_COLUMNS, CELL_SCHEMA
from brookmill.sinks.tables import KeyedTable


class CellStore:
    """A store of cells versioned by ``written_at``. Writing an existing version overwrites it."""

    def __init__(self, spark: SparkSession, path: str, must_exist: bool = False):
        if must_exist:
            self.table = KeyedTable(spark, path)
        else:
            self.table = KeyedTable.open_or_create(
                spark, path, CELL_SCHEMA, key=(*CELL_KEY_COLUMNS, "written_at")
            )

    def restore(self, cells_df: DataFrame) -> None:
        """Overwrite the entire store with exported cell versions."""
        self.table.replace(cells_df)

    def put(self, cells_df: DataFrame) -> None:
        """Upsert cell versions, retaining older ones. An empty row key fails the whole write."""
        self.table.upsert(_with_validated_keys(cells_df))

    def batch_writer(self) -> Callable[[DataFrame, str], bool]:
        """Return a streaming ``put`` that writes once per commit ID and compacts to keep the live file count low."""
        write_batch = self.table.batch_writer()
        return lambda cells_df, commit_id: write_batch(
            _with_validated_keys(cells_df), commit_id
        )

    def versions(self) -> DataFrame:
        """Return every version of every cell."""
        return self.table.read()

    def visible(self, as_of: datetime | None = None) -> DataFrame:
        """Return the latest version of each cell, at or before ``as_of`` if given."""
        writes_df = self.table.writes()
        if as_of is not None:
            writes_df = writes_df.filter(col("written_at") <= lit(as_of))
        latest_df = writes_df.groupBy(*CELL_KEY_COLUMNS).agg(
            F.max(struct("written_at", "write_no", "cell_value")).alias("newest")
        )
        return latest_df.select(
            *CELL_KEY_COLUMNS, "newest.written_at", "newest.cell_value"
        )

    def keep_newest(self, max_versions: int) -> None:
        """Atomically rewrite the store, retaining only the latest ``max_versions`` versions of each cell."""
        if max_versions < 1:
            raise ValueError("at least one version must be kept")
        # Spark also applies the rank limit before the shuffle, so a cell with many versions does not cause skew.
        version_rank = dense_rank().over(
            Window.partitionBy(*CELL_KEY_COLUMNS).orderBy(desc("written_at"))
        )
        retained_df = (
            self.table.writes()
            .withColumn("age", version_rank)
            .filter(col("age") <= max_versions)
        )
        last_value = max_by("cell_value", "write_no").alias("cell_value")
        self.table.replace(
            retained_df.groupBy(*CELL_KEY_COLUMNS, "written_at").agg(last_value)
        )


def _with_validated_keys(cells_df: DataFrame) -> DataFrame:
    empty_key_error = raise_error(lit("a row key must not be empty"))
    return cells_df.withColumn(
        "row_key",
        when(length("row_key") > 0, col("row_key")).otherwise(empty_key_error),
    )
