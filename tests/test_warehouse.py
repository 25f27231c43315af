"""Tests for loading CSV files into catalog tables in replace and append modes. All contacts are synthetic."""

import uuid
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from brookmill.jobs.warehouse import load_catalog_table
from brookmill.sinks.tables import MissingTableError, read_table
from tests.support import assert_rows, delete_last_commit

ANN_ROW = (5, None, "ann@example.com", "ann")
OLD_ROW = (1, "old", "old@example.com", "old")


@pytest.fixture
def name():
    return f"contacts_{uuid.uuid4().hex}"


@pytest.fixture
def existing(spark, name):
    spark.sql(
        f"CREATE TABLE {name} (count int, note string, EMAIL varchar(40), name string) USING orc"
    )
    spark.sql(f"INSERT INTO {name} VALUES {OLD_ROW}")


@pytest.fixture
def load(spark, path, name):
    """Return a function that writes the given lines, if any, to a new input CSV file and runs the load."""
    Path(path("in")).mkdir()

    def run_load(mode, *lines):
        if lines:
            Path(path(f"in/{uuid.uuid4().hex}.csv")).write_text("\n".join(lines))
        load_catalog_table(
            spark, path("in"), name, mode, path("rejects"), path("checkpoint")
        )

    return run_load


@pytest.mark.parametrize(("mode", "old_rows"), [("replace", []), ("append", [OLD_ROW])])
def test_load_preserves_table_schema_and_records_rejected_lines(
    spark, path, name, existing, load, mode, old_rows
):
    original_dtypes = spark.table(name).dtypes
    load(mode, "ann,ann@example.com,5", "bob,b,many", "ann,ann@example.com,5")
    assert spark.table(name).dtypes == original_dtypes
    assert_rows(spark.table(name), [ANN_ROW, ANN_ROW, *old_rows])
    assert_rows(read_table(spark, path("rejects")), [("bob,b,many", "bad_count")])


def test_only_append_mode_creates_missing_table(spark, name, load):
    with pytest.raises(MissingTableError):
        load("replace", "ann")
    load("append")
    assert_rows(spark.table(name), [("ann", None, None)])


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_missing_target_column_fails_load_and_leaves_table_unchanged(
    spark, name, load, mode
):
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT 'old' AS name, 1 AS count")
    with pytest.raises(ValueError, match="no column email"):
        load(mode, "ann,ann@example.com,5")
    assert_rows(spark.table(name), [("old", 1)])


@pytest.mark.parametrize("inserted", [0, 1, 2])
def test_append_retry_after_interrupted_insert_adds_only_missing_rows(
    spark, path, name, existing, load, inserted
):
    original_insert = DataFrameWriter.insertInto

    def insert_then_fail(writer, table):
        original_insert(writer._df.limit(inserted).write, table)
        raise OSError("stopped")

    load("append", "ann,ann@example.com,5")
    with mock.patch.object(
        DataFrameWriter, "insertInto", insert_then_fail
    ), pytest.raises(Exception, match="stopped"):
        load("append", "ann,ann@example.com,5", "ann,ann@example.com,5")
    load("append")
    delete_last_commit(path("checkpoint"))
    load("append")
    assert_rows(spark.table(name), [OLD_ROW, ANN_ROW, ANN_ROW, ANN_ROW])
