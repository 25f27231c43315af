"""Tests for purging removed contacts. All contacts and corrupted keys are synthetic."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from brookmill.jobs.purge import purge_removed_contacts
from brookmill.session import create_literal_df
from brookmill.sinks.catalog import CatalogTable, save_work_table
from tests.support import assert_rows, inject_failure

EXPORTS = [
    (date(2024, 3, 6), "bob,bob@example.com,1"),
    (date(2024, 3, 7), "ann,ann@example.com,too,many"),
    (date(2024, 3, 7), "eve,\N{REPLACEMENT CHARACTER}"),
]
COLUMNS = {
    "table": "email string",
    "cells": "row_key binary",
    "calls": "lookup_key string",
}
RETAINED_VALUES = {
    "table": ["ann@example.com", "ann@example.com", "", None],
    "cells": [b"\xf0,ann@example.com,\xff", b"bob@example.com", b"bob,,1"],
    "calls": ["x,ann@example.com", "bob,"],
}
PURGED_VALUES = {
    "table": ["bob@example.com", "Ann@example.com", " ann@example.com"],
    "cells": [b"\xe2,bob@example.com", b"eve,\xff"],
    "calls": ["bob,bob@example.com,1"],
}


@pytest.fixture
def lines(spark):
    return create_literal_df(spark, EXPORTS, "load_date date, line string")


@pytest.fixture
def stores(spark):
    store_dfs = {
        store: create_literal_df(
            spark, zip(RETAINED_VALUES[store] + PURGED_VALUES[store]), COLUMNS[store]
        )
        for store in COLUMNS
    }
    return {store: save_work_table(df, store) for store, df in store_dfs.items()}


def test_purge_physically_deletes_rows_and_is_idempotent(spark, lines, stores):
    assert_rows(
        purge_removed_contacts(lines, **stores),
        [(store, len(values)) for store, values in PURGED_VALUES.items()],
    )
    for store, table_name in stores.items():
        table_dir = Path(urlparse(spark.table(table_name).inputFiles()[0]).path).parent
        assert_rows(
            spark.read.parquet(*map(str, table_dir.rglob("*.parquet"))),
            zip(RETAINED_VALUES[store]),
        )
    assert_rows(
        purge_removed_contacts(lines, **stores), [(store, 0) for store in stores]
    )


def test_purge_is_noop_without_export(lines, stores):
    assert_rows(
        purge_removed_contacts(lines.limit(0), **stores),
        [(store, 0) for store in stores],
    )


def test_purge_rerun_recovers_from_failure_after_table_truncation(spark, lines, stores):
    with inject_failure(CatalogTable, "_overwrite_from"):
        purge_removed_contacts(lines, **stores)
    create_literal_df(spark, [], COLUMNS["table"]).write.insertInto(
        stores["table"], overwrite=True
    )
    purge_removed_contacts(lines, **stores)
    for store, table_name in stores.items():
        assert_rows(spark.table(table_name), zip(RETAINED_VALUES[store]))
