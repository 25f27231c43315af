"""Plans for writing, reading and maintaining the cell store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brookmill.functions.times import utc_midnight
from brookmill.jobs.models import save_bloom_filter, check_bloom_filter
from brookmill.operators.cells import build_line_cells, format_load_tag, row_snapshot
from brookmill.operators.reconciliation import reconcile_stores
from brookmill.session import new_work_path
from brookmill.sinks.cells import CellStore
from brookmill.sources.dataset import load_table

SNAPSHOT_TIMESTAMP = datetime(2024, 2, 22, tzinfo=UTC)
MAX_CELL_VERSIONS = 2


def cell_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all CSV lines into the existing store, versioned by load date, and return each cell's visible version."""
    store = _restore_store(spark, sf_dir)
    load_date = col("load_date")
    store.put(
        build_line_cells(
            load_table(spark, sf_dir, "contact_lines"),
            utc_midnight(load_date),
            format_load_tag(load_date),
        )
    )
    return store.visible()


def cell_snapshot_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each row of the store as of ``SNAPSHOT_TIMESTAMP``."""
    return row_snapshot(load_table(spark, sf_dir, "contact_cells"), SNAPSHOT_TIMESTAMP)


def cell_version_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the store to the latest two versions of each cell and return them."""
    store = _restore_store(spark, sf_dir)
    store.keep_newest(MAX_CELL_VERSIONS)
    return store.versions()


def store_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contacts that differ between the table and the cell store, for example after a partial load."""
    return reconcile_stores(
        load_table(spark, sf_dir, "contact_rows"),
        load_table(spark, sf_dir, "contact_cells"),
    )


def approx_known_row_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a Bloom filter of the store's row keys and use it to identify incoming lines that are definitely new."""
    filter_path = new_work_path(spark, "row-key-filter")
    save_bloom_filter(load_table(spark, sf_dir, "contact_cells"), filter_path)
    return check_bloom_filter(
        load_table(spark, sf_dir, "contact_lines"), filter_path
    ).select("line_id", "maybe_known")


def _restore_store(spark: SparkSession, sf_dir: str) -> CellStore:
    store = CellStore(spark, new_work_path(spark, "cells"))
    store.restore(load_table(spark, sf_dir, "contact_cells"))
    return store
