"""Plans for loading and comparing the daily contact exports."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brookmill.functions.times import utc_date
from brookmill.jobs.contacts import (
    BadLinesError,
    load_contacts,
    load_enriched_contacts,
    merge_contacts,
    init_merge_table,
)
from brookmill.jobs.purge import purge_removed_contacts
from brookmill.operators.contact_history import (
    diff_consecutive_loads,
    build_contact_history,
    get_load_dates,
)
from brookmill.operators.contacts import (
    CONTACT_COLUMNS,
    CONTACT_SCHEMA,
    recover_rejects,
    get_rejected_lines,
    validate_files,
)
from brookmill.operators.identities import resolve_identities
from brookmill.plans.inputs import temp_text_files
from brookmill.session import (
    scoped_settings,
    scratch_path,
    get_shuffle_partitions,
    new_work_path,
)
from brookmill.sinks.catalog import save_work_table
from brookmill.sinks.cells import CellStore
from brookmill.sinks.tables import SnapshotTable, read_table, replace_rows
from brookmill.sinks.text_files import write_landing_files
from brookmill.sources.dataset import load_table
from brookmill.sources.lookup import create_log_replay_service
from brookmill.storage import Location
from brookmill.streaming.contacts import append_contact_files, watch_landing_folder

log = logging.getLogger(__name__)


def contacts_to_two_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each daily CSV export in strict mode, oldest first, and return the final table and cell store contents.

    A load with a malformed line is logged and leaves the table unchanged, so the table holds the last valid load.
    """
    table_path = new_work_path(spark, "contacts")
    cells_path = new_work_path(spark, "cells")
    table = SnapshotTable.open_or_create(
        spark, table_path, f"load_date date, {CONTACT_SCHEMA}"
    )
    table.replace(load_table(spark, sf_dir, "contact_rows"))
    lines = load_table(spark, sf_dir, "contact_lines")
    with temp_text_files(lines, ["load_date"]) as exports_dir:
        for load_date in get_load_dates(lines):
            try:
                load_contacts(
                    spark,
                    f"{exports_dir}/load_date={load_date}",
                    table_path,
                    cells_path,
                    load_date,
                )
            except BadLinesError as error:
                log.warning("the table was not loaded on %s: %s", load_date, error)
    return _union_stores(
        table.read(), CellStore(spark, cells_path), "load_date", "row_key", "cell_value"
    )


def enriched_contacts_to_two_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all CSV files in one permissive run, enriched with UUIDs from the call log, and return both stores."""
    table_path = new_work_path(spark, "contacts")
    cells_path = new_work_path(spark, "cells")
    table = SnapshotTable.open_or_create(
        spark, table_path, f"uuid string, {CONTACT_SCHEMA}"
    )
    service = create_log_replay_service(load_table(spark, sf_dir, "lookup_calls"))
    with temp_text_files(load_table(spark, sf_dir, "contact_lines")) as source_dir:
        load_enriched_contacts(
            spark,
            source_dir,
            service,
            table_path,
            cells_path,
            new_work_path(spark, "rejects"),
        )
    return _union_stores(
        table.read(), CellStore(spark, cells_path), "row_key", "cell_value"
    )


def stream_contacts_to_two_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream CSV files from a landing directory into a table and a cell store, and return both."""
    table_path = new_work_path(spark, "contacts")
    cells_path = new_work_path(spark, "cells")
    with temp_text_files(
        load_table(spark, sf_dir, "contact_lines"), ["load_date"]
    ) as landing_dir:
        source = watch_landing_folder(
            spark, landing_dir, new_work_path(spark, "checkpoint"), drain=True
        )
        append_contact_files(
            source, table_path, new_work_path(spark, "rejects"), cells_path
        ).awaitTermination()
    contacts = read_table(spark, table_path).drop("file_name")
    return _union_stores(contacts, CellStore(spark, cells_path), "load_date", "row_key")


def contacts_append_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental load on an empty landing directory and after each day's files land, and return its table."""
    table_path, rejects_path, checkpoint_path = (
        new_work_path(spark, name) for name in ("contacts", "rejects", "checkpoint")
    )
    # Cap the listing parallelism. By default, Spark lists a batch's files with one task per file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    with scratch_path(spark, "files") as temp_dir, scoped_settings(spark, listing_conf):
        exports_dir = Location(spark, f"{temp_dir}/exports")
        landing_dir = Location(spark, f"{temp_dir}/landing").make_folder()
        write_landing_files(
            load_table(spark, sf_dir, "contact_lines"), exports_dir.path
        )
        source = watch_landing_folder(
            spark, landing_dir.path, checkpoint_path, drain=True
        )
        append_contact_files(source, table_path, rejects_path).awaitTermination()
        for partition_dir in exports_dir.children():
            partition_dir.move_to(landing_dir / partition_dir.name)
            append_contact_files(source, table_path, rejects_path).awaitTermination()
    return read_table(spark, table_path)


def contacts_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each CSV file would pass a strict load, along with any validation errors."""
    return validate_files(load_table(spark, sf_dir, "contact_lines"))


def contacts_recover_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rejected lines, with parsed fields for those recoverable by handling quotes and padding."""
    rejects = get_rejected_lines(load_table(spark, sf_dir, "contact_lines"))
    return recover_rejects(rejects).select(
        "line_id", "reason", "recovered", *CONTACT_COLUMNS
    )


def contacts_merge_by_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all loads into the existing contacts by email, and return the table with each row's merge action."""
    table_path = new_work_path(spark, "contacts")
    init_merge_table(load_table(spark, sf_dir, "contact_rows"), table_path)
    merge_contacts(load_table(spark, sf_dir, "contact_lines"), table_path)
    return read_table(spark, table_path).drop("line_id")


def contact_changes_between_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff consecutive exports, returning lines that were added, removed or changed in occurrence count."""
    return diff_consecutive_loads(load_table(spark, sf_dir, "contact_lines"))


def contact_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each contact's values and their validity dates."""
    history = build_contact_history(load_table(spark, sf_dir, "contact_lines"))
    return replace_rows(history, new_work_path(spark, "history")).read()


def contact_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each line to a contact identity, tracking name and email changes across all loads."""
    return resolve_identities(load_table(spark, sf_dir, "contact_lines"))


def purge_departed_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete contacts missing from the latest export from copies of the three stores, and return the remaining rows."""
    sources = {
        "table": "contact_rows",
        "cells": "contact_cells",
        "calls": "lookup_calls",
    }
    stores = {
        store: save_work_table(load_table(spark, sf_dir, name), name)
        for store, name in sources.items()
    }
    purge_removed_contacts(load_table(spark, sf_dir, "contact_lines"), **stores)
    remaining = (
        spark.table(name).select(
            lit(store).alias("store"), "call_id" if store == "calls" else "*"
        )
        for store, name in stores.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), remaining
    )


def _union_stores(
    table: DataFrame, cell_store: CellStore, *cell_columns: str
) -> DataFrame:
    """Union the table's rows with ``cell_columns`` of the visible cells, tagging each row with its source ``store``."""
    decoded_cells = cell_store.visible().withColumns(
        {
            "load_date": utc_date(col("written_at")),
            "row_key": col("row_key").cast("string"),
            "cell_value": col("cell_value").cast("string"),
        }
    )
    cell_rows = decoded_cells.select(lit("cells").alias("store"), *cell_columns)
    return table.select(lit("table").alias("store"), "*").unionByName(
        cell_rows, allowMissingColumns=True
    )
