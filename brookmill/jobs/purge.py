"""Purge removed contacts from the stores, two of which would otherwise retain them in raw-line keys indefinitely."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brookmill.operators.departures import (
    get_exported_emails,
    extract_email,
    mark_departed,
)
from brookmill.session import cached, create_literal_df
from brookmill.sinks.catalog import CatalogTable

log = logging.getLogger(__name__)


def purge_removed_contacts(
    lines: DataFrame, table: str, cells: str, calls: str
) -> DataFrame:
    """Delete rows whose email is not in the latest export from three catalog tables, and return the deletion counts.

    ``table`` has an ``email`` column; in ``cells`` and ``calls`` the email is the second field of ``row_key`` and
    ``lookup_key`` respectively. Rows without an email are kept, and nothing is deleted if ``lines`` is empty. Rerun an
    interrupted purge to complete it; until then, nothing else should write to the stores.

    Path-based tables are not supported, because deleted rows would remain in their old versions.
    """
    spark = lines.sparkSession
    stores = {
        "table": (CatalogTable(spark, table), col("email")),
        "cells": (CatalogTable(spark, cells), extract_email(col("row_key"))),
        "calls": (CatalogTable(spark, calls), extract_email(col("lookup_key"))),
    }
    for store, _ in stores.values():
        store.finish_replacing()
    deleted_counts = dict.fromkeys(stores, 0)
    if latest_load_date := lines.agg(F.max("load_date")).first()[0]:
        with cached(get_exported_emails(lines, latest_load_date)) as exported_emails_df:
            for name, (store, email) in stores.items():
                deleted_counts[name] = _delete_unmatched_rows(
                    store, email, exported_emails_df
                )
                log.info(
                    "deleted %d rows of departed contacts from %s",
                    deleted_counts[name],
                    store.name,
                )
    return create_literal_df(
        spark, deleted_counts.items(), "store string, deleted_rows bigint"
    )


def _delete_unmatched_rows(
    store: CatalogTable, email: Column, exported_emails_df: DataFrame
) -> int:
    """Delete rows whose email is not in the export, and return the number deleted.

    Counting first scans only the column containing the email, and avoids a rewrite when there is nothing to delete.
    """
    flagged_df = mark_departed(store.read(), email, exported_emails_df)
    unmatched_count = flagged_df.filter("departed").count()
    if unmatched_count:
        store.replace(flagged_df.filter("NOT departed").drop("departed"))
    return unmatched_count
