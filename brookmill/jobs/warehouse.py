"""Jobs that load contact exports into tables in the user's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brookmill.operators.contacts import CONTACT_COLUMNS, CONTACT_SCHEMA, parse_contacts
from brookmill.session import cached
from brookmill.sinks.catalog import CATALOG_SCHEME, CatalogTable, get_append_target
from brookmill.sinks.tables import replace_rows
from brookmill.sources.text_files import read_lines, stream_lines
from brookmill.streaming.subscription import Subscription


def load_catalog_table(
    spark: SparkSession,
    source: str,
    table: str,
    mode: str,
    rejects: str,
    checkpoint: str | None = None,
) -> None:
    """Load the CSV files at ``source`` into a catalog table, with ``mode`` either ``replace`` or ``append``.

    Fields are matched to columns by name, and the remaining columns are set to null. Nothing is written if the table
    is missing an input column. Invalid lines go to the ``rejects`` table and do not fail the job.

    Replace mode requires an existing table. Append mode creates the table if needed and streams only files not yet
    recorded in ``checkpoint``, so rerunning after an interruption or when new files arrive adds each line exactly once.
    """
    table_uri = CATALOG_SCHEME + table.removeprefix(CATALOG_SCHEME)
    if mode == "replace":
        _replace(read_lines(spark, source), CatalogTable(spark, table_uri), rejects)
    elif mode == "append" and checkpoint:
        subscription = Subscription(stream_lines(spark, source), checkpoint, drain=True)
        _append_files(
            subscription, get_append_target(spark, table_uri, CONTACT_SCHEMA), rejects
        )
    else:
        raise ValueError(
            "the mode must be 'replace', or 'append' together with a checkpoint"
        )


def _replace(lines: DataFrame, table: CatalogTable, rejects: str) -> None:
    with cached(parse_contacts(lines)) as parsed_df:
        table.replace(_select_valid_contacts(parsed_df))
        replace_rows(_select_rejected_lines(parsed_df), rejects)


def _append_files(
    subscription: Subscription, table: CatalogTable, rejects: str
) -> None:
    parsed_df = parse_contacts(subscription.rows())
    table.fitted(
        _select_valid_contacts(parsed_df)
    )  # Fail before the stream starts if a column is missing.
    rejects_table = get_append_target(
        subscription.spark, rejects, _select_rejected_lines(parsed_df).schema
    )

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        with cached(batch_df):
            table.append(_select_valid_contacts(batch_df), commit_id)
            rejects_table.append(_select_rejected_lines(batch_df), commit_id)

    subscription.start(parsed_df, write_batch).awaitTermination()


def _select_valid_contacts(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNull()).select(*CONTACT_COLUMNS)


def _select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reason").isNotNull()).select("line", "reason")
