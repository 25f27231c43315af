"""Jobs that load contact exports into a warehouse table and a cell store.

The two stores are written sequentially. Each write is atomic and adds no rows when repeated, so an interrupted
load can be completed by rerunning it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, current_timestamp, lit, when

from brookmill.functions.times import utc_midnight
from brookmill.operators.cells import generate_run_tag, build_line_cells
from brookmill.operators.contact_history import merge_by_email
from brookmill.operators.contacts import (
    CONTACT_COLUMNS,
    CONTACT_SCHEMA,
    parse_contacts,
    build_contacts_from_words,
)
from brookmill.operators.enrichment import enrich
from brookmill.session import cached
from brookmill.sinks.catalog import CatalogTable, get_replace_target
from brookmill.sinks.cells import CellStore
from brookmill.sinks.tables import SnapshotTable, replace_rows
from brookmill.sources.lookup import LookupService
from brookmill.sources.text_files import read_lines

MERGE_SCHEMA = f"{CONTACT_SCHEMA}, load_date date, line_id bigint, action string"


class BadLinesError(ValueError):
    """Raised when a strict load encounters lines that cannot be parsed."""

    def __init__(self, source: str, count: int, reason: str, sample_line: str):
        super().__init__(
            f"{source} has {count} bad line(s), such as {sample_line!r} ({reason})"
        )
        self.count = count


def load_contacts(
    spark: SparkSession,
    source: str,
    table: str,
    cells: str,
    load_date: date | None = None,
) -> None:
    """Load the CSV files at ``source`` in strict mode: upsert every line into ``cells`` and overwrite ``table``.

    The table must exist. Any invalid line raises ``BadLinesError`` and leaves the table unchanged, but the raw lines
    are still written to the cell store. Cell timestamps use ``load_date`` if given, otherwise the current time.
    """
    target = get_replace_target(spark, table)
    parsed_df = parse_contacts(read_lines(spark, source).select("line"))
    metrics = Observation()
    error = when(col("reason").isNotNull(), concat("reason", lit(" "), "line"))
    with cached(parsed_df):
        _upsert_line_cells(
            parsed_df.observe(
                metrics, F.count(error).alias("bad"), F.min(error).alias("first")
            ),
            cells,
            load_date,
        )
        if invalid_count := metrics.get.get("bad"):
            raise BadLinesError(
                source, invalid_count, *metrics.get["first"].split(" ", 1)
            )
        _replace_contacts(target, parsed_df.select(*CONTACT_COLUMNS), load_date)


def load_enriched_contacts(
    spark: SparkSession,
    source: str,
    lookup: LookupService,
    table: str,
    cells: str,
    rejects: str,
    load_date: date | None = None,
) -> None:
    """Load the CSV files at ``source`` in permissive mode, enriching each table row with a ``uuid`` from ``lookup``.

    The table must exist. Invalid lines go to the ``rejects`` table, which is overwritten on each load, and are still
    written to the cell store. A failed lookup is flagged on its row and does not fail the job.
    """
    target = get_replace_target(spark, table)
    is_valid = col("reason").isNull()
    with cached(parse_contacts(read_lines(spark, source).select("line"))) as parsed_df:
        _upsert_line_cells(parsed_df, cells, load_date)
        replace_rows(parsed_df.filter(~is_valid).select("line", "reason"), rejects)
        _replace_contacts(
            target,
            enrich(parsed_df.filter(is_valid), lookup).select("uuid", *CONTACT_COLUMNS),
            load_date,
        )


def init_merge_table(contacts: DataFrame, table: str) -> None:
    """Store existing contacts as a table that ``merge_contacts`` can upsert into."""
    target = SnapshotTable.open_or_create(contacts.sparkSession, table, MERGE_SCHEMA)
    target.replace(contacts.withColumn("action", lit("kept")))


def merge_contacts(lines: DataFrame, table: str) -> None:
    """Upsert lines (``load_date``, ``line_id``, ``line``) by email. A failure leaves the table unchanged."""
    target = SnapshotTable(lines.sparkSession, table)
    target.replace(merge_by_email(target.read(), lines))


def export_word_contacts(
    lines: DataFrame, output_folder: str, domain: str = "example.com"
) -> None:
    """Write the word counts of a text as CSV files that the loads accept, like ``zorp,zorp@example.com,12``."""
    build_contacts_from_words(lines, domain).write.csv(
        output_folder, header=False, quote=""
    )


def _upsert_line_cells(lines: DataFrame, cells: str, load_date: date | None) -> None:
    written_at = utc_midnight(lit(load_date)) if load_date else current_timestamp()
    CellStore(lines.sparkSession, cells).put(
        build_line_cells(lines, written_at, lit(generate_run_tag()))
    )


def _replace_contacts(
    table: SnapshotTable | CatalogTable, contacts: DataFrame, load_date: date | None
) -> None:
    """Overwrite the table with ``contacts``, populating ``load_date`` if the table has that column."""
    if "load_date" in table.schema.names:
        contacts = contacts.withColumn("load_date", lit(load_date))
    table.replace(contacts)
