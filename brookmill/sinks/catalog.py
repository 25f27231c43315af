"""Sink for session catalog tables, addressed as ``catalog:<name>`` instead of by path.

Rows are written only through ``INSERT``, so the table keeps its schema and format and stays readable by other tools.
The state needed to resume an interrupted write is stored in the table properties.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.types import StructType

from brookmill.session import (
    create_literal_df,
    materialize,
    scoped_settings,
    get_shared_dir,
    new_work_path,
)
from brookmill.sinks.tables import (
    AppendTable,
    MissingTableError,
    SnapshotTable,
    conform_to_schema,
    to_nullable_ddl,
)
from brookmill.storage import Location

log = logging.getLogger(__name__)

CATALOG_SCHEME = "catalog:"

_REPLACEMENT = "brookmill.replacement"


class CatalogTable:
    """A catalog table in any format. Writes are only as atomic as an ``INSERT`` into that format."""

    def __init__(self, spark: SparkSession, address: str):
        """Open an existing table. Raises ``MissingTableError`` if it does not exist."""
        self.spark = spark
        self.name = address.removeprefix(CATALOG_SCHEME)
        if not spark.catalog.tableExists(self.name):
            raise MissingTableError(f"there is no table at {address}")
        self.schema = self.read().schema

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def fitted(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, ignoring column name case. Raises ``ValueError`` on unknown columns."""
        table_columns = {name.lower(): name for name in self.schema.names}
        renames = {
            name: table_columns.get(name.lower(), name)
            for name in df.columns
            if name not in self.schema.names
        }
        return conform_to_schema(df.withColumnsRenamed(renames), self.schema, self.name)

    def append(self, df: DataFrame, commit_id: str) -> bool:
        """Append a micro-batch unless it is the stream's last committed batch. Returns whether it was new.

        The start and completion of the insert are recorded. Retrying an incomplete batch inserts only the rows missing
        from files written since it started, so no other writer may add identical rows or rewrite files before the
        stream resumes. If the table is not file-based, the whole batch is inserted again.
        """
        stream_id, _, batch_id = commit_id.rpartition("-")
        state_key = f"brookmill.batch.{stream_id}"
        batch_state = self._noted(state_key) or ""
        if batch_state == batch_id:
            return False
        df = self.fitted(df)
        started_batch_id, _, start_millis = batch_state.partition("@")
        if started_batch_id == batch_id:
            df = materialize(df.exceptAll(self._written_since(int(start_millis))))
        elif table_dir := self._folder():
            self._note(state_key, f"{batch_id}@{table_dir.clock_millis()}")
        df.write.insertInto(self.name)
        self._note(state_key, batch_id)
        return True

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. ``df`` is staged first, so a failure to compute it leaves the table unchanged.

        If the insert itself is interrupted, the staged data stays in the shared directory for ``finish_replacing``.
        """
        df = self.fitted(df)
        with Location(self.spark, get_shared_dir(self.spark)).scratch(
            "replacement", keep_on_failure=True
        ) as staging:
            staged_path = (staging / "rows").path
            df.write.parquet(staged_path)
            self._note(_REPLACEMENT, staged_path)
            self._overwrite_from(staged_path)

    def finish_replacing(self) -> None:
        """Complete an interrupted overwrite, if any. Call this before deriving new rows from the table."""
        if staged_path := self._noted(_REPLACEMENT):
            self._overwrite_from(staged_path)
            log.warning(
                "completed the stopped replacement of %s; %s is no longer needed",
                self.name,
                staged_path,
            )

    def _overwrite_from(self, path: str) -> None:
        with scoped_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            self.spark.read.schema(to_nullable_ddl(self.schema)).parquet(
                path
            ).write.insertInto(self.name, overwrite=True)
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(?) UNSET TBLPROPERTIES ({_REPLACEMENT!r})",
            [self.name],
        )

    def _noted(self, name: str) -> str | None:
        return dict(
            self.spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [self.name]).collect()
        ).get(name)

    def _note(self, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ({name!r} = {value!r})",
            [self.name],
        )
        self.spark.catalog.refreshTable(self.name)

    def _folder(self) -> Location | None:
        """Return the table location, or None if the table has no location or file metadata."""
        try:
            self.read().select(_file_modification_time())
        except AnalysisException:
            return None
        details = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [self.name]
        ).collect()
        path = {row.col_name: row.data_type for row in details}.get("Location")
        return Location(self.spark, path) if path else None

    def _written_since(self, millis: int) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.read().filter(
            _file_modification_time() >= timestamp_millis(lit(millis))
        )


def get_append_target(
    spark: SparkSession,
    address: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
) -> AppendTable | CatalogTable:
    """Open a path-based or catalog table for streaming appends, creating it from ``schema`` if it is missing."""
    if not address.startswith(CATALOG_SCHEME):
        return AppendTable.open_or_create(spark, address, schema, partition_by)
    empty_df = create_literal_df(spark, [], to_nullable_ddl(schema))
    empty_df.write.mode("ignore").partitionBy(*partition_by).saveAsTable(
        address.removeprefix(CATALOG_SCHEME)
    )
    return CatalogTable(spark, address)


def get_replace_target(
    spark: SparkSession, address: str
) -> SnapshotTable | CatalogTable:
    """Open an existing path-based or catalog table for a load to overwrite."""
    return (CatalogTable if address.startswith(CATALOG_SCHEME) else SnapshotTable)(
        spark, address
    )


def save_work_table(df: DataFrame, prefix: str) -> str:
    """Save ``df`` as a plain Parquet table in the shared directory and return its generated catalog name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    df.write.saveAsTable(
        name, format="parquet", path=new_work_path(df.sparkSession, prefix)
    )
    return name


def _file_modification_time() -> Column:
    return col("_metadata.file_modification_time")
