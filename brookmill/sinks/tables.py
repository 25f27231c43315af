"""Parquet tables whose writes are safe to interrupt and retry.

All table types share one commit protocol: Spark writes to a hidden staging directory and a single rename commits it,
so the file system must support atomic directory renames. Committed data is never deleted; ``superseded()`` lists what
a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property, reduce
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, substring
from pyspark.sql.types import StructType

from brookmill.session import cached, create_literal_df
from brookmill.storage import Location

_DEFINITION_FILE = "_table.json"
_VERSION_DIGITS = 12

# A streaming writer compacts its most recent upserts when the number of live versions exceeds this limit.
MAX_LIVE_VERSIONS = 8

# Aggregations that a keyed table can use to merge a column's values across upserts of the same key.
_COMBINERS: dict[str, Callable[[str], Column]] = {
    "last": lambda name: max_by(name, "write_no"),
    "first": lambda name: min_by(name, "write_no"),
    "sum": F.sum,
    "rewrites": lambda name: F.sum(col(name) + 1) - 1,
}


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist."""


class Table(ABC):
    """A directory of Parquet data with a declared schema."""

    kind: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing table. Raises ``MissingTableError`` if it does not exist."""
        self.spark = spark
        self.location = Location(spark, path)
        self._definition = _read_definition(self.location)
        if self._definition["kind"] != self.kind:
            raise ValueError(
                f"{path} is a table of kind {self._definition['kind']!r}, not {self.kind!r}"
            )

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
        combine: Mapping[str, str] | None = None,
    ) -> Self:
        """Open a table, creating it if it is missing. An existing table keeps its data, schema and layout."""
        definition_file = Location(spark, path) / _DEFINITION_FILE
        if not definition_file.exists():
            layout = {
                "partition_by": list(partition_by),
                "key": list(key),
                "combine": dict(combine or {}),
            }
            definition_file.write_text(
                json.dumps(
                    {"kind": cls.kind, "schema": to_nullable_ddl(schema), **layout}
                )
            )
        return cls(spark, path)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self._definition["schema"])

    @property
    def partition_by(self) -> list[str]:
        """The partition columns."""
        return self._definition["partition_by"]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def superseded(self) -> list[str]:
        """Return the directories that no longer contain live rows."""
        return []

    def _write_folder(self, rows: DataFrame, target: Location, inner: str = "") -> None:
        writer = conform_to_schema(
            rows, self.schema, self.location.path
        ).write.partitionBy(*self.partition_by)
        with self.location.scratch() as staging:
            staged_dir = staging / "rows"
            writer.parquet((staged_dir / inner).path)
            staged_dir.move_to(target)


class AppendTable(Table):
    """An append-only table of Parquet files under ``<partition dirs>/commit=<id>``, readable by any tool.

    Spark's built-in streaming file sink hides pre-existing files and skips batches when a second stream writes to
    the same directory. This table can be shared by any number of streams and batch jobs.
    """

    kind = "append"

    def append(self, rows: DataFrame, commit_id: str | None = None) -> bool:
        """Append ``rows`` at most once per ``commit_id``. Returns whether the commit was new.

        The rows are committed under ``_commits`` and then published with one rename per partition. The directory left
        behind is the commit marker. A retry only completes interrupted renames, so a partitioned table requires a
        commit ID.
        """
        if self._outer_partitions and not commit_id:
            raise ValueError(
                f"an append to the partitioned table {self.location} needs a commit id"
            )
        commit_dir = (self.location / "_commits").make_folder() / (
            commit_id or uuid.uuid4().hex
        )
        is_new = not commit_dir.exists()
        if is_new:
            self._write_folder(rows, commit_dir, inner="rows")
        _publish_dirs(
            commit_dir / "rows",
            self.location,
            len(self._outer_partitions),
            f"commit={commit_dir.name}",
        )
        return is_new

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(self.location.path, recursiveFileLookup=True)
        # Partition discovery cannot mix commit directories with files that other writers put directly in a partition.
        partitions = self.location / "/".join(
            f"{column}=*" for column in self.partition_by
        )
        patterns = [
            pattern
            for pattern in (partitions / "commit=*", partitions / "*.parquet")
            if pattern.has_matches()
        ]
        scans = (
            reader.option("basePath", self.location.path).parquet(pattern.path)
            for pattern in patterns
        )
        empty_df = create_literal_df(self.spark, [], self._definition["schema"])
        return reduce(
            lambda acc, df: acc.union(df.select(*acc.columns)), scans, empty_df
        )

    @property
    def _outer_partitions(self) -> list[str]:
        return self.partition_by


class LogTable(AppendTable):
    """An append-only table laid out as ``commit=<id>/<partition dirs>``, so commits are atomic across partitions."""

    kind = "log"

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.location.path)
            .select(*self.schema.names)
        )

    @property
    def _outer_partitions(self) -> list[str]:
        return []


class _VersionedTable(Table):
    """A table stored as ``version=<number>-<tag>`` directories. Concurrent writers are not supported."""

    def superseded(self) -> list[str]:
        live_names = {version.name for version in self._live_versions()}
        return [
            version.path
            for version in self._versions()
            if version.name not in live_names
        ]

    @abstractmethod
    def _live_versions(self) -> Iterable[Location]:
        """Return the versions that still contain rows visible to readers."""

    def _versions(self) -> list[Location]:
        return [
            child
            for child in self.location.children()
            if child.name.startswith("version=")
        ]

    def _commit(
        self, rows: DataFrame, tag: str, versions: Sequence[Location] | None = None
    ) -> Location:
        """Commit the next version. Lists the existing versions unless the caller supplies ``versions``."""
        number = (
            max(
                map(
                    _parse_version_number,
                    self._versions() if versions is None else versions,
                ),
                default=0,
            )
            + 1
        )
        version = self.location / f"version={number:0{_VERSION_DIGITS}d}-{tag}"
        self._write_folder(rows, version)
        return version

    def _scan(self, directories: Iterable[Location]) -> DataFrame:
        """Read the given table directories, including the ``version`` column."""
        paths = [directory.path for directory in directories]
        schema = f"{self._definition['schema']}, version string"
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )


class SnapshotTable(_VersionedTable):
    """A table that is overwritten in full or, with a single partition column, per partition."""

    kind = "snapshot"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        # Versions are immutable, so a long-running job can cache each version's partition listing.
        self._parts_of_version: dict[str, list[str]] = {}

    def replace(self, rows: DataFrame, commit_id: str | None = None) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        The overwrite is atomic, and ``rows`` may be derived from the table itself.
        """
        self._commit(rows, commit_id or uuid.uuid4().hex)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        commit_id: str,
    ) -> bool:
        """Upsert into a partitioned table, at most once per ``commit_id``. Returns whether the ID was new.

        ``combine`` receives the union of the changes and the existing rows of the affected partitions, and returns
        the new contents of those partitions. Other partitions are not read.
        """
        if commit_id in map(_parse_version_tag, self._versions()):
            return False
        (partition_column,) = self.partition_by
        with cached(changes_df):
            partition_values = (
                changes_df.select(col(partition_column).cast("string"))
                .distinct()
                .collect()
            )
            if affected := {
                f"{partition_column}={value}" for (value,) in partition_values
            }:
                existing_df = self._scan(
                    version / part
                    for part, version in self._newest().items()
                    if part in affected
                )
                self.replace(
                    combine(
                        changes_df.unionByName(existing_df, allowMissingColumns=True)
                    ),
                    commit_id,
                )
        return True

    def read(self) -> DataFrame:
        return self._scan(
            version / part for part, version in self._newest().items()
        ).select(*self.schema.names)

    def _live_versions(self) -> Iterable[Location]:
        return self._newest().values()

    def _newest(self) -> dict[str, Location]:
        """Map each partition directory name to its latest version. An unpartitioned table uses the empty string."""
        versions = self._versions()
        if not self.partition_by:
            return {"": versions[-1]} if versions else {}
        for version in versions:
            if version.name not in self._parts_of_version:
                self._parts_of_version[version.name] = [
                    part.name for part in version.children()
                ]
        return {
            part: version
            for version in versions
            for part in self._parts_of_version[version.name]
        }


class KeyedTable(_VersionedTable):
    """A merge-on-read key-value table. An upsert writes only its own rows, and reads return the last write per key.

    ``combine`` can override this per column: ``first`` keeps the earliest value, ``sum`` adds all values, and
    ``rewrites`` counts the updates to the key, provided that each upsert sets the column to 0.
    """

    kind = "keyed"

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update the keys in ``rows``. Repeating the latest upsert changes nothing."""
        self._commit(rows, "upsert")

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows, "whole")

    def compact(self) -> None:
        """Compact all upserts into one version to keep reads fast."""
        self.replace(self.read())

    def batch_writer(self) -> Callable[[DataFrame, str], bool]:
        """Return a function that upserts a micro-batch once per commit ID and returns whether it was new.

        Versions are listed only when the writer is created. Size-tiered compaction of recent versions keeps the live
        version count low while rarely rewriting large, older versions.
        """
        committed_ids = set(map(_parse_version_tag, self._versions()))
        live_versions = self._live_versions()

        def write_batch(rows: DataFrame, commit_id: str) -> bool:
            if commit_id in committed_ids:
                return False
            live_versions.append(self._commit(rows, commit_id, live_versions))
            committed_ids.add(commit_id)
            if len(live_versions) > MAX_LIVE_VERSIONS:
                to_compact = _select_versions_to_compact(live_versions)
                compacted_df = self._combined(self._writes_in(to_compact))
                live_versions[-len(to_compact) :] = [
                    self._commit(
                        compacted_df,
                        f"since.{_parse_version_number(to_compact[0])}",
                        live_versions,
                    )
                ]
            return True

        return write_batch

    def writes(self) -> DataFrame:
        """Return the unmerged rows of all live versions. A higher ``write_no`` means a later write."""
        return self._writes_in(self._live_versions())

    def read(self) -> DataFrame:
        return self._combined(self.writes())

    def _writes_in(self, versions: Iterable[Location]) -> DataFrame:
        write_no = substring("version", 1, _VERSION_DIGITS).cast("bigint")
        return self._scan(versions).select(
            *self.schema.names, write_no.alias("write_no")
        )

    def _combined(self, writes_df: DataFrame) -> DataFrame:
        key_columns = self._definition["key"]
        rules = self._definition.get("combine", {})
        value_columns = (name for name in self.schema.names if name not in key_columns)
        aggregations = (
            _COMBINERS[rules.get(name, "last")](name).alias(name)
            for name in value_columns
        )
        return (
            writes_df.groupBy(*key_columns)
            .agg(*aggregations)
            .select(*self.schema.names)
        )

    def _live_versions(self) -> list[Location]:
        live_versions = []
        for version in self._versions():
            kind, _, start_number = _parse_version_tag(version).partition(".")
            if kind in ("whole", "since"):
                live_versions = [
                    v
                    for v in live_versions
                    if _parse_version_number(v) < int(start_number or 0)
                ]
            live_versions.append(version)
        return live_versions


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table of any kind."""
    class_by_kind = {
        table_cls.kind: table_cls
        for table_cls in (AppendTable, LogTable, SnapshotTable, KeyedTable)
    }
    return class_by_kind[_read_definition(Location(spark, path))["kind"]](spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a table of any kind."""
    return open_table(spark, path).read()


def append_rows(
    rows: DataFrame, path: str, commit_id: str | None = None
) -> AppendTable:
    """Append to the table at ``path``, creating it from the schema of ``rows`` if it is missing."""
    table = AppendTable.open_or_create(rows.sparkSession, path, rows.schema)
    table.append(rows, commit_id)
    return table


def replace_rows(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> SnapshotTable:
    """Replace the rows of the table at ``path``, creating it from the schema of ``rows`` if it is missing."""
    table = SnapshotTable.open_or_create(
        rows.sparkSession, path, rows.schema, partition_by
    )
    table.replace(rows)
    return table


def conform_to_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Match columns by name and cast them to the types in ``schema``. Missing columns are filled with nulls."""
    input_types = dict(rows.dtypes)
    if unknown_columns := input_types.keys() - schema.names:
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown_columns))}")
    casts = {
        field.name: (col(field.name) if field.name in input_types else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if input_types.get(field.name) != field.dataType.simpleString()
    }
    if not casts and list(input_types) == schema.names:
        return rows
    return rows.withColumns(casts).select(*schema.names)


def to_nullable_ddl(schema: StructType | str) -> str:
    """Return ``schema`` as a DDL string with every column nullable."""
    return (
        (StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        .toNullable()
        .toDDL()
    )


def _read_definition(table: Location) -> dict:
    definition_file = table / _DEFINITION_FILE
    if not definition_file.exists():
        raise MissingTableError(f"there is no table at {table}")
    return json.loads(definition_file.read_text())


def _publish_dirs(source: Location, target: Location, depth: int, name: str) -> None:
    """Move each directory ``depth`` levels below ``source`` into the matching directory under ``target``."""
    if depth:
        for child in source.children():
            _publish_dirs(child, target / child.name, depth - 1, name)
    elif source.exists():
        source.move_to(target.make_folder() / name)


def _parse_version_number(version: Location) -> int:
    return int(version.name.removeprefix("version=")[:_VERSION_DIGITS])


def _parse_version_tag(version: Location) -> str:
    return version.name.partition("-")[2]


def _select_versions_to_compact(versions: list[Location]) -> list[Location]:
    """Select the last two versions, then earlier ones as long as each is no larger than all later ones combined."""
    sizes = [version.size() for version in versions]
    count = 2
    while count < len(sizes) and sizes[-count - 1] <= sum(sizes[-count:]):
        count += 1
    return versions[-count:]
