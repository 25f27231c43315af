"""Path utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, with the file system operations that writers need before and after a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._path_class, child._fs = self._path_class, self._fs
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the scheme."""
        return self._fs.makeQualified(self._handle).toUri().toASCIIString()

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _handle(self):
        return self._path_class(self.path)

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._handle)

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._fs.globStatus(self._handle))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._handle).getLength()

    def entry_names(self) -> list[str]:
        """Return the sorted names of all entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM so that a long listing takes one Py4J call to fetch instead of several per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._handle)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def children(self) -> list[Location]:
        """Return the entries sorted by name, excluding those that Spark treats as hidden."""
        return [
            self / name
            for name in self.entry_names()
            if not name.startswith(("_", "."))
        ]

    def numbered(self) -> dict[int, Location]:
        """Return the ``<column>=<integer>`` partition directories, keyed and sorted by partition value."""
        partition_dirs = {
            int(child.name.partition("=")[2]): child for child in self.children()
        }
        return {value: partition_dirs[value] for value in sorted(partition_dirs)}

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._handle)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self} to {target}")

    def move_over(self, target: Location) -> None:
        """Atomically replace ``target`` with this file, so readers see either the old or the new content."""
        if target.exists() and not self._fs.getFileStatus(target._handle).isFile():
            raise IsADirectoryError(str(target))
        if self.is_local() and not self._fs.exists(
            self._fs.getChecksumFile(target._handle)
        ):
            # The OS-level rename is atomic and does not move Hadoop's hidden checksum file.
            if not self._unchecksummed_fs.rename(self._handle, target._handle):
                raise OSError(f"cannot move {self} to {target}")
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        rename_option = getattr(hadoop, "Options$Rename")
        context.rename(
            self._handle,
            target._handle,
            self._array(rename_option, [rename_option.OVERWRITE]),
        )

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
        stream = self._fs.open(self._handle)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file in full."""
        return self.read_bytes().decode("utf-8-sig")

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_file = (
            Location(self.spark, self._handle.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def is_local(self) -> bool:
        """Return whether this path is on the local file system, including mounted shares."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def _unchecksummed_fs(self):
        return self._fs.getRawFileSystem() if self.is_local() else self._fs

    def can_concatenate(self) -> bool:
        """Return whether the file system can concatenate files without copying, as HDFS does by relinking blocks."""
        return not self.is_local() and self._fs.hasPathCapability(
            self._handle, "fs.capability.paths.concat"
        )

    def create_empty(self) -> Location:
        """Create an empty file, skipping the checksum because later writes would invalidate it."""
        self._unchecksummed_fs.create(self._handle, False).close()
        return self

    def concatenate(self, parts: Sequence[Location]) -> Location:
        """Create this file by concatenating ``parts``, which must be non-empty files in the same directory."""
        part_paths = self._array(self._path_class, [part._handle for part in parts])
        self._unchecksummed_fs.concat(self.create_empty()._handle, part_paths)
        return self

    @contextmanager
    def scratch(
        self, prefix: str = "_staging", keep_on_failure: bool = False
    ) -> Iterator[Location]:
        """Yield a unique temporary subdirectory and delete it on exit. ``keep_on_failure`` retains it on error."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        skip_cleanup = keep_on_failure
        try:
            yield temp_dir
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._fs.delete(temp_dir._handle, True)

    def clock_millis(self) -> int:
        """Return the file system's current time in epoch milliseconds. It may differ from the driver's clock."""
        with self.scratch() as temp_dir:
            return self._fs.getFileStatus(
                (temp_dir / "now").create_empty()._handle
            ).getModificationTime()

    def _array(self, java_class, items: Sequence):
        array = self.spark.sparkContext._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
