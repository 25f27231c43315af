"""Writers for UTF-8 text files with LF-terminated lines.

Readers strip a leading byte-order mark (BOM). If a file's first line starts with that character, an extra BOM is
prepended so that every line round-trips unchanged.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from brookmill.functions.text import BYTE_ORDER_MARK
from brookmill.session import register_pickle_by_value, get_shuffle_partitions
from brookmill.storage import Location

register_pickle_by_value(__name__)

# Characters that could allow path traversal, act as a glob pattern, or hide a file from readers.
_UNSAFE_IN_FILE_NAME = re.compile(r"^[._]|[\x00-\x1f%/\\:*?\[\]{}]")


def safe_file_name(name: str) -> str:
    """Percent-encode the unsafe characters in ``name`` as ``%XX``. Distinct names never collide."""
    return _UNSAFE_IN_FILE_NAME.sub(lambda match: f"%{ord(match.group()):02X}", name)


def write_lines(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the ``line`` column to a new ``output_dir`` as sharded files, with one subdirectory per partition."""
    if Location(df.sparkSession, output_dir).children():
        raise FileExistsError(f"{output_dir} is not empty")
    lines = df.select(*partition_by, "line")
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    observation = Observation()
    _write_text(
        lines.observe(observation, count_if(has_bom).alias("marked")).filter(~has_bom),
        output_dir,
        partition_by,
    )
    if observation.get.get("marked"):
        num_tasks = get_shuffle_partitions(df.sparkSession)
        position = row_number().over(
            Window.partitionBy("task", *partition_by).orderBy("line")
        )
        bom_df = (
            lines.filter(has_bom)
            .withColumn("task", spark_partition_id() % num_tasks)
            .withColumn("position", position)
        )
        sorted_df = bom_df.repartitionById(num_tasks, "task").sortWithinPartitions(
            *partition_by, "position"
        )
        _write_text(
            sorted_df.select(
                *partition_by, _protect_first_line_bom(col("position") == 1)
            ),
            output_dir,
            partition_by,
        )


def write_single_files(
    df: DataFrame, output_dir: str, names: Sequence[str], keep_empty: bool = False
) -> list[str]:
    """Write each ``line`` to the file ``names[file_no]``, ordered by ``section``, and return the output paths.

    Existing files with the same name are replaced in full; other files are untouched. Files with no lines are
    skipped unless ``keep_empty`` is set.

    Tasks write part files in parallel, without a shuffle. On a local or mounted file system, tasks then copy each part
    to its byte range in the output file; stores such as HDFS concatenate the blocks instead. Stores that support
    neither are rejected, because a single task would have to write the whole file. Use ``write_lines`` for those.
    """
    target = Location(df.sparkSession, output_dir)
    if not (target.is_local() or target.can_concatenate()):
        raise ValueError(
            f"the store of {output_dir} cannot build one file from many tasks; write sharded output instead"
        )
    with target.scratch() as staging:
        _write_text(
            df.select("file_no", "section", "line"),
            staging.path,
            ["file_no", "section"],
        )
        for file_dir in staging.children():
            _protect_first_part_bom(file_dir)
        merged_files = (
            _concat_parts_by_relink
            if target.can_concatenate()
            else _concat_parts_by_copy
        )(staging)
        if keep_empty:
            for file_no in set(range(len(names))) - set(merged_files):
                merged_files[file_no] = staging / f"empty-{file_no}"
                merged_files[file_no].write_text("")
        for file_no, file in merged_files.items():
            file.move_over(target / names[file_no])
    return [(target / names[file_no]).path for file_no in merged_files]


def write_documents(
    documents: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    opening: str = "",
    escape: Callable[[str], str] = safe_file_name,
) -> None:
    """Write the ``opening`` prefix followed by ``text``, byte for byte, to the file named ``escape(file_name)``.

    Consecutive rows in a task may share a file. Tasks write the files directly because Spark's text writer can
    neither set file names nor omit the line terminator.
    """
    uri = re.sub(
        r"^s3a:", "s3:", Location(documents.sparkSession, output_dir).make_folder().uri
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for path_segments, chunks in groupby(rows, key=lambda row: row[:-1]):
            parent = "/".join([root, *map(safe_file_name, path_segments[:-1])])
            fs.create_dir(parent)
            temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                stream.write(opening.encode())
                for *_, content in chunks:
                    stream.write(content)
            fs.move(temp_path, f"{parent}/{escape(path_segments[-1])}")
        yield from ()

    partition_dirs = [
        concat(lit(f"{name}="), col(name).cast("string")).alias(name)
        for name in partition_by
    ]
    contents_df = documents.select(
        *partition_dirs, "file_name", col("text").cast("binary")
    )
    contents_df.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def write_landing_files(lines: DataFrame, output_dir: str) -> None:
    """Write each ``line`` to its ``file_name`` in the landing directory layout, partitioned by ``load_date``.

    The rebalance hint co-locates the lines of a small file and splits a very large file into several parts. The fixed
    suffix prevents readers from decompressing or skipping a part based on its original file name.
    """
    sorted_df = lines.hint("rebalance", "load_date", "file_name").sortWithinPartitions(
        "load_date", "file_name", "line_id"
    )
    part_name = concat(
        lit("piece-"),
        spark_partition_id().cast("string"),
        lit("-"),
        "file_name",
        lit(".part"),
    )
    parts_df = sorted_df.withColumns(
        {"file_name": part_name, "text": concat("line", lit("\n"))}
    )
    write_documents(
        parts_df, output_dir, partition_by=["load_date"], opening=BYTE_ORDER_MARK
    )


def _write_text(lines: DataFrame, output_dir: str, partition_by: Sequence[str]) -> None:
    lines.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        *partition_by
    ).text(output_dir)


def _protect_first_line_bom(is_first: Column) -> Column:
    needs_extra_bom = is_first & col("line").startswith(BYTE_ORDER_MARK)
    return concat(when(needs_extra_bom, BYTE_ORDER_MARK).otherwise(""), "line").alias(
        "line"
    )


def _protect_first_part_bom(file_dir: Location) -> None:
    section_no, section = next(iter(file_dir.numbered().items()))
    if section.children()[0].read_bytes(3) == BYTE_ORDER_MARK.encode():
        (file_dir / f"section={section_no - 1}" / "mark").write_text(BYTE_ORDER_MARK)


def _concat_parts_by_relink(staging: Location) -> dict[int, Location]:
    merged_files = {}
    for file_no, file_dir in staging.numbered().items():
        sections = []
        for section_no, section in file_dir.numbered().items():
            sections.append(file_dir / f"_section-{section_no}")
            (section / "_joined").concatenate(section.children()).move_to(sections[-1])
        merged_files[file_no] = (file_dir / "_whole").concatenate(sections)
    return merged_files


def _concat_parts_by_copy(staging: Location) -> dict[int, Location]:
    merged_files = {
        file_no: (file_dir / "_whole").create_empty()
        for file_no, file_dir in staging.numbered().items()
    }
    if not merged_files:
        return {}
    _, root = FileSystem.from_uri(staging.uri)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            file_dir = f"{root}/file_no={part['file_no']}"
            _copy_into(
                f"{file_dir}/_whole",
                part["offset"],
                f"{file_dir}/section={part['section']}/{part['file_name']}",
            )
        yield from ()

    # Read only file metadata (name and size), one row per part file.
    listing_df = staging.spark.read.format("binaryFile").load(staging.path)
    parts_df = listing_df.select("file_no", "section", "_metadata.file_name", "length")
    end_offset = F.sum("length").over(
        Window.partitionBy("file_no").orderBy("section", "file_name")
    )
    offsets_df = parts_df.withColumn("offset", end_offset - col("length")).repartition(
        get_shuffle_partitions(staging.spark)
    )
    offsets_df.mapInArrow(copy_parts, "offset bigint").write.format("noop").mode(
        "append"
    ).save()
    return merged_files


def _copy_into(file: str, offset: int, piece: str) -> None:
    """Copy ``piece`` into ``file`` at ``offset``. Idempotent, so it is safe to retry after executor loss."""
    with open(piece, "rb") as source, open(file, "r+b") as target:
        target.seek(offset)
        shutil.copyfileobj(source, target)
