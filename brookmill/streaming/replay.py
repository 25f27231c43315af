"""Replay stored rows through a streaming job, ordered by a timestamp column."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brookmill.functions.times import EPOCH, period_index
from brookmill.session import (
    create_literal_df,
    get_micro_batch_bytes,
    scratch_path,
    new_work_path,
)
from brookmill.sources.text_files import FILE_STREAM_OPTIONS
from brookmill.storage import Location
from brookmill.streaming.subscription import Subscription, wait_until_caught_up

DEFAULT_SLICE_LENGTH = timedelta(hours=3)

# Maximum time span of a micro-batch, so that even a low-volume stream closes windows and evicts state incrementally.
MAX_BATCH_SPAN = timedelta(days=2)


def write_time_slices(
    df: DataFrame, time_column: str, output_dir: Location, slice_length: timedelta
) -> dict[datetime, Location]:
    """Write ``df`` partitioned by time slice and return the new partition directories, keyed by slice end time."""
    sliced_df = df.withColumn("slice", period_index(df[time_column], slice_length))
    # Dictionary encoding doubles the write time for these temporary files and barely reduces their size.
    sliced_df.write.option("parquet.enable.dictionary", False).partitionBy(
        "slice"
    ).parquet(output_dir.path)
    return {
        EPOCH + (index + 1) * slice_length: partition
        for index, partition in output_dir.numbered().items()
    }


class ReplaySource:
    """Partitions stored rows into time slices in a single pass and releases them to a subscription on demand."""

    def __init__(
        self,
        df: DataFrame,
        time_column: str,
        staging_dir: str,
        slice_length: timedelta = DEFAULT_SLICE_LENGTH,
    ):
        spark = df.sparkSession
        self._heartbeat_schema = f"{time_column} timestamp, heartbeat boolean"
        self._waiting = Location(spark, staging_dir) / "waiting"
        self._topic = (Location(spark, staging_dir) / "released").make_folder()
        self._slices = write_time_slices(df, time_column, self._waiting, slice_length)
        reader = spark.readStream.schema(f"{df.schema.toDDL()}, heartbeat boolean")
        stream_df = reader.options(**FILE_STREAM_OPTIONS).parquet(self._topic.path)
        self.subscription = Subscription(
            stream_df, new_work_path(spark, "checkpoint"), drain=True
        )

    def waiting_bytes(self) -> dict[datetime, int]:
        """Return the size in bytes of each pending slice, keyed by slice end time."""
        return {end: partition.size() for end, partition in self._slices.items()}

    def release(
        self, until: datetime | None = None, heartbeat: datetime | None = None
    ) -> None:
        """Atomically release the slices that end by ``until`` (default: all), along with an optional ``heartbeat``."""
        batch_dir = (self._waiting / uuid.uuid4().hex).make_folder()
        for end in [end for end in self._slices if until is None or end <= until]:
            partition = self._slices.pop(end)
            partition.move_to(batch_dir / partition.name)
        if heartbeat:
            heartbeat_df = create_literal_df(
                batch_dir.spark, [(heartbeat, True)], self._heartbeat_schema
            )
            heartbeat_df.write.parquet((batch_dir / "heartbeat").path)
        batch_dir.move_to(self._topic / batch_dir.name)


def replay(
    job: Callable[..., StreamingQuery],
    inputs: Mapping[str, DataFrame],
    slice_by_slice: bool = False,
    quiet: timedelta | None = None,
    slice_length: timedelta = DEFAULT_SLICE_LENGTH,
) -> None:
    """Run ``job`` until it has processed all ``inputs``, a mapping of time column name to DataFrame.

    The job receives one subscription per input. Unless ``slice_by_slice`` is set, consecutive slices are grouped into
    a micro-batch until it is large enough to keep the cluster busy or spans ``MAX_BATCH_SPAN``. If ``quiet`` is set, a
    heartbeat sent with the last slice advances event time by that idle period to close the remaining windows.
    """
    spark = next(iter(inputs.values())).sparkSession
    with scratch_path(spark, "replay") as staging_dir:
        sources = [
            ReplaySource(df, column, f"{staging_dir}/{column}", slice_length)
            for column, df in inputs.items()
        ]
        slice_sizes = sum(
            (Counter(source.waiting_bytes()) for source in sources), Counter()
        )
        target_bytes = 0 if slice_by_slice else get_micro_batch_bytes(spark)
        query = job(*(replace(source.subscription, drain=False) for source in sources))
        try:
            for batch_end in get_batch_boundaries(slice_sizes, target_bytes):
                heartbeat = (
                    batch_end + quiet
                    if quiet and batch_end == max(slice_sizes)
                    else None
                )
                for source in sources:
                    source.release(batch_end, heartbeat)
                wait_until_caught_up(query)
        finally:
            query.stop()


def get_batch_boundaries(
    slice_sizes: Mapping[datetime, int], target_bytes: int
) -> Iterator[datetime]:
    """Yield batch end times, grouping consecutive slices until they reach ``target_bytes`` or ``MAX_BATCH_SPAN``."""
    batch_slices, slice_ends = [], sorted(slice_sizes)
    for end in slice_ends:
        batch_slices.append(end)
        if (
            sum(map(slice_sizes.get, batch_slices)) >= target_bytes
            or end - batch_slices[0] >= MAX_BATCH_SPAN
            or end == slice_ends[-1]
        ):
            yield end
            batch_slices = []
