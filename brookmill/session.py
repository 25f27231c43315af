"""Spark session setup, shared work directory management, and caching and checkpointing helpers."""

from __future__ import annotations

import atexit
import logging
import shutil
import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brookmill.storage import Location

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_SPLIT_BYTES = 128 << 20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for the CLI and tests. All jobs also work with a user-provided session."""
    builder = SparkSession.builder.appName("brookmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_SETTING, None) is None:
        spark.conf.set(_SHUFFLE_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_SETTING))


def get_micro_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes for a backlog: one full input split per shuffle partition."""
    return get_shuffle_partitions(spark) * _SPLIT_BYTES


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="brookmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for output that outlives the call."""
    path = f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("keeping %s at %s", purpose, path)
    return path


@contextmanager
def scratch_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary subdirectory of the shared directory and remove it on exit."""
    with Location(spark, get_shared_dir(spark)).scratch(purpose) as temp_dir:
        yield temp_dir.path


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Using Arrow embeds them in the query plan, so no task runs."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` so multiple writes share one scan, and unpersist on exit.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that call it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
