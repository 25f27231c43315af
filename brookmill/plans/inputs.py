"""Helpers that convert stored tables into job inputs, and constants shared across plans."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, first, lit, raise_error, when

from brookmill.session import scratch_path, new_work_path
from brookmill.sinks.text_files import write_documents, write_lines
from brookmill.sources.dataset import stream_table
from brookmill.sources.templates import template_file_name
from brookmill.streaming.subscription import Subscription

# Names used in test messages. The first three, in this order, are also the routing keywords.
NAMES = ("Oru", "Quilm", "Tavrek", "Brenzo", "Yulmi", "Jaskel")
KEYWORDS = NAMES[:3]

SEED = 42


def subscribe_to_table(
    spark: SparkSession, sf_dir: str, table_name: str
) -> Subscription:
    """Create a subscription that streams an entire table, for jobs that do not depend on arrival order."""
    stream = stream_table(spark, sf_dir, table_name)
    return Subscription(
        stream, new_work_path(spark, "checkpoint"), drain=True, splits_commits=True
    )


@contextmanager
def temp_text_files(
    lines: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Write the ``line`` column to text files in a temporary directory and yield its path."""
    with scratch_path(lines.sparkSession, "text") as temp_dir:
        write_lines(lines, temp_dir, partition_by)
        yield temp_dir


@contextmanager
def temp_template_files(templates: DataFrame, runs: DataFrame) -> Iterator[str]:
    """Yield a temporary directory containing one file for each template referenced by a run."""
    with scratch_path(runs.sparkSession, "templates") as temp_dir:
        referenced_templates = templates.join(
            runs.select("template_name").distinct(), "template_name", "semi"
        )
        duplicate_name_error = raise_error(lit("several templates share one name"))
        template_text = when(count("*") == 1, first("template_text")).otherwise(
            duplicate_name_error
        )
        files = (
            referenced_templates.groupBy("template_name")
            .agg(template_text)
            .toDF("file_name", "text")
        )
        write_documents(files, temp_dir, escape=template_file_name)
        yield temp_dir
