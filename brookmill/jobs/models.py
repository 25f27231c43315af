"""Jobs that build and save routing classifiers and Bloom filters, and apply them to new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brookmill.operators.classifier import suggest_labels, train_router
from brookmill.operators.routing import DEFAULT_LABEL, label_lines, get_unrouted_lines
from brookmill.operators.sketches import build_bloom_filter, probe_bloom_filter
from brookmill.sinks.tables import read_table, replace_rows


def train_and_save_router(
    lines: DataFrame, keywords: Sequence[str], model: str
) -> PipelineModel | None:
    """Train a routing classifier on the lines that match a keyword, and save it to the new path ``model``.

    Returns the model, or None if no line matches a keyword.
    """
    router = train_router(
        label_lines(lines, keywords).filter(col("label") != DEFAULT_LABEL), keywords
    )
    if router:
        router.save(model)
    return router


def suggest_with_router(
    lines: DataFrame, keywords: Sequence[str], model: str
) -> DataFrame:
    """Use a saved model to suggest a label for each line that matches no keyword."""
    return suggest_labels(
        get_unrouted_lines(lines, keywords), PipelineModel.load(model)
    )


def save_bloom_filter(cells: DataFrame, summary: str) -> None:
    """Overwrite the ``summary`` table with a Bloom filter of the row keys in ``cells``."""
    replace_rows(build_bloom_filter(cells, col("row_key")), summary)


def check_bloom_filter(lines: DataFrame, summary: str) -> DataFrame:
    """Check non-empty lines against a saved row-key Bloom filter, which may give false positives but no false negatives."""
    bloom_filter_df = read_table(lines.sparkSession, summary)
    return probe_bloom_filter(
        lines.filter(col("line") != ""), col("line").cast("binary"), bloom_filter_df
    )
