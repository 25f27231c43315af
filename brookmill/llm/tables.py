"""Schemas and loaders for the corpus tables, and fold assignment for documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the table ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of a row's ``doc_id``, cast to string, modulo ``n_folds`` equals ``fold``.

    The split is reproducible outside Spark. A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def label_is_held_out() -> Column:
    """Return whether a document is in the 20% whose labels are held out for evaluation."""
    return in_fold(5, 0)


def load_training_labels(
    spark: SparkSession, folder: str, label_column: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_column`` (aliased to ``label``) from the labels table, excluding held-out rows."""
    labels = load_table(spark, folder, "labels").filter(~label_is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))
