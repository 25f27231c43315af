"""Helpers for joining documents with arbitrary extra columns without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from brookmill.session import materialize

BROADCAST_BYTES = 64 << 20

_HASH_ENTRY_BYTES = 32


def row_key() -> Column:
    """Build a composite join key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all columns, nested to avoid collisions with intermediate columns."""
    return documents.select(row_key().alias("key"), struct("*").alias("row"))


def broadcast_if_small(lookup_df: DataFrame, max_bytes: int) -> DataFrame:
    """Materialize a join's lookup side. Broadcast it if it fits in ``max_bytes``, else hint a shuffle hash join."""
    lookup_df = materialize(lookup_df)
    estimated_bytes = (
        lookup_df.agg(
            F.sum(octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES)
        ).first()[0]
        or 0
    )
    return (
        broadcast(lookup_df)
        if estimated_bytes <= max_bytes
        else lookup_df.hint("shuffle_hash")
    )
