"""Bounded, deterministic samples of labelled texts for model training, drawn by hash from all labelled rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from brookmill.operators.ordering import top_per_key
from brookmill.session import create_literal_df, materialize

# The largest rank limit that Spark applies before the shuffle. Above it, all rows for a label would go to one task.
_LANE_EXAMPLES = 1000


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``max_examples`` ids, given 0/1 labels keyed by ``doc_id``.

    Rows with a null id, text or label are dropped. Duplicate ids resolve to the maximum label and the minimum text.
    Only the sampled texts are shuffled.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
    )
    return materialize(
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def collect_examples(df: DataFrame, max_examples: int, max_bytes: int) -> pa.Table:
    """Collect distinct non-null ``text`` and ``label`` pairs, up to ``max_examples`` rows and ``max_bytes`` of text.

    Labels are sampled round-robin to preserve rare ones. Texts over the remaining budget are skipped, not truncated.
    """
    hashed = (
        df.select("text", "label")
        .dropna()
        .withColumn("draw", xxhash64("text", "label"))
    )
    sizes = hashed.select(
        "label", "draw", octet_length("text").alias("size")
    ).distinct()
    salted = sizes.withColumn(
        "lane", pmod("draw", lit(1 + 2 * max_examples // _LANE_EXAMPLES))
    )
    ranked = top_per_key(
        salted, ["label", "lane"], ["draw"], _LANE_EXAMPLES, into="turn"
    ).orderBy("turn", "draw")
    sampled_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in ranked.select("draw", "size").take(max_examples):
        if size <= remaining_bytes:
            sampled_hashes.append([row_hash])
            remaining_bytes -= size
    sample_keys = broadcast(
        create_literal_df(df.sparkSession, sampled_hashes, "draw bigint")
    )
    return (
        hashed.join(sample_keys, "draw", "semi")
        .distinct()
        .toArrow()
        .sort_by("draw")
        .select(["text", "label"])
    )
