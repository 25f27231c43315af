"""Exact top-k search by integer inner product, over an impact-ordered index that is sharded by vector.

Each task indexes the vectors it reads. Queries are joined to the shards in blocks of bounded size, each shard computes
its exact local top k, and these results are merged into the global top k. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
)

from brookmill.functions.columns import prevent_inlining
from brookmill.llm.impact_index import ImpactShard
from brookmill.llm.words import chunk_by_size
from brookmill.operators.ordering import top_per_key
from brookmill.session import materialize, get_shuffle_partitions

_INDEX_SCHEMA = ", ".join(f"{name} array<bigint>" for name in ImpactShard._fields)

# The inner product of two vectors with norms below this limit fits in 64 bits.
_MAX_VECTOR_NORM = 3e9


def to_fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    A row is dropped if its id, its embedding or a component is null, if a component is not finite, or if the
    vector is so large that a score could overflow. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Nulls propagate through the sum and NaN compares greater than any number, so one comparison covers all cases.
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    scaled_rows = embeddings.select("vec_id", prevent_inlining(scaled).alias("scaled"))
    valid_rows = scaled_rows.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_VECTOR_NORM**2)
    )
    return valid_rows.select(
        col("vec_id").cast("bigint"),
        transform("scaled", lambda x: floor(x)).alias("vector"),
    )


def build_index(
    vectors: DataFrame, levels: int = 32, shard_components: int = 1 << 19
) -> DataFrame:
    """Build a storable index from ``to_fixed_point`` output, with one row per shard of about ``shard_components``."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in (
            shard
            for batch in batches
            for shard in _group_vectors_by_length(batch, shard_components)
        ):
            shard = ImpactShard.build(ids, matrix, levels)
            yield pa.record_batch(
                [pa.ListArray.from_arrays([0, len(field)], field) for field in shard],
                shard._fields,
            )

    return vectors.select("vec_id", "vector").mapInArrow(index_partition, _INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    block_queries: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. With ``exclude_own``, vectors with the query's id are excluded. Vectors of
    any length, including empty ones, are compared as if zero-padded. Duplicate candidates are ranked separately,
    duplicate queries are deduplicated, and different queries with the same id share one ranking. The result is empty
    if there are no queries or no candidates.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = ImpactShard(
                    *(
                        batch[name][row].values.to_numpy()
                        for name in ImpactShard._fields
                    )
                )
                yield _search_query_block(
                    shard, batch["queries"][row].values, k, exclude_own
                )

    pairs = _join_shards_to_query_blocks(
        materialize(index),
        materialize(queries.select("vec_id", "vector").distinct()),
        block_queries,
    )
    candidates = pairs.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, into="rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _join_shards_to_query_blocks(
    index: DataFrame, queries: DataFrame, block_queries: int
) -> DataFrame:
    """Return one row per shard and query block. The ``lane`` salt spreads each block's shards across tasks."""
    n_blocks = 1 + queries.count() // block_queries
    n_partitions = get_shuffle_partitions(index.sparkSession)
    shards = index.withColumn("lane", spark_partition_id() % n_partitions)
    max_salt = shards.agg(F.max("lane")).first()[0] or 0
    shards = shards.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    query_blocks = queries.groupBy(
        pmod(F.hash("vec_id", "vector"), lit(n_blocks)).alias("block")
    )
    query_blocks = query_blocks.agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )
    query_blocks = query_blocks.withColumn(
        "lane", explode(sequence(lit(0), lit(max_salt)))
    )
    # Each pair is compute-heavy relative to its size in bytes, so AQE must not coalesce these partitions.
    join_keys = ["block", "lane"]
    return shards.repartition(n_partitions, *join_keys).join(
        query_blocks.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )


def _group_vectors_by_length(
    batch: pa.RecordBatch, shard_components: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a batch's ids and vectors in chunks of equal vector length, to avoid padding to the longest vector."""
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    for length in np.unique(lengths):
        group = batch.filter(lengths == length)
        matrix = group["vector"].flatten().to_numpy().reshape(group.num_rows, length)
        for start, end in chunk_by_size(
            np.full(group.num_rows, length), shard_components
        ):
            yield group["vec_id"].to_numpy()[start:end], matrix[start:end]


def _search_query_block(
    shard: ImpactShard, queries: pa.StructArray, k: int, exclude_own: bool
) -> pa.RecordBatch:
    query_ids = queries.field("vec_id").to_numpy()
    results = [
        shard.search(vector.values.to_numpy(), k, query_id if exclude_own else None)
        for query_id, vector in zip(query_ids, queries.field("vector"), strict=True)
    ]
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, [len(result.ids) for result in results]),
            "vec_id": np.concatenate([result.ids for result in results]),
            "score": np.concatenate([result.scores for result in results]),
        }
    )
