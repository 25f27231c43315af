"""Connected components of a graph with 64-bit integer node ids.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It converges in a logarithmic number of iterations regardless of graph diameter and never increases the
edge count. Small-star needs no join: a node's edges to smaller neighbours are shuffled to one task and merged locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from brookmill.operators.skew import join_skewed
from brookmill.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_EDGE_SCHEMA = "high bigint, low bigint"
_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node id it is connected to.

    The smallest node of each component is omitted. Each task merges about ``edges_in_memory`` edges at a time.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        oriented_edges = materialize(
            _small_star(
                oriented_edges.filter(col("high") > col("low")), edges_in_memory
            )
        )
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "component")
        oriented_edges = _large_star(oriented_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("low").alias("least")
    )
    return node_stats.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_skewed(edges, min_neighbours, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, or to an even smaller node in the component.

    A map-side merge leaves each node one edge per ``edges_in_memory`` chunk, so high-degree nodes cannot overload a task.
    """
    merge_batches = partial(_merge_locally, edges_in_memory=edges_in_memory)

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        # Sort for determinism, so a task retried after executor loss produces the same edges.
        return df.sortWithinPartitions("high", "low").mapInArrow(
            merge_batches, _EDGE_SCHEMA
        )

    return merge_within_partitions(merge_within_partitions(edges).repartition("high"))


def _merge_locally(
    batches: Iterator[pa.RecordBatch], edges_in_memory: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]))
        edge_count += batch.num_rows
        if edge_count >= edges_in_memory:
            stars = _to_stars(np.hstack(buffer))
            # Carry over the last node's edge, since that node may have more edges in the next batch.
            carryover_mask = stars[0] == buffer[-1][0, -1]
            yield pa.record_batch(
                list(stars[:, ~carryover_mask]), names=["high", "low"]
            )
            buffer, edge_count = [stars[:, carryover_mask]], 0
    if buffer:
        yield pa.record_batch(list(_to_stars(np.hstack(buffer))), names=["high", "low"])


def _to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = nodes != nodes[parent]
    return np.stack([nodes[is_leaf], nodes[parent][is_leaf]])
