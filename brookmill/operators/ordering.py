"""Compute row numbers and running aggregates over ordered data too large for a single task.

An unpartitioned window sends every row to one task. Instead, rows are range-partitioned into consecutive blocks,
each block is processed independently, and one summary row per block supplies the aggregate of all preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from brookmill.session import materialize, get_shuffle_partitions

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33

_SAMPLES_PER_BLOCK = 50


def number_rows(df: DataFrame, order_cols: Sequence[str], into: str) -> DataFrame:
    """Number all rows from 1 without gaps. Rows that tie on ``order_cols`` get consecutive numbers."""
    position = monotonically_increasing_id() % (1 << _POSITION_BITS) + 1
    blocks = materialize(
        _range_partition(df, (), order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(into, position)
    )
    with_offsets = _with_block_offsets(blocks, lit(1))
    return with_offsets.select(
        *df.columns, _null_safe_add(col("_carry"), col(into)).alias(into)
    )


def running_sum(
    df: DataFrame,
    value_col: str,
    order_cols: Sequence[str],
    into: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, ordered by ``order_cols``, within each ``by`` group."""
    blocks = _with_block_offsets(
        materialize(_range_partition(df, by, order_cols)), col(value_col)
    )
    window = (
        Window.partitionBy("_group", "_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = blocks.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_block"
    )
    return repartitioned.select(
        *df.columns,
        _null_safe_add(col("_carry"), F.sum(value_col).over(window)).alias(into),
    )


def running_max(df: DataFrame, value: Column, position: Column, into: str) -> DataFrame:
    """Add the cumulative maximum of ``value``, ordered by ``position`` and then by ``value``.

    Both must be non-null integers. Block boundaries and prefix maxima are computed from these two columns alone, so
    wide rows are shuffled once and never materialized.
    """
    # Break ties by source partition ID so that a long run of equal rows can span several blocks.
    keyed = df.withColumn(
        "_place", array(position, value, spark_partition_id()).cast("array<bigint>")
    )
    num_blocks = get_shuffle_partitions(df.sparkSession)
    blocks = keyed.withColumn(
        "_block", _block_number(keyed.select("_place"), num_blocks)
    ).drop("_place")
    block_maxima = dict(
        blocks.groupBy("_block").agg(F.max(value)).collect()
    )  # One row per task
    prefix_maxima = list(
        accumulate(
            (block_maxima.get(block - 1) for block in range(num_blocks)), _null_safe_max
        )
    )
    # Avoid joining on the block: Spark may copy the block search expression to the other side, which lacks its columns.
    prefix_max = get(lit(prefix_maxima).cast("array<bigint>"), col("_block"))
    window = (
        Window.partitionBy("_block")
        .orderBy(position, value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_max = greatest(prefix_max, F.max(value).over(window))
    return blocks.repartitionById(num_blocks, "_block").select(
        *df.columns, cumulative_max.alias(into)
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row by ``order_cols``. Map-side aggregation prevents skew from hot keys."""
    return _select_one_per_key(df, key_cols, order_cols, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_cols``, using map-side aggregation like ``first_per_key``."""
    return _select_one_per_key(df, key_cols, order_cols, F.max)


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    into: str,
) -> DataFrame:
    """Return each key's first ``k`` rows by ``order_cols``, with their 1-based row number.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn(into, row_number).filter(col(into) <= k)


def _select_one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable,
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    aggregated = df.groupBy(*key_cols).agg(
        agg_func(struct(*order_cols, *other_cols)).alias("_chosen")
    )
    return aggregated.select(*key_cols, "_chosen.*").select(*df.columns)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _null_safe_max(left: int | None, right: int | None) -> int | None:
    return max((number for number in (left, right) if number is not None), default=None)


def _range_partition(
    df: DataFrame, by: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition rows into blocks. Callers must materialize the result, as sampled bounds vary between actions."""
    # Break ties by source partition ID so that a long run of equal rows can span several blocks.
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *by, *order_cols, "_source"
    )
    group_key = struct(*by) if by else lit(0)
    return partitioned.drop("_source").withColumns(
        {"_group": group_key, "_block": spark_partition_id()}
    )


def _with_block_offsets(blocks: DataFrame, value: Column) -> DataFrame:
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = blocks.groupBy("_group", "_block").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_group", "_block", F.sum("_total").over(preceding_window).alias("_carry")
    )
    # Only a block's first group can continue from an earlier block, so at most one row per partition is broadcast.
    return blocks.join(
        broadcast(offsets.filter(col("_carry").isNotNull())),
        ["_group", "_block"],
        "left",
    )


def _block_number(sort_keys: DataFrame, num_blocks: int) -> Column:
    """Assign each row's ``_place`` to one of at most ``num_blocks`` roughly equal-sized ranges by binary search."""
    hashed = sort_keys.withColumn("draw", xxhash64(monotonically_increasing_id()))
    sample = hashed.orderBy("draw").limit(num_blocks * _SAMPLES_PER_BLOCK)
    bounds = sorted(sample.toArrow()[0].to_pylist())[
        _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
    ]
    bounds_array = expr(
        f"array({', '.join(f'array{tuple(bound)}' for bound in bounds)})"
    ).cast("array<array<bigint>>")
    strides = lit([1 << bit for bit in reversed(range(num_blocks.bit_length()))])

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= col("_place"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), search_step)
