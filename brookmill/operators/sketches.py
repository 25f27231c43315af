"""Compute approximate aggregates with fixed-size sketches. Each task builds its own, and only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from brookmill.functions.draws import entropy
from brookmill.functions.payloads import extract_message_key
from brookmill.functions.times import (
    HOUR,
    micros_between,
    period_start,
    explode_reporting_periods,
    utc_date,
)
from brookmill.operators.skew import join_skewed

# HyperLogLog with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# Split-block Bloom filter: a key sets one bit in each word of one block. At 32 keys per 512-bit block, the
# false positive rate is about 0.1%.
_BLOOM_WORDS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32


def estimate_delay_quantiles(
    messages: DataFrame, percentiles: Sequence[int], rank_error: float = 0.0002
) -> DataFrame:
    """Return the number of ``deliveries`` and approximate delay percentiles (``p<n>_micros``) per UTC publish hour."""
    delay = micros_between(col("publish_time"), col("delivery_time"))
    estimates = percentile_approx(
        delay, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    percentile_cols = [
        col("delays")[index].alias(f"p{p}_micros")
        for index, p in enumerate(percentiles)
    ]
    return (
        messages.groupBy(period_start(col("publish_time"), HOUR).alias("hour_start"))
        .agg(count("*").alias("deliveries"), estimates.alias("delays"))
        .select("hour_start", "deliveries", *percentile_cols)
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float, error: float
) -> DataFrame:
    """Return every key with at least ``min_share`` of a UTC day's rows, and none below ``min_share - error``.

    The frequent-items sketch never undercounts, and overcounts by at most 3.5 * row count / sketch size.
    """
    max_keys = math.floor(1 / (min_share - error))
    sketch_size = max(max_keys, math.ceil(3.5 / error))
    top_k = call_function(
        "approx_top_k",
        extract_message_key(col("payload")),
        lit(max_keys),
        lit(sketch_size),
    )
    return (
        messages.groupBy(utc_date(col("publish_time")).alias("publish_day"))
        .agg(top_k.alias("top"), count("*").alias("day_rows"))
        .select(
            "publish_day", inline("top").alias("msg_key", "estimated_count"), "day_rows"
        )
        .filter(col("estimated_count") / col("day_rows") >= min_share)
    )


def build_distinct_sketches(messages: DataFrame) -> DataFrame:
    """Build hourly row counts and HLL sketches of keys and IDs, repeated for each reporting period covering the hour."""
    # Hash the key first: the sketch ignores empty strings, but an empty key must still be counted.
    key_hash = xxhash64(extract_message_key(col("payload")))
    hourly = messages.groupBy(
        period_start(col("publish_time"), HOUR).alias("hour")
    ).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg(key_hash, _HLL_REGISTER_BITS).alias("key_sketch"),
        hll_sketch_agg("message_id", _HLL_REGISTER_BITS).alias("message_sketch"),
    )
    return hourly.select(
        explode_reporting_periods(col("hour")),
        "deliveries",
        "key_sketch",
        "message_sketch",
    )


def merge_distinct_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one row per grain and period, and add their distinct count estimates."""
    merged = sketches.groupBy("grain", "period").agg(
        F.sum("deliveries").alias("deliveries"),
        hll_union_agg("key_sketch").alias("key_sketch"),
        hll_union_agg("message_sketch").alias("message_sketch"),
    )
    return merged.withColumns(
        {
            "distinct_keys": hll_sketch_estimate("key_sketch"),
            "distinct_messages": hll_sketch_estimate("message_sketch"),
        }
    )


def build_bloom_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter on the binary ``key``, using about 18 bits per distinct key.

    The filter is a DataFrame with one row per block, so it scales with the key count and need not fit on one machine.
    """
    num_keys = df.agg(approx_count_distinct(key, 0.02)).first()[0]
    num_blocks = num_keys // _KEYS_PER_BLOCK + 1
    hashed = _with_bloom_hashes(df, key, num_blocks)
    word_cols = [
        bit_or(_bloom_bit(index)).alias(word) for index, word in enumerate(_BLOOM_WORDS)
    ]
    return (
        hashed.groupBy("block")
        .agg(*word_cols)
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, key: Column, bloom_filter: DataFrame
) -> DataFrame:
    """Add a ``maybe_known`` membership flag for ``key``. False positives are possible, but false negatives are not."""
    metadata = bloom_filter.select("blocks").first()
    probes = join_skewed(
        _with_bloom_hashes(df, key, metadata.blocks if metadata else 1),
        bloom_filter,
        "block",
    )
    all_bits_set = col("blocks").isNotNull()
    for index, word in enumerate(_BLOOM_WORDS):
        all_bits_set &= col(word).bitwiseAND(_bloom_bit(index)) != 0
    return probes.select(*df.columns, all_bits_set.alias("maybe_known"))


def _with_bloom_hashes(df: DataFrame, key: Column, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "block": pmod(entropy("block", key), lit(num_blocks)),
            "bits": entropy("bits", key),
        }
    )


def _bloom_bit(word_index: int) -> Column:
    position = shiftrightunsigned("bits", 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
