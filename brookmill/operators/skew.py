"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from brookmill.session import get_shuffle_partitions

HOT_KEY_ROWS = 10_000
_SAMPLES_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys, each of which is split into ``ways`` salt buckets.

    The selection only affects performance: a salted join returns the same rows regardless of which keys are salted.
    """

    hashes: Sequence[int] = ()
    ways: int = 1

    @classmethod
    def find(cls, df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> HotKeys:
        """Estimate from a sample which keys have at least ``min_rows`` rows and at least half an average partition."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        sample = (
            df.select(key).sample(fraction, seed=0).select(xxhash64(key).alias("hash"))
        )
        counts = (
            sample.rollup("hash")
            .agg(count("*").alias("rows"))
            .filter(col("rows") >= min_rows * fraction)
        )
        # The rollup's grand total (null hash) is the largest count. At most 2 * num_partitions keys can be hot.
        top = counts.orderBy(desc("rows")).take(2 * num_partitions + 1)
        return cls(
            tuple(
                row.hash
                for row in top
                if row.hash is not None and 2 * num_partitions * row.rows >= top[0].rows
            ),
            num_partitions,
        )

    def copies(self, key: str) -> Column:
        """Return the number of salt buckets for each row's key."""
        return when(xxhash64(key).isin(*self.hashes), self.ways).otherwise(1)

    def spread(self, df: DataFrame, key: str, by: Column) -> DataFrame:
        """Add a ``salt`` column to the skewed side of the join."""
        return df.withColumn("salt", pmod(by, self.copies(key)).cast("int"))

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row of the other join side once per possible ``salt`` value of its key."""
        return df.withColumn("salt", explode(sequence(lit(0), self.copies(key) - 1)))


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed on ``key``, with a ``lookup`` that has few rows per key.

    Only hot keys are salted, which minimizes replication of the lookup side. Spark still broadcasts the lookup
    if it is below the broadcast threshold.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat unmatched lookup rows"
        )
    hot = hot or HotKeys.find(facts, key)
    if not hot.hashes:
        return facts.join(lookup, key, how)
    # Salting by partition ID distributes even identical rows and, unlike a random salt, is stable across task retries.
    salted = hot.spread(facts, key, by=spark_partition_id())
    return salted.join(hot.replicate(lookup, key), [key, "salt"], how).drop("salt")
