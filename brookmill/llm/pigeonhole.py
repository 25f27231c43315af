"""Hamming distance self-join of distinct 64-bit fingerprints, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity search in Hamming space" (2018). Split the bits into m partitions and give each a
threshold of at least -1, summing to distance - m + 1. Two fingerprints within the distance then differ by no more than
the threshold in at least one partition. Any such allocation is exact, so each fingerprint uses the one that minimizes
its estimated candidates: it skips a partition where its bucket is skewed and raises the threshold of another.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from brookmill.llm.words import WorkerCachedModel

FINGERPRINT_BITS = 64

_CELL_BITS = 16
_NUM_CELLS = 1 << _CELL_BITS

# Cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 16

_ROWS_PER_BATCH = 1 << 18


class BitPartition(NamedTuple):
    """A subset of bit positions that forms a bucket key. Buckets are counted in a fixed set of histogram cells."""

    bits: tuple[int, ...]

    def keys(self, prints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's bucket key."""
        return prints & np.uint64(sum(1 << bit for bit in self.bits))

    def cells(self, prints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's histogram cell. The mapping is linear: cell(a ^ b) == cell(a) ^ cell(b)."""
        cells = np.zeros(len(prints), np.int64)
        for index, bit in enumerate(self.bits):
            cells ^= (prints.view(np.int64) >> bit & 1) << index % _CELL_BITS
        return cells

    def flips(self, distance: int) -> np.ndarray:
        """Return all XOR masks that flip exactly ``distance`` of this partition's bits."""
        return np.array(
            [
                sum(1 << bit for bit in subset)
                for subset in combinations(self.bits, distance)
            ],
            np.uint64,
        )


class ProbePlan:
    """Plans probes using bucket sizes estimated from the cell counts of all fingerprints."""

    def __init__(
        self,
        partitions: list[BitPartition],
        cell_counts: np.ndarray,
        max_distance: int,
        bucket_rows: int,
    ):
        self.partitions = partitions
        self._max_distance = max_distance
        self._costs, self._ways = [], []
        for partition, counts in zip(partitions, cell_counts, strict=True):
            # A cell aggregates many buckets, so only the excess over a uniform distribution indicates skew.
            expected_count = counts.sum() / 2 ** min(len(partition.bits), _CELL_BITS)
            excess = np.maximum(
                0, counts - expected_count - 3 * math.sqrt(expected_count)
            )
            self._ways.append(1 + excess.astype(np.int64) // bucket_rows)
            probe_costs = (
                _PROBE_COST + counts.sum() / 2.0 ** len(partition.bits) + excess
            )
            costs_by_distance = [
                sum(
                    (
                        probe_costs[np.arange(_NUM_CELLS) ^ cell]
                        for cell in partition.cells(partition.flips(d))
                    ),
                    0 * excess,
                )
                for d in range(max_distance + 1)
            ]
            self._costs.append(
                np.cumsum([0 * excess, *costs_by_distance], axis=0, dtype=np.float32)
            )

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """Compute the minimum-cost thresholds, one row per partition, with vectorized dynamic programming."""
        # A partition with threshold t uses t + 1 units of a budget of distance + 1, which must be fully allocated.
        budget = self._max_distance + 1
        min_costs = np.full((budget + 1, len(prints)), np.inf)
        min_costs[0], choices = 0, []
        for partition, costs in zip(self.partitions, self._costs, strict=True):
            partition_costs = costs[:, partition.cells(prints)]
            options = [
                partition_costs[: total + 1] + min_costs[total::-1]
                for total in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])
        remaining = np.full(len(prints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, np.arange(len(prints))])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1

    def entries(self, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield one index entry per fingerprint and partition, salting skewed buckets."""
        salt_hashes = (prints * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).view(
            np.int64
        )
        for partition_id, partition in enumerate(self.partitions):
            yield _build_record_batch(
                partition_id,
                partition.keys(prints),
                salt_hashes % self._ways[partition_id][partition.cells(prints)],
                prints,
            )

    def probes(self, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield one probe per fingerprint for every salt of every bucket within its thresholds."""
        for partition_id, (partition, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(prints), strict=True)
        ):
            for distance in range(
                min(thresholds.max(initial=-1), len(partition.bits)) + 1
            ):
                queries = prints[thresholds >= distance]
                flip_masks = partition.flips(distance)
                for chunk in np.array_split(
                    queries, 1 + len(queries) * len(flip_masks) // _ROWS_PER_BATCH
                ):
                    keys = (partition.keys(chunk)[:, None] ^ flip_masks).ravel()
                    yield from _replicate_across_salts(
                        partition_id,
                        keys,
                        self._ways[partition_id][partition.cells(keys)],
                        chunk.repeat(len(flip_masks)),
                    )


def find_hamming_pairs(
    prints: DataFrame,
    max_distance: int,
    num_bit_partitions: int | None = None,
    bucket_rows: int = 256,
) -> DataFrame:
    """Return every pair within ``max_distance`` at least once, as ``fingerprint`` and a smaller ``neighbour``.

    ``prints`` holds distinct ``fingerprint`` values and is scanned four times, so it should be materialized. By default
    ``num_bit_partitions`` is chosen so that each partition has more buckets than there are fingerprints. Skewed buckets
    are split across tasks in groups of about ``bucket_rows`` rows. Neither setting affects which pairs are found.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    moments = _aggregate_counts(
        prints, compute_bit_moments, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    partition_count = num_bit_partitions or min(
        max_distance + 1,
        max(2, FINGERPRINT_BITS // int(moments[-1, -1] + 1).bit_length()),
    )
    bit_partitions = group_bits(moments, partition_count)

    def count_cells(fingerprints: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(partition.cells(fingerprints), minlength=_NUM_CELLS)
                for partition in bit_partitions
            ]
        )

    plan = WorkerCachedModel(
        ProbePlan(
            bit_partitions,
            _aggregate_counts(prints, count_cells, (partition_count, _NUM_CELLS)),
            max_distance,
            bucket_rows,
        )
    )

    def build_join_side(
        method: Callable[[ProbePlan, np.ndarray], Iterator[pa.RecordBatch]],
    ) -> DataFrame:
        return prints.mapInArrow(
            lambda batches: (
                rows
                for batch in batches
                for rows in method(plan.get(), _get_fingerprint_array(batch))
            ),
            "partition bigint, bucket bigint, salt bigint, fingerprint bigint",
        )

    entries = build_join_side(ProbePlan.entries).withColumnRenamed(
        "fingerprint", "neighbour"
    )
    candidates = build_join_side(ProbePlan.probes).join(
        entries.hint("merge"), ["partition", "bucket", "salt"]
    )
    fingerprint = col("fingerprint")
    neighbour = col("neighbour")
    return candidates.filter(
        (neighbour < fingerprint)
        & (bit_count(fingerprint.bitwiseXOR(neighbour)) <= max_distance)
    ).select(fingerprint, neighbour)


def group_bits(moments: np.ndarray, num_bit_partitions: int) -> list[BitPartition]:
    """Split the bits into partitions of nearly equal size, greedily adding the most correlated bit to each.

    Grouping correlated bits confines their skew to one partition, which a fingerprint can then skip.
    """
    frequencies = moments / max(moments[-1, -1], 1)
    covariance = frequencies[:-1, :-1] - np.outer(
        frequencies[-1, :-1], frequencies[-1, :-1]
    )
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    abs_correlation = np.abs(
        np.divide(
            covariance,
            std_products,
            out=np.zeros_like(std_products),
            where=std_products > 0,
        )
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(num_bit_partitions, 0, -1):
        bits = []
        for _ in range(len(unassigned) // remaining):
            bits.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(BitPartition(tuple(sorted(bits))))
    return partitions


def compute_bit_moments(prints: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix of set bits. An extra always-set bit provides the per-bit and total counts."""
    bits = np.unpackbits(
        prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    padded = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(float)
    return (padded.T @ padded).astype(np.int64)


def _aggregate_counts(
    prints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-size count matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_get_fingerprint_array(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    sums = (
        prints.mapInArrow(sum_partition, "place bigint, count bigint")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _get_fingerprint_array(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _replicate_across_salts(
    partition_id: int, keys: np.ndarray, salt_counts: np.ndarray, prints: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for salt in range(salt_counts.max(initial=0)):
        keys, prints, salt_counts = (
            column[salt_counts > salt] for column in (keys, prints, salt_counts)
        )
        yield _build_record_batch(partition_id, keys, np.full(len(keys), salt), prints)


def _build_record_batch(
    partition_id: int, keys: np.ndarray, salts: np.ndarray, prints: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.full(len(keys), partition_id),
        keys.view(np.int64),
        salts,
        prints.view(np.int64),
    ]
    return pa.record_batch(
        columns, names=["partition", "bucket", "salt", "fingerprint"]
    )
