"""One shard of an impact-ordered index with score-at-a-time query evaluation.

Based on Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006). Each non-zero vector component
is a posting for its dimension, with an impact: its value quantized to one of a few levels. Postings with the same
dimension and impact form a segment. A query adds segments to per-vector accumulators in descending order of weight x
impact. It terminates early once an upper bound on the remaining score prunes most vectors, then rescores the rest
exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Fractions of a query's postings after which to check for early termination.
_CHECKPOINTS = (0.02, 0.3, 0.55, 0.7, 0.85, 1.0)

# Stop once only this fraction of the vectors remains, since rescoring them is cheaper than reading more postings.
_RESCORE_FRACTION = 0.1

# Tolerance that prevents floating-point error in the accumulators from pruning a true top-k result.
_ROUNDING_TOLERANCE = 1e-6


class ShardSearchResult(NamedTuple):
    """A shard's top-k results for one query, with counts of postings read and vectors rescored."""

    ids: np.ndarray
    scores: np.ndarray
    postings_read: int
    rescored: int


class ImpactShard(NamedTuple):
    """Segments sorted by dimension and descending absolute impact, their postings, and the vectors for rescoring."""

    ids: np.ndarray
    components: np.ndarray
    postings: np.ndarray
    segment_dimensions: np.ndarray
    segment_impacts: np.ndarray
    segment_sizes: np.ndarray
    rounding_errors: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, levels: int) -> ImpactShard:
        """Index the rows of an integer matrix, with at most ``levels`` impacts per dimension and sign."""
        steps = np.maximum(1, -(-np.abs(vectors).max(axis=0) // levels))
        quantized = np.sign(vectors) * ((np.abs(vectors) + steps // 2) // steps)
        rows, dimensions = np.nonzero(quantized)
        signed_levels = quantized[rows, dimensions]
        segment_keys = (
            dimensions * (levels + 1) + levels - np.abs(signed_levels)
        ) * 2 + (signed_levels < 0)
        _, first_indices, sizes = np.unique(
            segment_keys, return_index=True, return_counts=True
        )
        impacts = signed_levels[first_indices] * steps[dimensions[first_indices]]
        errors = np.abs(vectors - quantized * steps).max(axis=0)
        postings = rows[np.argsort(segment_keys, kind="stable")]
        return cls(
            ids,
            vectors.ravel(),
            postings,
            dimensions[first_indices],
            impacts,
            sizes,
            errors,
        )

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> ShardSearchResult:
        """Return the top ``k`` vectors by inner product, breaking ties by smaller id. Missing components are zero."""
        n_dims = len(self.rounding_errors)
        query = np.pad(query[:n_dims], (0, max(0, n_dims - len(query))))
        vectors = self.components.reshape(len(self.ids), n_dims)
        eligible = self.ids != excluded_id
        candidates = np.flatnonzero(eligible)
        postings_read = 0
        if len(candidates) > k:
            candidates, postings_read = self._possible_members(
                query, vectors, eligible, k
            )
        scores = vectors[candidates] @ query
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return ShardSearchResult(
            self.ids[candidates[top_k]], scores[top_k], postings_read, len(candidates)
        )

    def _possible_members(
        self, query: np.ndarray, vectors: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        contributions = (query[self.segment_dimensions] * self.segment_impacts).astype(
            float
        )
        order = np.argsort(-np.abs(contributions), kind="stable")[
            : np.count_nonzero(contributions)
        ]
        cumulative_sizes = np.append(0, np.cumsum(self.segment_sizes[order]))
        accumulators = np.where(eligible, 0.0, -np.inf)
        cursor = 0
        for stop in np.unique(
            np.searchsorted(
                cumulative_sizes, np.multiply(_CHECKPOINTS, cumulative_sizes[-1])
            )
        ):
            accumulators += self._sum_segments(order[cursor:stop], contributions)
            cursor = stop
            # A vector has at most one posting per dimension, so the top unread segment bounds its remaining score there.
            upper_bounds = np.zeros(len(query))
            np.maximum.at(
                upper_bounds,
                self.segment_dimensions[order[cursor:]],
                np.abs(contributions[order[cursor:]]),
            )
            slack = (
                upper_bounds.sum()
                + np.abs(query) @ self.rounding_errors.astype(float)
                + _ROUNDING_TOLERANCE * np.abs(contributions).sum()
            )
            threshold = (vectors[np.argpartition(-accumulators, k)[:k]] @ query).min()
            candidates = np.flatnonzero(accumulators >= threshold - slack)
            if len(candidates) <= k + _RESCORE_FRACTION * len(vectors):
                break
        return candidates, int(cumulative_sizes[cursor])

    def _sum_segments(
        self, segments: np.ndarray, contributions: np.ndarray
    ) -> np.ndarray:
        """Sum the contributions of ``segments`` per vector. A dimension's adjacent segments are read as one slice."""
        segments = np.sort(segments)
        offsets = np.append(0, np.cumsum(self.segment_sizes))
        starts = offsets[segments[np.diff(segments, prepend=-2) != 1]]
        ends = offsets[segments[np.diff(segments, append=-2) != 1] + 1]
        runs = [
            self.postings[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        weights = np.repeat(contributions[segments], self.segment_sizes[segments])
        return np.bincount(
            np.concatenate([self.postings[:0], *runs]), weights, len(self.ids)
        )
