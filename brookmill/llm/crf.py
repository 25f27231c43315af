"""Exact forward-backward for a linear-chain conditional random field, vectorized over sequences of any length.

All sequences are concatenated into one chain whose state resets at each sequence start. The chain is split into
equal-length chunks that are processed in parallel in two passes: the first computes each chunk's transfer matrix, and
the second propagates its exact incoming messages. One very long sequence therefore costs the same as many short ones.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-position label probabilities given the full sequence (``marginals``) or only its prefix (``forward``)."""

    marginals: np.ndarray
    forward: np.ndarray

    def expected_transitions(
        self, is_start: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        potentials = _exp_transitions(transitions)
        has_prev = ~is_start[1:]
        prev_forward = self.forward[:-1][has_prev]
        return potentials * (
            prev_forward.T
            @ (self.marginals[1:][has_prev] / (prev_forward @ potentials))
        )


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute label probabilities from the log-scores ``emissions[position, label]`` and ``transitions[prev, next]``.

    ``is_start`` marks the first position of every sequence.
    """
    n_positions, n_labels = emissions.shape
    n_steps = math.isqrt(n_positions // 8) + 1
    n_chunks = n_positions // n_steps + 1
    padding = n_chunks * n_steps - n_positions
    # From here on, arrays are indexed by step, label and chunk.
    scores = (
        np.pad(emissions, ((0, padding), (0, 0)))
        .reshape(n_chunks, n_steps, n_labels)
        .transpose(1, 2, 0)
    )
    scores = np.ascontiguousarray(scores, np.float32)
    evidence = np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    resets = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(n_chunks, n_steps)
        .T.copy()
    )
    potentials = _exp_transitions(transitions)
    alpha, beta = _compute_lane_messages(evidence, resets, potentials)

    forward = np.empty_like(evidence)
    marginals = np.empty_like(evidence)
    for step in range(n_steps):
        alpha = forward[step] = _normalize(
            np.where(resets[step], 1, potentials.T @ alpha) * evidence[step]
        )
    for step in reversed(range(n_steps)):
        marginals[step] = _normalize(forward[step] * beta)
        beta = _normalize(
            np.where(resets[step], 1, potentials @ (evidence[step] * beta))
        )
    return Posterior(
        *(
            array.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
            for array in (marginals, forward)
        )
    )


def _compute_lane_messages(
    evidence: np.ndarray, resets: np.ndarray, potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward message entering each chunk (lane) and the backward message at its last step."""
    _, n_labels, n_chunks = evidence.shape
    transfer = np.eye(n_labels, dtype=np.float32)[:, :, None].repeat(n_chunks, axis=2)
    for step_evidence, step_resets in zip(evidence, resets, strict=True):
        transfer = (
            np.where(
                step_resets,
                transfer.sum(axis=1, keepdims=True),
                potentials.T @ transfer,
            )
            * step_evidence
        )
        transfer /= transfer.sum(axis=(0, 1))
    transfer_by_chunk = transfer.transpose(2, 0, 1).copy()
    alpha, beta = np.ones((2, n_chunks, n_labels), np.float32)
    for chunk in range(1, n_chunks):
        alpha[chunk] = _normalize(alpha[chunk - 1] @ transfer_by_chunk[chunk - 1])
        beta[-1 - chunk] = _normalize(transfer_by_chunk[-chunk] @ beta[-chunk])
    return alpha.T, beta.T


def _exp_transitions(transitions: np.ndarray) -> np.ndarray:
    return np.exp(transitions - transitions.max()).astype(np.float32)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)
