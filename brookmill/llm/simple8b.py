"""Simple-8b integer encoding (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of a word select how many ids are packed into the other 60. An id that does not fit in 60 bits,
including any negative id, is escaped: it is written as an all-ones word, and its value is stored in a separate list.
No word spans two blocks of ``BLOCK_IDS`` ids, so encoding is vectorized across blocks and any range of blocks can be
decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 512

# (ids per word, bits per id) for each selector.
LAYOUTS = (
    (240, 0),
    (120, 0),
    (60, 1),
    (30, 2),
    (20, 3),
    (15, 4),
    (12, 5),
    (10, 6),
    (8, 7),
    (7, 8),
    (6, 10),
    (5, 12),
    (4, 15),
    (3, 20),
    (2, 30),
    (1, 60),
)

_LAYOUT_COUNTS = np.array([count for count, _ in LAYOUTS])
_PAYLOAD_BITS = np.uint64(60)
_ESCAPE = np.uint64((1 << 60) - 1)
_OVERSIZE_BIT_WIDTH = 64


class EncodedBlocks(NamedTuple):
    """Encoded ids, with the word count and escape count of each block."""

    words: np.ndarray
    escapes: np.ndarray
    block_words: np.ndarray
    block_escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode arbitrary 64-bit integers, greedily packing as many ids as possible into each word."""
    ids = ids.astype(np.int64, copy=False)
    values = np.minimum(ids.view(np.uint64), _ESCAPE)
    n_blocks = -(-len(ids) // BLOCK_IDS)
    best_selectors = _densest_selectors(values, n_blocks)
    word_starts = _find_word_starts(best_selectors)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, count, bits in _group_by_layout(selectors):
        starts = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= values[starts + slot] << np.uint64(slot * bits)
        words[word_indices] |= payload
    escape_indices = np.flatnonzero(values == _ESCAPE)
    block_words, block_escapes = (
        np.bincount(indices // BLOCK_IDS, minlength=n_blocks)
        for indices in (word_starts, escape_indices)
    )
    return EncodedBlocks(words, ids[escape_indices], block_words, block_escapes)


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of complete blocks from their words and escapes."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = _LAYOUT_COUNTS[selectors]
    word_starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for word_indices, count, bits in _group_by_layout(selectors):
        starts = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            values[starts + slot] = (payload >> np.uint64(slot * bits)) & np.uint64(
                (1 << bits) - 1
            )
    ids = values.view(np.int64)
    ids[values == _ESCAPE] = escapes
    return ids


def _group_by_layout(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Group word indices by layout, skipping the zero-run layouts, which have no payload."""
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (np.flatnonzero(selectors == selector), *LAYOUTS[selector])
        for selector in used
        if LAYOUTS[selector][1]
    ]


def _densest_selectors(values: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    widths = np.full(n_blocks * BLOCK_IDS, _OVERSIZE_BIT_WIDTH, np.uint8)
    widths[: len(values)] = np.frexp(values.view(np.int64))[1]
    widths = np.pad(
        widths.reshape(n_blocks, BLOCK_IDS),
        ((0, 0), (0, _LAYOUT_COUNTS[0])),
        constant_values=_OVERSIZE_BIT_WIDTH,
    )
    max_widths = widths[:, :BLOCK_IDS].copy()
    best_selectors = np.full(max_widths.shape, len(LAYOUTS) - 1, np.uint8)
    prev_count = 1
    for count, bits in LAYOUTS[-2::-1]:
        for offset in range(prev_count, count):
            np.maximum(
                max_widths, widths[:, offset : offset + BLOCK_IDS], out=max_widths
            )
        fits, prev_count = max_widths <= bits, count
        if not fits.any():
            break
        best_selectors -= fits  # If a layout fits, all sparser layouts fit too
    return best_selectors.ravel()[: len(values)]


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, stepping through all blocks at once."""
    is_word_start = np.zeros(len(best_selectors), bool)
    cursors = np.arange(0, len(best_selectors), BLOCK_IDS)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + _LAYOUT_COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS > 0) & (cursors < len(best_selectors))]
    return np.flatnonzero(is_word_start)
