"""Vectorized hashing of words and their character n-grams."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BEGIN, _END = "\x02", "\x03"


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, words.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return (left * _HASH_MULTIPLIER + right + np.uint64(1)) * _HASH_MULTIPLIER


def to_bucket_indices(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of 2 ** ``bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def hash_subwords(
    words: pa.Array, ngram_sizes: Collection[int], affix_sizes: Collection[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and hashes for each word and its n-grams, prefixes and suffixes.

    Words are wrapped in boundary markers, which count as characters of the n-grams and affixes that include them.
    """
    marked_text = "".join(
        f"{_BEGIN}{word}{_END}" for word in words.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(marked_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_to_word = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    word_indices = [np.arange(len(words))]
    hashes = [hash_words(words)]
    rolling_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, max([*ngram_sizes, *affix_sizes]) + 1):
        last_chars = code_points[size - 1 :]
        rolling_hashes = combine_hashes(rolling_hashes[:-1], last_chars)
        mask = char_to_word[: len(last_chars)] == char_to_word[size - 1 :]
        if size not in ngram_sizes:
            mask &= (size in affix_sizes) & (
                (code_points[: len(last_chars)] == ord(_BEGIN))
                | (last_chars == ord(_END))
            )
        word_indices.append(char_to_word[size - 1 :][mask])
        hashes.append(rolling_hashes[mask])
    return np.concatenate(word_indices), np.concatenate(hashes)
