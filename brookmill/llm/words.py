"""Executor-side text processing with size-bounded blocks and per-word caching.

Most words in a corpus are duplicates. Arrow tokenizes and deduplicates each block of texts, Python analyses only the
words missing from the worker's cache, and Arrow gathers the results back into text order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 4 << 20

# Cache size limits. The word count is also capped because the hash table uses far more memory than the words do.
_MEMO_BYTES = 32 << 20
_MAX_CACHED_WORDS = 750_000

_BYTES_PER_CALL = 1 << 16


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group items into consecutive index ranges totalling about ``target_size`` each. Items are never split."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(sizes)])


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in blocks of about ``BLOCK_BYTES``, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for start, end in chunk_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        yield texts.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # Otherwise an idle worker retains its peak memory allocation


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of each position, given the ``bounds`` of consecutive segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sum(segment_ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of the ``values`` matrix by segment id, for ``count`` segments."""
    return np.stack(
        [np.bincount(segment_ids, column, count) for column in values.T], axis=1
    )


def pack_record_groups(records: np.ndarray, counts: npt.ArrayLike) -> pa.Array:
    """Pack consecutive records into one binary value per group, with group sizes given by ``counts``."""
    offsets = np.append(0, np.cumsum(counts, dtype=np.int64)) * (
        records.nbytes // max(len(records), 1)
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordCache:
    """A memory-bounded cache mapping each word (split on ASCII whitespace) to zero or more fixed-size records."""

    def __init__(self, record_dtype: npt.DTypeLike):
        self._record = np.dtype(record_dtype)
        self._words = pa.array([""], pa.large_string())
        self._answers = pa.array([b""], pa.large_binary())

    def expand(
        self, texts: pa.Array, analyse: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the records for all words in order, and each text's bounds within those records.

        ``analyse`` maps uncached words to ``pack_record_groups`` output, and must be the same function in every call.
        """
        tokens = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        word_ids = self._numbers_of(tokens.flatten(), analyse)
        _, offsets, data = self._answers.take(word_ids).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(word_ids) + 1)[
                tokens.offsets.to_numpy()
            ]
            // self._record.itemsize
        )
        return np.frombuffer(data, self._record, bounds[-1]), bounds

    def _numbers_of(
        self, words: pa.Array, analyse: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        while (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes + self._answers.nbytes > _MEMO_BYTES
        ):
            # Evict the newest entries, since frequent words tend to be cached first.
            retained_count = len(self._words) * 3 // 4
            self._words, self._answers = (
                self._words[:retained_count],
                self._answers[:retained_count],
            )
        cached_count = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = encoded.dictionary[cached_count:]
        chunks = chunk_by_size(pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL)
        new_results = [
            analyse(new_words[start:end]) for start, end in chunks if end > start
        ]
        self._words, self._answers = encoded.dictionary, pa.concat_arrays(
            [self._answers, *new_results]
        )
        return encoded.indices[cached_count:]


class WorkerCachedModel:
    """A fixed-size broadcast model, deserialized once per Python worker so its cache is reused across tasks."""

    def __init__(self, model: Any):
        self._box = SparkSession.active().sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    def get(self) -> Any:
        """Return this worker's copy of the model, deserializing it on first use."""
        cache = self._box.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache["packed"])
        return cache["model"]


def map_text_blocks(
    text: Column, block_func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``block_func`` to blocks of non-null texts in an Arrow UDF, returning one result per text."""
    broadcast_func = WorkerCachedModel(block_func)

    def process_batch(texts):
        return pa.concat_arrays(
            [broadcast_func.get()(block) for block in iter_text_blocks(texts)]
        )

    return arrow_udf(process_batch, return_type)(text)
