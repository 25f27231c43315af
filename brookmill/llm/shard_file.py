"""File format for Simple-8b encoded token ids. Training code can read it with this module alone, without Spark.

All values are little-endian 64-bit integers. The sections, in order:

    words            the encoded token ids of all documents, concatenated
    word offsets     the start offset of each block in the words, plus the final end offset
    escape offsets   the same for the escapes
    escapes          the token ids that do not fit in a word
    document bounds  the start offset of each document in the token ids, plus the final end offset
    document ids     0 for a null id
    null flags       1 for a null id
    trailer          the length of each of the seven sections, then MAGIC
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa

from brookmill.llm.simple8b import BLOCK_IDS, decode, encode

MAGIC = b"BMS8B\x00\x00\x01"

_INT64_DTYPE = np.dtype("<i8")
_NUM_SECTIONS = 7
_IDS_PER_FLUSH = 1 << 20


class ShardWriter:
    """Streams documents into a file. Only the index and the token ids added since the last flush stay in memory."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._pending = [np.empty(0, _INT64_DTYPE)]
        self._flushed = 0
        self._block_words = array("q", [0])
        self._block_escapes = array("q", [0])
        self._escapes = array("q")
        self._bounds = array("q", [0])
        self._doc_ids = array("q")
        self._null_flags = array("b")

    @property
    def n_documents(self) -> int:
        """The number of documents added."""
        return len(self._doc_ids)

    @property
    def n_tokens(self) -> int:
        """The number of token ids added."""
        return self._bounds[-1]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document."""
        self._pending.append(ids)
        self._bounds.append(self.n_tokens + len(ids))
        self._doc_ids.append(doc_id or 0)
        self._null_flags.append(doc_id is None)
        n_pending = self.n_tokens - self._flushed
        if n_pending >= _IDS_PER_FLUSH:
            self._flush(n_pending - n_pending % BLOCK_IDS)

    def finish(self) -> None:
        """Write the last block, the index and the trailer."""
        self._flush(self.n_tokens - self._flushed)
        word_offsets = np.cumsum(self._block_words)
        escape_offsets = np.cumsum(self._block_escapes)
        index = [
            word_offsets,
            escape_offsets,
            self._escapes,
            self._bounds,
            self._doc_ids,
            self._null_flags,
        ]
        for section in (*index, [word_offsets[-1], *map(len, index)]):
            self._stream.write(np.asarray(section, _INT64_DTYPE).tobytes())
        self._stream.write(MAGIC)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self._pending)
        encoded = encode(ids[:count])
        self._stream.write(encoded.words.astype("<u8", copy=False).tobytes())
        self._block_words.extend(encoded.block_words.tolist())
        self._block_escapes.extend(encoded.block_escapes.tolist())
        self._escapes.extend(encoded.escapes.tolist())
        self._pending = [ids[count:].copy()]
        self._flushed += count


class ShardReader:
    """Random-access shard reader. Document ``i`` has id ``doc_ids[i]`` and token range ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        n_values = (file.size() - len(MAGIC)) // _INT64_DTYPE.itemsize
        if (
            n_values < _NUM_SECTIONS
            or file.read_at(len(MAGIC), n_values * _INT64_DTYPE.itemsize) != MAGIC
        ):
            raise ValueError("not a complete token shard")
        n_words, *section_lengths = self._numbers(n_values - _NUM_SECTIONS, n_values)
        index = np.split(
            self._numbers(n_words, n_values - _NUM_SECTIONS),
            np.cumsum(section_lengths)[:-1],
        )
        (
            self._word_offsets,
            self._escape_offsets,
            self._escapes,
            self.bounds,
            doc_ids,
            null_flags,
        ) = index
        self.doc_ids = pa.array(doc_ids, mask=null_flags.astype(bool))

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``start:end``. Only the blocks that contain them are fetched and decoded."""
        block_range = [start // BLOCK_IDS, -(-end // BLOCK_IDS)]
        words = self._numbers(*self._word_offsets[block_range]).view("<u8")
        ids = decode(words, self._escapes[slice(*self._escape_offsets[block_range])])
        return ids[start % BLOCK_IDS :][: end - start]

    def _numbers(self, first: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(
                (end - first) * _INT64_DTYPE.itemsize, first * _INT64_DTYPE.itemsize
            ),
            _INT64_DTYPE,
        )
