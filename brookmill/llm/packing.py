"""Harmonic packing of documents into training sequences (Lee and Lee, "A simple on-line bin-packing algorithm").

A piece is in size class k if k pieces of its length fit in a sequence and k + 1 do not, so class k covers the lengths
in (capacity / (k + 1), capacity / k]. A sequence of class k is closed when it holds k pieces. This needs no search
and no shuffle, and each task keeps only one open sequence per class.

Plain harmonic packing can waste up to half a sequence on long pieces. To limit padding, a document that would leave
too much slack is split to fill a slot of the next class exactly, and the remainder is reclassified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brookmill.llm.tokenization import TOKEN_ID_DTYPE, TextEncoder
from brookmill.llm.words import WorkerCachedModel

MIXED_CLASS = 0

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, size_class int, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_SEQUENCE_BITS = 33
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    max_slack: int = 16,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens, without a shuffle.

    Return one row per sequence: ``sequence_id`` (unique, not consecutive), ``size_class``, ``n_tokens``, the ordered
    ``pieces``, and ``ids`` as little-endian unsigned 32-bit integers. ``ids`` is padded to ``capacity`` with
    ``pad_id``, unless ``n_tokens`` is a power of two and therefore already a valid batch shape. A document leaves at
    most ``max_slack`` tokens of its slots unused; increase it for fewer splits and more padding.

    Every token belongs to exactly one piece. A null or empty text encodes to just the end token, and a long text fills
    whole sequences first. Duplicate rows are packed separately, null ids are preserved, other columns are ignored, and
    empty input produces no sequences.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    cached_encoder = WorkerCachedModel(encoder)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(doc_id, len(ids), start, ids[start:end].copy())
            for doc_id, ids in cached_encoder.get().encode_documents(batches)
            for start, end in split_into_slots(len(ids), capacity, max_slack)
        )
        indexed_bins = enumerate(
            fill_bins(pieces, capacity),
            TaskContext.get().partitionId() << _SEQUENCE_BITS,
        )
        rows = (
            _build_sequence_row(sequence_id, size_class, bin_pieces, capacity, pad_id)
            for sequence_id, (size_class, bin_pieces) in indexed_bins
        )
        while batch_rows := list(islice(rows, 1 + _TOKENS_PER_BATCH // capacity)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    # Sort for determinism, so a task retried after executor loss builds the same sequences.
    sorted_documents = documents.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_documents.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, slicing ``ids`` by the piece's ``offset`` and ``length``."""
    pieces = sequences.select("sequence_id", "size_class", "ids", inline("pieces"))
    byte_offset, byte_length = (
        col(name).cast("int") * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
    )
    return pieces.withColumn("ids", substring("ids", byte_offset + 1, byte_length))


def split_into_slots(
    length: int, capacity: int, max_slack: int
) -> Iterator[tuple[int, int]]:
    """Split a document into (start, end) token ranges. All but the last exactly fill a slot of their size class."""
    start = 0
    while remaining := length - start:
        size_class = capacity // remaining
        fits = size_class > 0 and capacity // size_class - remaining <= max_slack
        end = start + (remaining if fits else capacity // (size_class + 1))
        yield start, end
        start = end


def fill_bins(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each sequence's size class and pieces. Bins still open at the end are repacked as ``MIXED_CLASS``."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // len(piece.ids)
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    for bin_pieces in _pack_leftovers(
        (piece for size_class in sorted(open_bins) for piece in open_bins[size_class]),
        capacity,
    ):
        yield MIXED_CLASS, bin_pieces


def _pack_leftovers(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    bin_pieces, remaining_capacity = [], capacity
    for piece in pieces:
        if len(piece.ids) >= remaining_capacity:
            yield [*bin_pieces, piece._replace(ids=piece.ids[:remaining_capacity])]
            piece = piece._replace(
                start=piece.start + remaining_capacity,
                ids=piece.ids[remaining_capacity:],
            )
            bin_pieces, remaining_capacity = [], capacity
        if len(piece.ids):
            bin_pieces.append(piece)
            remaining_capacity -= len(piece.ids)
    if bin_pieces:
        yield bin_pieces


def _build_sequence_row(
    sequence_id: int, size_class: int, pieces: list[Piece], capacity: int, pad_id: int
) -> dict:
    piece_records, n_tokens = [], 0
    for piece in pieces:
        piece_records.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, TOKEN_ID_DTYPE
    )
    ids = np.concatenate([*(piece.ids for piece in pieces), padding]).tobytes()
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": n_tokens,
        "ids": ids,
        "pieces": piece_records,
    }
