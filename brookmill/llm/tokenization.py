"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from brookmill.llm.words import WordCache, pack_record_groups, iter_text_blocks

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_LINE = 128
_SEPARATOR = " ~ "


class TextEncoder:
    """Encodes texts without truncation or special tokens, and appends ``end_id`` to each.

    The file is read once on the driver, so executors do not need a copy. Set ``word_by_word`` for a tokenizer
    that drops whitespace and never merges across it: the token ids are the same, but each distinct word is
    encoded only once.
    """

    def __init__(self, path: str | Path, end_id: int, word_by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memo = WordCache(TOKEN_ID_DTYPE) if word_by_word else None
        self._separator_ids = self._ids_of(_SEPARATOR)
        if word_by_word and len(self._separator_ids) != 1:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )

    @classmethod
    def word_bpe(cls, end_id: int, folder: str | None = None) -> TextEncoder:
        """Load the uncased 49,408-token BPE vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
            end_id,
            word_by_word=True,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and the offsets that delimit each text."""
        if self._memo:
            ids, offsets = self._memo.expand(texts, self._encode_words)
        else:
            ids, counts = self._encode_each(texts.to_pylist())
            offsets = np.append(0, np.cumsum(counts))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the id and token ids of each document in a partition. Null text is encoded as just the end id."""
        for batch in batches:
            blocks = map(self.encode, iter_text_blocks(batch["text"]))
            ids_per_document = chain.from_iterable(
                np.split(ids, offsets[1:])[:-1] for ids, offsets in blocks
            )
            yield from zip(batch["doc_id"].to_pylist(), ids_per_document, strict=True)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-delimited lines, since per-call overhead exceeds the cost of encoding one word."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task has only one core
        lines = np.array_split(
            words.to_numpy(zero_copy_only=False), 1 + len(words) // _WORDS_PER_LINE
        )
        texts = [_SEPARATOR.join([*line, ""]) for line in lines]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids, counts = zip(
            *(
                self._split_line(line, tokens.ids)
                for line, tokens in zip(lines, encoded, strict=True)
            )
        )
        return pack_record_groups(np.concatenate(ids), np.concatenate(counts))

    def _split_line(
        self, words: np.ndarray, line_ids: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(line_ids, TOKEN_ID_DTYPE)
        separator_indices = np.flatnonzero(ids == self._separator_ids[0])
        if len(separator_indices) == len(words):
            return (
                np.delete(ids, separator_indices),
                np.diff(separator_indices, prepend=-1) - 1,
            )
        return self._encode_each(
            words
        )  # A word contains the separator, so fall back to encoding words individually

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ids_of(text) for text in texts]
        return np.fromiter(
            chain.from_iterable(ids_per_text), TOKEN_ID_DTYPE
        ), np.fromiter(map(len, ids_per_text), np.int64)
