"""A fastText-style document quality classifier using supervised subword embeddings.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2017). Words, character n-grams and word
bigrams are hashed into one embedding table. A word vector is the mean of the word and n-gram embeddings. A document
vector is the mean of its word, bigram and end-of-text vectors, and a softmax layer maps it to class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from brookmill.llm.examples import collect_examples, sample_labelled_texts
from brookmill.llm.subwords import (
    to_bucket_indices,
    combine_hashes,
    hash_subwords,
    hash_words,
)
from brookmill.llm.words import (
    WordCache,
    pack_record_groups,
    map_text_blocks,
    bounds_to_segment_ids,
    segment_sum,
)

_NUM_CLASSES = 2

# Two reserved rows after the hash buckets. Bigrams of identical words share one embedding, so repetition is learned
# once rather than per word. The end-of-text marker has more weight in shorter texts.
_DOUBLED_WORD, _END_OF_TEXT = -2, -1

_WORD_RECORD_DTYPE = np.dtype(
    [("hash", np.uint64), ("logits", np.float32, _NUM_CLASSES)]
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model size, training hyperparameters and training sample limits."""

    max_examples: int = 4_000
    max_bytes: int = 16 << 20
    dimensions: int = 8
    hash_bits: int = 18
    ngram_sizes: tuple[int, ...] = (1, 2, 3)
    steps: int = 20_000
    learning_rate: float = 0.5
    seed: int = 0


class QualityModel:
    """An embedding table with a softmax output layer. An untrained model scores every text 0.5."""

    def __init__(self, settings: QualityTrainingConfig):
        self._settings = settings
        shape = ((1 << settings.hash_bits) + 2, settings.dimensions)
        self.vectors = (
            np.random.default_rng(settings.seed)
            .uniform(-1, 1, shape)
            .astype(np.float32)
            / shape[1]
        )
        self.output = np.zeros((settings.dimensions, _NUM_CLASSES), np.float32)
        self._memo = WordCache(_WORD_RECORD_DTYPE)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> QualityModel:
        """Minimize cross-entropy with SGD, one text per step, decaying the learning rate linearly to zero."""
        settings = self._settings
        bags = [self._bag(words.values) for words in pc.ascii_split_whitespace(texts)]
        sample_indices = (
            np.random.default_rng(settings.seed).integers(
                len(bags), size=settings.steps
            )
            if bags
            else ()
        )
        for step, sample_index in enumerate(sample_indices):
            rows, weights = bags[sample_index]
            embeddings = self.vectors.take(rows, axis=0)
            hidden = weights @ embeddings
            error = _softmax(hidden @ self.output)
            error[labels[sample_index]] -= 1
            error *= settings.learning_rate * (1 - step / settings.steps)
            self.vectors[rows] = embeddings - np.outer(weights, self.output @ error)
            self.output -= np.outer(hidden, error)
        self._memo = WordCache(_WORD_RECORD_DTYPE)
        return self

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text. Texts must be non-null."""
        # The output layer is linear, so it is applied before averaging, once per distinct word.
        words, bounds = self._memo.expand(texts, self._analyse)
        text_indices = bounds_to_segment_ids(bounds)
        bigram_mask = text_indices[:-1] == text_indices[1:]
        bigram_logits = (self.vectors @ self.output)[
            self._pair_rows(words["hash"])[bigram_mask]
        ]
        logit_sums = (
            segment_sum(text_indices, words["logits"], len(texts))
            + self.vectors[_END_OF_TEXT] @ self.output
        )
        logit_sums += segment_sum(
            text_indices[1:][bigram_mask], bigram_logits, len(texts)
        )
        return pa.array(
            _softmax(logit_sums / np.maximum(1, 2 * np.diff(bounds))[:, None])[:, 1]
        )

    def _analyse(self, words: pa.Array) -> pa.Array:
        word_indices, rows = self._subword_rows(words)
        records = np.empty(len(words), _WORD_RECORD_DTYPE)
        records["hash"] = hash_words(words)
        records["logits"] = segment_sum(
            word_indices, self.vectors.take(rows, axis=0) @ self.output, len(words)
        )
        records["logits"] /= np.bincount(word_indices)[:, None]
        return pack_record_groups(records, np.ones(len(words)))

    def _bag(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct embedding row indices and their mean-pooling weights."""
        encoded = words.filter(pc.not_equal(words, "")).dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        word_indices, subword_rows = self._subword_rows(encoded.dictionary)
        bigram_and_end_rows = np.append(
            self._pair_rows(hash_words(encoded.dictionary)[token_ids]), _END_OF_TEXT
        )
        weights = np.append(
            (np.bincount(token_ids) / np.bincount(word_indices))[word_indices],
            np.ones(len(bigram_and_end_rows)),
        )
        rows, inverse_indices = np.unique(
            np.append(subword_rows, bigram_and_end_rows), return_inverse=True
        )
        return rows.astype(np.int32), (
            np.bincount(inverse_indices, weights) / weights.sum()
        ).astype(np.float32)

    def _subword_rows(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_indices, hashes = hash_subwords(words, self._settings.ngram_sizes)
        return word_indices, to_bucket_indices(hashes, self._settings.hash_bits)

    def _pair_rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = to_bucket_indices(
            combine_hashes(hashes[:-1], hashes[1:]), self._settings.hash_bits
        )
        return np.where(hashes[:-1] == hashes[1:], _DOUBLED_WORD, rows)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Rows with a null id, text or label are skipped, duplicates are dropped, and other columns are ignored. With no
    training examples, the model scores every text 0.5.
    """
    labelled = sample_labelled_texts(documents, labels, settings.max_examples)
    examples = collect_examples(labelled, settings.max_examples, settings.max_bytes)
    return QualityModel(settings).fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy()
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability of label 1. It depends only on the full text, so identical texts get identical scores.

    A null or empty text is scored on the end-of-text marker alone. All words are weighted equally, even in long texts.
    """
    return map_text_blocks(text, model.scores, "double")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
