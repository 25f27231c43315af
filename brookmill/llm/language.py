"""Word-level language identification with a linear-chain conditional random field (CRF).

Based on King and Abney, "Labeling the languages of words in mixed-language documents using weakly supervised methods"
(2013). Emission scores come from a word's affixes, character n-grams and lexicon membership, and learned transition
scores model language switches between adjacent words. Labels exist only at the document level, so the CRF is trained
on synthetic code-switched sequences sampled from the labelled documents.

A word is a token delimited by ASCII whitespace that contains a letter. It is lowercased and stripped of non-letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from brookmill.llm.crf import forward_backward
from brookmill.llm.examples import collect_examples
from brookmill.llm.subwords import to_bucket_indices, hash_subwords
from brookmill.llm.words import (
    WordCache,
    pack_record_groups,
    map_text_blocks,
    bounds_to_segment_ids,
    segment_sum,
)

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (4, 5)
_RESULT_TYPE = "struct<lang: string, score: double, runs: array<struct<lang: string, first_word: bigint, words: bigint>>>"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Model size, training hyperparameters and training sample limits.

    Each step trains on ``runs_per_step`` monolingual runs with an average length of ``mean_run_words`` words.
    """

    max_examples: int = 2_000
    max_bytes: int = 8 << 20
    hash_bits: int = 17
    lexicon_words: int = 500
    steps: int = 150
    runs_per_step: int = 128
    runs_per_sequence: int = 4
    mean_run_words: int = 20
    learning_rate: float = 0.3
    seed: int = 0


class LanguageModel:
    """A CRF with emission ``weights`` per feature and language, and ``transitions`` between ``languages``."""

    def __init__(
        self, texts: pa.Array, labels: pa.Array, settings: LanguageTrainingConfig
    ):
        """Train on non-null texts and their language labels. Languages with no words are skipped."""
        corpora = {
            label: _extract_words(texts.filter(pc.equal(labels, label)))
            for label in labels.unique().to_pylist()
        }
        self.languages = sorted(label for label, words in corpora.items() if len(words))
        self._hash_bits = settings.hash_bits
        self._lexicons = [
            _most_frequent_words(corpora[label], settings.lexicon_words)
            for label in self.languages
        ]
        num_languages = len(self.languages)
        self.weights = np.zeros(
            ((1 << settings.hash_bits) + num_languages, num_languages), np.float32
        )
        self.transitions = np.zeros((num_languages, num_languages), np.float32)
        self._memo = WordCache((np.float32, (num_languages,)))
        if num_languages > 1:
            self._train([corpora[label] for label in self.languages], settings)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``identify_language`` result struct for each text. Texts must be non-null."""
        marginals = np.empty((0, 1))
        bounds = np.zeros(len(texts) + 1, np.int64)
        if self.languages:
            emissions, bounds = self._memo.expand(texts, self._analyse)
            marginals = forward_backward(
                emissions, _sequence_start_mask(bounds), self.transitions
            ).marginals
        language_names = pa.array([*self.languages, UNDETERMINED])
        word_counts = np.diff(bounds)
        text_indices = bounds_to_segment_ids(bounds)
        mean_marginals = (
            segment_sum(text_indices, marginals, len(texts))
            / np.maximum(word_counts, 1)[:, None]
        )
        dominant_languages = language_names.take(
            np.where(
                word_counts > 0, mean_marginals.argmax(axis=1), len(self.languages)
            )
        )

        labels = marginals.argmax(axis=1)
        run_starts = np.flatnonzero(
            _sequence_start_mask(bounds) | (np.diff(labels, prepend=-1) != 0)
        )
        run_fields = [
            language_names.take(labels[run_starts]),
            run_starts - bounds[text_indices[run_starts]],
            np.diff(run_starts, append=len(labels)),
        ]
        runs = pa.StructArray.from_arrays(run_fields, ["lang", "first_word", "words"])
        runs_per_text = pa.ListArray.from_arrays(
            np.searchsorted(run_starts, bounds).astype(np.int32), runs
        )
        fields = [
            dominant_languages,
            mean_marginals.max(axis=1).clip(0, 1),
            runs_per_text,
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "runs"])

    def _analyse(self, tokens: pa.Array) -> pa.Array:
        is_word = _has_letter(tokens)
        words = _normalize_words(tokens.filter(is_word))
        return pack_record_groups(
            self._emissions(*self._features(words)),
            is_word.to_numpy(zero_copy_only=False),
        )

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as parallel word and feature indices, plus each word's L2 normalization factor."""
        word_indices, hashes = hash_subwords(words, _NGRAM_SIZES, _AFFIX_SIZES)
        in_lexicon = [
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            for lexicon in self._lexicons
        ]
        lexicon_indices, matched_word_indices = np.nonzero(in_lexicon)
        word_indices = np.append(word_indices, matched_word_indices)
        feature_indices = np.append(
            to_bucket_indices(hashes, self._hash_bits),
            (1 << self._hash_bits) + lexicon_indices,
        )
        return word_indices, feature_indices, np.bincount(word_indices)[:, None] ** -0.5

    def _emissions(
        self, word_indices: np.ndarray, feature_indices: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        return (
            segment_sum(
                word_indices, self.weights.take(feature_indices, axis=0), len(scale)
            )
            * scale
        ).astype(np.float32)

    def _train(self, corpora: list[pa.Array], settings: LanguageTrainingConfig) -> None:
        """Maximize conditional log-likelihood with AdaGrad. The gradient is observed minus expected feature counts."""
        rng = np.random.default_rng(settings.seed)
        parameters = (self.weights, self.transitions)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(settings.steps):
            words, labels, start_mask = _sample_code_switched_sequences(
                corpora, settings, rng
            )
            word_indices, feature_indices, scale = self._features(words)
            posterior = forward_backward(
                self._emissions(word_indices, feature_indices, scale),
                start_mask,
                self.transitions,
            )
            one_hot = np.eye(len(corpora))[labels]
            transition_mask = ~start_mask[1:]
            gradients = (
                segment_sum(
                    feature_indices,
                    ((one_hot - posterior.marginals) * scale)[word_indices],
                    len(self.weights),
                ),
                one_hot[:-1][transition_mask].T @ one_hot[1:][transition_mask]
                - posterior.expected_transitions(start_mask, self.transitions),
            )
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                accumulator += gradient**2
                parameter += settings.learning_rate * gradient / np.sqrt(accumulator)


def fit_languages(
    documents: DataFrame, settings: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on a bounded sample of the rows with non-null ``text`` and ``lang``.

    Rows are deduplicated and other columns are ignored. Empty input produces a model with no languages.
    """
    labelled = documents.select("text", col("lang").alias("label"))
    examples = collect_examples(labelled, settings.max_examples, settings.max_bytes)
    return LanguageModel(
        examples["text"].combine_chunks(), examples["label"].combine_chunks(), settings
    )


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the dominant ``lang``, its expected fraction of the words as ``score``, and ``runs``.

    A run is a span of consecutive words with the same most likely language. Ties go to the language that sorts first.
    The result is ``und`` with score 0 and no runs if the text is null or has no letters, or the model has no languages.
    The text is never truncated and no other column is used, so duplicate rows get the same result.
    """
    return map_text_blocks(text, model.identify, _RESULT_TYPE)


def _sample_code_switched_sequences(
    corpora: list[pa.Array], settings: LanguageTrainingConfig, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Sample code-switched sequences and return their words, per-word language labels and sequence start mask."""
    languages = rng.integers(len(corpora), size=settings.runs_per_step)
    sources = [corpora[language] for language in languages]
    runs = [
        corpus.slice(
            rng.integers(len(corpus)), rng.geometric(1 / settings.mean_run_words)
        )
        for corpus in sources
    ]
    bounds = np.cumsum([0, *map(len, runs)])
    sequence_bounds = np.append(bounds[: -1 : settings.runs_per_sequence], bounds[-1])
    return (
        pa.concat_arrays(runs),
        languages[bounds_to_segment_ids(bounds)],
        _sequence_start_mask(sequence_bounds),
    )


def _sequence_start_mask(bounds: np.ndarray) -> np.ndarray:
    return np.bincount(bounds)[:-1] > 0


def _has_letter(tokens: pa.Array) -> pa.Array:
    return pc.match_substring_regex(tokens, r"\pL")


def _normalize_words(tokens: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(tokens, r"[^\pL\pM]+", "")).cast(
        pa.large_string()
    )


def _extract_words(texts: pa.Array) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts).flatten()
    return _normalize_words(tokens.filter(_has_letter(tokens)))


def _most_frequent_words(words: pa.Array, limit: int) -> pa.Array:
    word_counts = words.value_counts().sort("descending", by="counts")
    return pa.concat_arrays(
        [word_counts.field("values")[:limit]]
    )  # Copy the slice to avoid serializing all words
