"""Map tokens to word classes for the abuse grammar, and learn additional insults from labelled documents.

A learned term is a word or a stem followed by ``*``. Stems generalize from a few examples to a word's other forms.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    left,
    lit,
    size,
    when,
    xxhash64,
)

from brookmill.llm.abuse_grammar import INSULT, SEED_WORDS, WORD
from brookmill.llm.words import WordCache, pack_record_groups, map_text_blocks
from brookmill.session import materialize

_WORD_PATTERN = r"[^\W\d_]+(?:'[^\W\d_]+)*+"
_WORD_RE = re.compile(_WORD_PATTERN)
_WORD_OR_PUNCTUATION_RE = re.compile(f'{_WORD_PATTERN}|["“”„«»,:.!?;]')
_STEM_LENGTHS = range(3, 9)

# Candidate terms need a minimum support and precision on toxic examples. Stems must also match several word forms.
_MIN_TOXIC_OCCURRENCES = 3
_MIN_PRECISION = 0.7
_MIN_FORMS = 3

# Minimum marginal gain over the terms already selected, measured in toxic examples covered.
_MIN_GAIN = 0.4


class Lexicon:
    """Maps words and punctuation marks to word classes."""

    def __init__(self, learned_insults: Iterable[str] = ()):
        self.learned_insults = sorted(learned_insults)
        seed_classes = {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self._classes = dict.fromkeys(self.learned_insults, INSULT) | seed_classes
        self._stem_heads = {
            term[: _STEM_LENGTHS[0]]
            for term in self.learned_insults
            if term.endswith("*")
        }
        self._memo = WordCache(np.uint8)

    def classes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word classes and each text's offsets into it. Texts must be non-null."""
        return self._memo.expand(texts, self._analyse)

    def _analyse(self, chunks: pa.Array) -> pa.Array:
        token_lists = [
            _WORD_OR_PUNCTUATION_RE.findall(_normalize_text(chunk))
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        classes = np.fromiter(
            map(self._class_of, chain.from_iterable(token_lists)), np.uint8
        )
        return pack_record_groups(classes, list(map(len, token_lists)))

    def _class_of(self, word: str) -> int:
        if word in self._classes:
            return self._classes[word]
        matches_stem = word[: _STEM_LENGTHS[0]] in self._stem_heads and any(
            map(self._classes.__contains__, _generate_stems(word))
        )
        return INSULT if matches_stem else WORD


def learn_insults(
    examples: DataFrame, max_candidates: int, max_occurrences: int
) -> list[str]:
    """Learn the terms in ``text`` that predict a ``label`` of 1.

    Spark counts all words and stems by label. The top ``max_candidates`` terms, capped at ``max_occurrences`` total
    occurrences, are then evaluated in descending order of precision. A term is selected if it covers toxic examples
    that the seed words and earlier terms do not. This excludes words that merely co-occur with insults.
    """
    words = map_text_blocks(col("text"), _extract_distinct_words, "array<string>")
    tokenized = examples.select(
        xxhash64("text").alias("example"), "label", words.alias("words")
    )
    # With a plain explode, a second Python worker would tokenize every text again just to filter out empty arrays.
    occurrences = tokenized.select(
        "example",
        "label",
        size("words").alias("length"),
        explode_outer("words").alias("word"),
    )
    candidates = _rank_candidate_terms(occurrences, max_candidates, max_occurrences)
    seeds = SEED_WORDS[INSULT].split()
    vocabulary = sorted({*seeds, *chain.from_iterable(candidates.values())})
    vocabulary_df = broadcast(
        examples.sparkSession.createDataFrame(pa.table({"word": vocabulary}))
    )
    matches = occurrences.join(vocabulary_df, "word", "semi").distinct().toArrow()
    return list(_select_terms_by_gain(seeds, candidates, matches))


def _rank_candidate_terms(
    occurrences: DataFrame, max_candidates: int, max_occurrences: int
) -> dict[str, list[str]]:
    """Map each candidate term to the words it matches, in descending order of smoothed precision."""
    n_toxic, n_total = col("toxic"), col("used")
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), count("*").alias("used")
        )
    )
    stems = (
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    forms = word_counts.withColumn("term", explode(array("word", *stems))).dropna()
    aggs = (
        F.sum(n_toxic).alias("toxic"),
        F.sum(n_total).alias("used"),
        count("*").alias("forms"),
    )
    term_counts = (
        forms.groupBy("term")
        .agg(*aggs)
        .filter(~col("term").endswith("*") | (col("forms") >= _MIN_FORMS))
    )
    eligible = term_counts.filter(
        (n_toxic >= _MIN_TOXIC_OCCURRENCES) & (n_toxic >= _MIN_PRECISION * n_total)
    )
    # Smooth with non-toxic pseudocounts so that well-supported terms outrank rare ones with high precision by chance.
    top_terms = (
        eligible.orderBy(desc(n_toxic / (n_total + 4)), "term")
        .limit(max_candidates)
        .toArrow()
    )
    top_terms = top_terms.filter(
        np.cumsum(top_terms["used"].to_numpy()) <= max_occurrences
    ).select(["term"])
    candidates = {term: [] for term in top_terms["term"].to_pylist()}
    for form in forms.join(
        broadcast(occurrences.sparkSession.createDataFrame(top_terms)), "term"
    ).collect():
        candidates[form.term].append(form.word)
    return candidates


def _select_terms_by_gain(
    seeds: list[str], candidates: dict[str, list[str]], occurrences: pa.Table
) -> Iterator[str]:
    _, first_rows, example_indices = np.unique(
        occurrences["example"].to_numpy(), return_index=True, return_inverse=True
    )
    is_toxic = np.bincount(example_indices, occurrences["label"].to_numpy()) > 0
    # Longer examples need more matching words to reach the same coverage.
    length_norms = 2 + occurrences["length"].to_numpy()[first_rows] / 100
    examples_by_word = defaultdict(list)
    for word, example in zip(
        occurrences["word"].to_numpy(), example_indices.tolist(), strict=True
    ):
        examples_by_word[word].append(example)

    def compute_coverage(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the examples matching ``words`` and the coverage of each, ignoring words already selected."""
        postings = np.fromiter(
            chain.from_iterable(examples_by_word.get(word, ()) for word in words),
            np.int64,
        )
        examples, counts = np.unique(postings, return_counts=True)
        return examples, 1 - np.exp(-counts / length_norms[examples])

    # The remaining reward for each toxic example, or the remaining penalty for each non-toxic one.
    residuals = np.where(is_toxic, 1.0, -1.0)
    for term, words in [(None, seeds), *candidates.items()]:
        examples, coverage = compute_coverage(words)
        if term is None or residuals[examples] @ coverage >= _MIN_GAIN:
            residuals[examples] *= 1 - coverage
            for word in words:
                examples_by_word.pop(word, None)
            if term:
                yield term


def _generate_stems(word: str) -> Iterator[str]:
    return (f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word))


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _extract_distinct_words(texts: pa.Array) -> pa.Array:
    joined = [
        " ".join(set(_WORD_RE.findall(_normalize_text(text.as_py())))) or None
        for text in texts
    ]
    return pc.split_pattern(pa.array(joined, pa.string()), " ")
