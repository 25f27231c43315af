"""Topic clustering of text lines into themes.

The model is a mixture of word distributions, one per theme, fitted by expectation-maximization (Nigam et al., "Text
Classification from Labeled and Unlabeled Documents using EM", 2000). On lines of about a dozen words it finds themes
where k-means only splits on the most frequent words. Feature hashing keeps the broadcast model and the collected
counts at a fixed size regardless of the input size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from brookmill.functions.text import WORD_SEPARATORS
from brookmill.operators.ordering import top_per_key
from brookmill.session import cached, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_NUM_FEATURES = 1 << 16
_INITIAL_NOISE = 0.3


def assign_themes(
    lines: DataFrame,
    num_themes: int,
    seed: int,
    tolerance: float = 0.005,
    max_passes: int = 200,
) -> DataFrame:
    """Return each distinct ``line`` with its ``copies``, distinct ``words`` and ``theme`` (null if it has no words).

    Lines are deduplicated before fitting so that boilerplate cannot bias a theme. Fitting converges when a pass
    reassigns at most a ``tolerance`` fraction of all words, or stops with a warning after ``max_passes``.
    """
    words = array_distinct(array_remove(split("line", WORD_SEPARATORS), ""))
    features = transform(
        "words", lambda word: pmod(F.hash(lower(word)), lit(_NUM_FEATURES))
    ).alias("features")
    documents = materialize(
        lines.groupBy("line").agg(count("*").alias("copies")).withColumn("words", words)
    )
    model = np.random.default_rng(seed).normal(
        0, _INITIAL_NOISE, (num_themes, _NUM_FEATURES)
    )
    with cached(documents.select(features)) as vectors:
        counts = np.zeros_like(model)
        for _ in range(max_passes):
            previous_counts, counts = counts, _compute_expected_counts(vectors, model)
            model = _compute_log_probabilities(counts)
            if np.abs(counts - previous_counts).sum() / 2 <= tolerance * counts.sum():
                break
        else:
            log.warning("the themes had not settled after %d passes", max_passes)
    broadcast_model = lines.sparkSession.sparkContext.broadcast(model)

    def predict_theme(batch: pa.Array) -> pa.Array:
        return pa.array(
            _compute_posteriors(batch, broadcast_model.value).argmax(axis=0), pa.int32()
        )

    theme = when(size("words") > 0, arrow_udf(predict_theme, "int")(features))
    return materialize(documents.withColumn("theme", theme))


def describe_themes(assignments: DataFrame, words: int) -> DataFrame:
    """Summarize each theme: its line count, ``typical_words``, and a ``proposed_keyword`` with its line count.

    Words are ranked by their contribution to the theme's KL divergence from the corpus, so a typical word is both
    frequent in the theme and less frequent elsewhere. Lines without a theme are counted under the null theme.
    """
    theme_sizes = assignments.groupBy("theme").agg(
        count("*").alias("texts"), F.sum("copies").alias("lines")
    )
    word_counts = (
        assignments.select("theme", "copies", explode("words").alias("word"))
        .groupBy("theme", "word")
        .agg(count("*").alias("uses"), F.sum("copies").alias("word_lines"))
        .withColumn("all_uses", F.sum("uses").over(Window.partitionBy("word")))
    )
    theme_freq = col("uses") / col("texts")
    corpus_freq = col("all_uses") / assignments.select(count("*")).scalar()
    word_stats = word_counts.join(
        broadcast(theme_sizes), "theme"
    )  # Safe to broadcast: one row per theme
    scored = word_stats.withColumn(
        "score", theme_freq * F.log(theme_freq / corpus_freq)
    )
    ranked = sort_array(collect_list(struct("place", "word", "word_lines")))
    top_words = top_per_key(
        scored, ["theme"], [desc("score"), "word"], words, into="place"
    )
    return theme_sizes.join(
        top_words.groupBy("theme").agg(ranked.alias("ranked")), "theme", "left"
    ).select(
        "theme",
        "lines",
        coalesce("ranked.word", array()).alias("typical_words"),
        get("ranked.word", 0).alias("proposed_keyword"),
        get("ranked.word_lines", 0).alias("keyword_lines"),
    )


def _compute_posteriors(lines: pa.ListArray, model: np.ndarray) -> np.ndarray:
    """Return the posterior probability of each theme for each line, with shape (themes, lines)."""
    features = lines.flatten().to_numpy()
    line_indices = lines.value_parent_indices().to_numpy()
    log_likelihoods = np.stack(
        [
            np.bincount(line_indices, log_probs[features], len(lines))
            for log_probs in model
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return likelihoods / likelihoods.sum(axis=0)


def _compute_expected_counts(vectors: DataFrame, model: np.ndarray) -> np.ndarray:
    """Run one E-step: count features per theme, weighting each line by its posteriors under ``model``."""
    columns = [f"theme_{index}" for index in range(len(model))]
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(broadcast_model.value)
        for (lines,) in (batch.columns for batch in batches):
            features, line_indices = (
                lines.flatten().to_numpy(),
                lines.value_parent_indices().to_numpy(),
            )
            sums += [
                np.bincount(features, posteriors[line_indices], _NUM_FEATURES)
                for posteriors in _compute_posteriors(lines, broadcast_model.value)
            ]
        nonzero_features = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_features, *sums[:, nonzero_features]], ["feature", *columns]
        )

    schema = ", ".join(["feature bigint", *(f"{name} double" for name in columns)])
    features, *totals = (
        vectors.mapInArrow(count_features, schema)
        .groupBy("feature")
        .sum(*columns)
        .toArrow()
        .columns
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model)
    counts[:, features.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def _compute_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return each theme's word log-probabilities, smoothed towards the corpus to limit the influence of rare words."""
    smoothed = counts + counts.mean(axis=0) + 1
    totals = smoothed[:, counts.any(axis=0)].sum(axis=1, keepdims=True)
    return np.log(smoothed / np.maximum(totals, 1))
