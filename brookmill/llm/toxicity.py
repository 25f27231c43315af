"""Toxicity scoring based on clauses matched by the abuse grammar.

Each match is weighted by the product of its factors, and a text's evidence is the sum of those weights. Evidence is
normalized by text length, since long benign texts also match occasionally, then mapped to a probability by a logistic
function. Without labels, the grammar's default lexicon and factors apply. Training on labels adds insults to the
lexicon and fits the factors and logistic parameters, using the defaults as priors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from brookmill.llm.abuse_grammar import (
    FACTORS,
    HARM,
    INSULT,
    QUOTE,
    STOP,
    build_abuse_grammar,
)
from brookmill.llm.abuse_lexicon import Lexicon, learn_insults
from brookmill.llm.examples import sample_labelled_texts
from brookmill.llm.words import map_text_blocks

TOXICITY_THRESHOLD = 0.5

# Indicator matrix with one row per factor bitmask and one column per factor.
_HAS_FACTOR = np.arange(1 << len(FACTORS))[:, None] >> np.arange(len(FACTORS)) & 1

# Parameter layout: logistic intercept and slope, length normalization exponent, then the log of each factor.
_PRIOR_MEAN = np.array([-4.5, 6.0, 0.5, *np.log(list(FACTORS.values()))])
_PRIOR_STD = np.array([2.0, 3.0, 0.3, *[0.3] * len(FACTORS)])
_LENGTH_NORM_WORDS = 100
_FITTING_STEPS = 60


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Size limits for the labelled sample and for the candidate insults and occurrences evaluated together."""

    max_examples: int = 20_000
    max_candidates: int = 50_000
    max_uses: int = 1_000_000


class ToxicityModel:
    """Toxicity classifier: a ``lexicon``, the composed grammar, and ``parameters`` mapping matches to a probability."""

    def __init__(
        self, lexicon: Lexicon | None = None, parameters: np.ndarray = _PRIOR_MEAN
    ):
        self.lexicon = lexicon or Lexicon()
        self.parameters = parameters
        self._grammar = build_abuse_grammar()

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text. Texts must be non-null."""
        return pa.array(_sigmoid(_compute_logits(self.parameters, self.tally(texts))))

    def tally(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: match counts by factor set, then the token count (words and punctuation)."""
        token_classes, text_bounds = self.lexicon.classes(
            pc.replace_substring(texts, "\n", " . ")
        )
        features = np.zeros((len(texts), len(_HAS_FACTOR) + 1), np.int64)
        features[:, -1] = np.diff(text_bounds)
        clause_bounds = np.union1d(
            text_bounds, np.flatnonzero(token_classes == STOP) + 1
        )
        quote_positions = np.flatnonzero(token_classes == QUOTE)
        # Skip clauses without an insult or harm verb, since they have no accepting path.
        trigger_positions = np.flatnonzero(
            (token_classes == INSULT) | (token_classes == HARM)
        )
        clause_ids = np.unique(
            np.searchsorted(clause_bounds, trigger_positions, "right") - 1
        )
        starts = clause_bounds[clause_ids]
        ends = clause_bounds[clause_ids + 1]
        text_ids = np.searchsorted(text_bounds, starts, "right") - 1
        # Reopen a multi-sentence quotation at the start of each sentence. Ignore quotations that are never closed.
        text_quote_start, clause_quote_start, text_quote_end = np.searchsorted(
            quote_positions, [text_bounds[text_ids], starts, text_bounds[text_ids + 1]]
        )
        starts_in_quote = ((clause_quote_start - text_quote_start) % 2 == 1) & (
            clause_quote_start < text_quote_end
        )
        for text_id, start, end, is_quoted in zip(
            text_ids, starts, ends, starts_in_quote.tolist(), strict=True
        ):
            for factors, count in self._grammar.weigh(
                [QUOTE] * is_quoted + token_classes[start:end].tolist()
            ).items():
                features[text_id, factors] += count
        return features


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Rows with a null id, text or label are skipped, duplicate ids count once, and other columns are ignored. With no
    examples, the grammar keeps its defaults.
    """
    examples = sample_labelled_texts(documents, labels, config.max_examples)
    model = ToxicityModel(
        Lexicon(learn_insults(examples, config.max_candidates, config.max_uses))
    )
    features_col = map_text_blocks(
        col("text"), lambda texts: pa.array(list(model.tally(texts))), "array<bigint>"
    )
    training_table = examples.select(
        xxhash64("text", "label").alias("draw"), "label", features_col.alias("tally")
    ).toArrow()
    training_table = training_table.sort_by("draw")
    features = (
        training_table["tally"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_HAS_FACTOR) + 1)
    )
    return ToxicityModel(
        model.lexicon, _fit_map_parameters(features, training_table["label"].to_numpy())
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return a text's toxicity probability. It depends only on the text's clauses, so equal texts get equal scores.

    Null and empty texts get the same score as any other text with no matches. Long texts are scanned in full,
    without truncation.
    """
    return map_text_blocks(text, model.scores, "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving all columns and duplicates.

    Rows scoring exactly the threshold are dropped. Ids are not used, and empty input returns an empty result.
    """
    return documents.filter(toxicity_score(col("text"), model) < threshold)


def _compute_logits(parameters: np.ndarray, features: np.ndarray) -> np.ndarray:
    intercept, slope, length_exponent, *log_factors = parameters
    evidence = features[:, :-1] @ np.exp(_HAS_FACTOR @ log_factors)
    return intercept + slope * np.log1p(
        evidence / (1 + features[:, -1] / _LENGTH_NORM_WORDS) ** length_exponent
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_map_parameters(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Maximize the log-posterior with Gauss-Newton, limiting each step to one prior standard deviation."""
    parameters, features, epsilon = _PRIOR_MEAN.copy(), features.astype(float), 1e-6
    for _ in range(_FITTING_STEPS):
        logits = _compute_logits(parameters, features)
        perturbed = parameters + epsilon * np.eye(len(parameters))
        jacobian = (
            np.array([_compute_logits(row, features) - logits for row in perturbed])
            / epsilon
        )
        predicted = _sigmoid(logits)
        gradient = (
            jacobian @ (labels - predicted) - (parameters - _PRIOR_MEAN) / _PRIOR_STD**2
        )
        hessian = (jacobian * predicted * (1 - predicted)) @ jacobian.T + np.diag(
            _PRIOR_STD**-2
        )
        step = np.linalg.solve(hessian, gradient) / 2
        parameters += step / max(1, np.abs(step / _PRIOR_STD).max())
    return parameters
