"""Train a classifier on routed lines to predict labels for lines that match no keyword."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit

from brookmill.functions.text import WORD_SEPARATORS
from brookmill.session import cached

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_FEATURES = 1 << 17
# Most features never occur, so add-one (Laplace) smoothing would dominate the counts of small classes.
_SMOOTHING = 0.05


def train_router(
    labelled_lines: DataFrame, keywords: Sequence[str]
) -> PipelineModel | None:
    """Train a naive Bayes model to predict ``label`` from ``line``. Return None for empty input.

    The tokenizer strips keywords from all input, forcing the model to learn from the surrounding words. Examples are
    deduplicated so that a heavily repeated line does not dominate its label's word counts.
    """
    separators = "|".join([*map(re.escape, keywords), WORD_SEPARATORS])
    feature_stages = [
        RegexTokenizer(
            inputCol="line", outputCol="words", pattern=separators, toLowercase=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
    ]
    with cached(labelled_lines.select("label", "line").distinct()) as examples:
        labels = sorted(
            label for (label,) in examples.select("label").distinct().collect()
        )
        if not labels:
            return None
        label_indexer = StringIndexerModel.from_labels(
            labels, inputCol="label", outputCol="class"
        )
        training_df = PipelineModel([*feature_stages, label_indexer]).transform(
            examples
        )
        classifier = NaiveBayes(labelCol="class", smoothing=_SMOOTHING).fit(training_df)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="suggested", labels=labels
    )
    return PipelineModel([*feature_stages, classifier, label_converter])


def suggest_labels(lines: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``suggested`` label and its ``confidence``. Both are null if ``model`` is None."""
    if model is None:
        return lines.withColumns(
            {
                "suggested": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    confidence = array_max(vector_to_array(col("probability")))
    return model.transform(lines).select(
        *lines.columns, "suggested", confidence.alias("confidence")
    )
