import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from brookmill.llm import plans
from brookmill.llm.examples import collect_examples, sample_labelled_texts
from brookmill.llm.quality import (
    QualityModel,
    QualityTrainingConfig,
    fit_quality,
    quality_score,
)
from brookmill.session import create_literal_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, with_clashing_columns
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id bigint, label int"
FAST_TRAINING = QualityTrainingConfig(steps=4000)


def corrupt_text(text: str, seed: int) -> str:
    """Generate low-quality text by repeating each word (odd seed) or appending symbols to it (even seed)."""
    return " ".join(
        f"{word} " * 5 if seed % 2 else f"{word}###" for word in text.split()
    )


def test_plan_is_accurate_on_held_out_documents(spark, corpus):
    true_labels = {row["doc_id"]: row["quality"] for row in corpus.rows("labels")}
    rows = plans.quality_scores(spark, corpus.path).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in corpus.texts()
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_model_generalises_to_unseen_words_and_scores_full_text():
    texts = [generate_text(40, n) for n in range(60)] + [
        corrupt_text(generate_text(40, n), n) for n in range(60)
    ]
    model = QualityModel(FAST_TRAINING).fit(pa.array(texts), np.repeat([1, 0], 60))
    unseen_text = " ".join(
        word * 2 for word in generate_text(40, seed=100).split() if len(word) > 6
    )
    corrupt_suffix_text = f"{generate_text(5_000, seed=1)} {corrupt_text(generate_text(50_000, seed=2), 0)}"
    scores = model.scores(
        pa.array(
            [
                unseen_text,
                corrupt_text(unseen_text, 0),
                corrupt_text(unseen_text, 1),
                corrupt_suffix_text,
            ]
        )
    ).to_numpy()
    assert (scores > 0.5).tolist() == [True, False, False, False]


def test_training_and_scoring_are_independent_of_partitioning_on_edge_cases(
    spark, documents
):
    docs_df = with_clashing_columns(documents(EDGE_CASE_DOCUMENTS))
    label_rows = [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, None),
        (6, 0),
        (8, 1),
        (8, 1),
        (None, 0),
        (99, 1),
    ]
    labels_df = create_literal_df(spark, label_rows, LABEL_SCHEMA)
    scored_dfs = [
        docs_df.select(
            "text",
            quality_score(
                col("text"), fit_quality(train_df, labels_df, FAST_TRAINING)
            ).alias("score"),
        )
        for train_df in (docs_df, docs_df.repartition(3))
    ]
    assert_rows(*scored_dfs)
    scores = dict(scored_dfs[0].collect())
    assert scores[None] == scores[""] < 0.3 < scores[generate_text(40, seed=8)] <= 1


def test_score_defaults_to_one_half_without_labels(spark, documents):
    docs_df = documents(EDGE_CASE_DOCUMENTS)
    model = fit_quality(docs_df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert_rows(docs_df.select(quality_score(col("text"), model)).distinct(), [(0.5,)])


def test_sampling_respects_size_limits_and_retains_rare_labels(spark, documents):
    rows = [(generate_text(10, n), "common") for n in range(300)] + [
        ("x" * 5_000, "rare"),
        ("y", "rare"),
        ("y", "rare"),
    ]
    sample = collect_examples(
        create_literal_df(spark, rows, "text string, label string"), 50, 2_000
    ).to_pydict()
    assert 20 < len(sample["text"]) <= 50 and sum(map(len, sample["text"])) <= 2_000
    assert sample["label"].count("rare") == 1
    labels_df = spark.range(10_000).selectExpr("id AS doc_id", "1 AS label")
    assert (
        sample_labelled_texts(
            documents([(n, "text") for n in range(30)]), labels_df, 20
        ).count()
        == 20
    )
