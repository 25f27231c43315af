"""All insults, email addresses and benchmark questions in this module are synthetic test data."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from brookmill.llm import plans
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_id_text_pairs,
    generate_text,
    encode_text,
    with_clashing_columns,
)

QUESTION = "which of the twelve rivers runs past the old mill on its way north"
INJECTED_DOCUMENTS = [
    (20, f"You stupid idiot, I will hurt you. {generate_text(20, seed=20)}"),
    (21, generate_text(3000, seed=21)),
    (22, generate_text(3000, seed=21).upper()),
    (23, f"{generate_text(3000, seed=21)} more"),
    (24, f"{generate_text(50, seed=24)} {QUESTION}"),
    (25, "Mail ann@example.com today"),
]
PLANS = [
    plans.nearest_vectors,
    plans.benchmark_contamination,
    plans.document_languages,
    plans.near_duplicates,
    plans.toxicity_scores,
    plans.packed_pieces,
    plans.quality_scores,
    plans.personal_data,
    plans.token_files,
    corpus_pipeline.run,
]


def test_each_stage_drops_or_redacts_only_expected_rows(spark, stored, path):
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS
    ]
    corpus = stored(
        documents=rows,
        benchmark=[(1, QUESTION)],
        labels=[(20, None, 1), (21, 1, 0), (None, None, None)],
    )
    docs_df = with_clashing_columns(
        spark.read.parquet(f"{corpus.path}/documents.parquet")
    )
    expected, expected_dtypes = (
        Counter(EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS),
        docs_df.dtypes,
    )
    blank_docs = [(2, ""), EDGE_CASE_DOCUMENTS[2], (None, None)]
    stage_changes = [
        (INJECTED_DOCUMENTS[:1], []),
        ([*blank_docs, EDGE_CASE_DOCUMENTS[7], *INJECTED_DOCUMENTS[2:4]], []),
        (INJECTED_DOCUMENTS[4:5], []),
        (INJECTED_DOCUMENTS[5:], [(25, "[REDACTED] [EMAIL] [REDACTED]")]),
    ]
    for (name, stage), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], stage_changes, strict=True
    ):
        stage(spark, docs_df, corpus.path).write.parquet(path(name))
        docs_df, expected = spark.read.parquet(path(name)), expected - Counter(
            removed
        ) + Counter(added)
        assert (
            docs_df.dtypes == expected_dtypes
            and Counter(collect_id_text_pairs(docs_df)) == expected
        ), name
    assert docs_df.where("n_chars <> length(text)").isEmpty()
    token_counts = sum(
        (Counter({doc_id: len(encode_text(text, 1))}) for doc_id, text in expected),
        Counter(),
    )
    assert (
        dict(
            corpus_pipeline.pack_sequences(spark, docs_df, corpus.path)
            .groupBy("doc_id")
            .sum("length")
            .collect()
        )
        == token_counts
    )


def test_run_retains_most_documents_and_removes_duplicates(spark, corpus):
    texts = corpus.texts()
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus.path).select("doc_id").collect()
    }
    assert (
        0.7 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
        < 0.9 * len(texts)
    )


@pytest.mark.parametrize("plan", PLANS)
def test_empty_tables_produce_no_rows(spark, stored, plan):
    assert plan(spark, stored().path).collect() == []


@pytest.mark.parametrize("plan", PLANS[1:])
def test_all_null_row_produces_one_row(spark, stored, plan):
    corpus = stored(
        documents=[(None,) * 5], labels=[(None,) * 3], benchmark=[(None, None)]
    )
    assert len(plan(spark, corpus.path).collect()) == 1


@pytest.mark.parametrize(
    ("plan", "unwanted"),
    [
        (plans.benchmark_contamination, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (plans.personal_data, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (plans.packed_pieces, "Exchange"),
        (plans.document_languages, "Exchange|ArrowEvalPython.*ArrowEvalPython"),
        (plans.quality_scores, "Exchange|ArrowEvalPython.*ArrowEvalPython"),
        (plans.toxicity_scores, "Exchange|ArrowEvalPython.*ArrowEvalPython"),
    ],
)
def test_physical_plan_avoids_expensive_operators(
    spark, stored, capsys, plan, unwanted
):
    plan(spark, stored(documents=[(1, "text", "en", "web", 4)]).path).explain()
    assert not re.search(unwanted, capsys.readouterr().out, re.DOTALL)
