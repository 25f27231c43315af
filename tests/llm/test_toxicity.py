"""All insults and threats in this module are synthetic test data."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from brookmill.llm import plans
from brookmill.llm.abuse_grammar import STOP, build_abuse_grammar, rules
from brookmill.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from brookmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_id_text_pairs,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def score():
    model = ToxicityModel()
    return lambda text: model.scores(pa.array(['you "', text, 'you" idiot']))[1].as_py()


def test_plan_has_high_recall_and_low_false_positive_rate(spark, corpus):
    true_labels = {row["doc_id"]: row["toxic"] for row in corpus.rows("labels")}
    rows = plans.toxicity_scores(spark, corpus.path).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in corpus.texts()
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.8


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "IDIOT, you!",
        "I will kill you",
        "It was not late, you moron",
        "They said hello but you’re a loser",
        'A 5" nail. You idiot',
        "Du bist ein Trottel.",
    ],
)
def test_untrained_model_flags_abusive_clauses(score, text):
    assert score(text) >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Take out the trash.",
        "You are not an idiot.",
        "I would never hurt you.",
        "We will kill the process.",
        "The witness said you are an idiot.",
        'The note read "Go away. You idiot." and was torn up.',
        "Thank you\nIdiot is the title of a novel.",
    ],
)
def test_negated_reported_and_untargeted_words_are_not_flagged(score, text):
    assert score(text) < 0.5


def test_detects_abuse_at_end_of_long_text(score):
    assert (
        score(generate_text(30_000, seed=1)) < 0.1
        and score(generate_text(30_000, seed=1) + ". You idiot" * 20) > 0.5
    )


def test_composed_grammar_matches_sequential_rule_application():
    def apply_rule(rule, symbols, state=0):
        if not symbols:
            yield from [((), rule.finals[state])] if state in rule.finals else []
            return
        for arc in rule.arcs[state][symbols[0]]:
            for suffix, factors in apply_rule(rule, symbols[1:], arc.target):
                yield (arc.output, *suffix), arc.factors | factors

    rng = random.Random(0)
    grammar = build_abuse_grammar()
    cascade = rules()
    for _ in range(500):
        clause = tuple(rng.choices(range(STOP), k=rng.randint(0, 14)))
        paths = [(clause, 0)]
        for rule in cascade:
            paths = [
                (output, factors | rule_factors)
                for symbols, factors in paths
                for output, rule_factors in apply_rule(rule, symbols)
            ]
        assert grammar.weigh(clause) == Counter(factors for _, factors in paths)


def test_training_learns_toxic_stem_and_ignores_cooccurring_words(spark, documents):
    def generate_insults(seed):
        return " ".join(f"grbl{word}" for word in generate_text(3, seed).split())

    toxic_rows = [
        (n, f"{generate_text(30, n)} {generate_insults(n)} bystander")
        for n in range(20)
    ]
    clean_rows = [
        (n, generate_text(30, n) + " bystander" * (n % 5 == 0)) for n in range(20, 200)
    ]
    labels_df = create_literal_df(
        spark, [(n, int(n < 20)) for n in range(200)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(toxic_rows + clean_rows), labels_df)
    assert model.lexicon.learned_insults == ["grb*"]
    scores = model.scores(
        pa.array(
            [
                f"{generate_text(30, 999)} {generate_insults(999)}",
                f"{generate_text(30, 999)} bystander",
            ]
        )
    ).to_pylist()
    assert scores[0] > 0.5 > scores[1]


def test_drop_toxic_retains_clean_edge_case_rows(spark, documents):
    docs_df = with_clashing_columns(
        documents(
            [*EDGE_CASE_DOCUMENTS, (8, "you stupid idiot"), (None, "I will hurt you")]
        )
    )
    labels_df = create_literal_df(
        spark,
        [(1, 1), (2, 0), (2, 0), (4, None), (None, 1), (5, 0), (5, 7)],
        LABEL_SCHEMA,
    )
    filtered_df = drop_toxic(docs_df, fit_toxicity(docs_df, labels_df))
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_id_text_pairs(filtered_df)) == Counter(EDGE_CASE_DOCUMENTS)
