import re
from collections import Counter

import pytest

from brookmill.llm import plans, plans_sql
from brookmill.llm.decontamination import (
    contamination_report,
    remove_contaminated_spans,
    drop_contaminated,
)
from brookmill.llm.tables import SCHEMAS
from brookmill.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_id_text_pairs,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows

QUESTION = "Which of the twelve made-up rivers runs past École on its way north?"
ITEMS = [(2, QUESTION), (2, QUESTION), (10, f"Bonus: {QUESTION}")]
ITEMS += [(3, "Two words!"), (4, "?!"), (5, None), (None, "one")]
DOCUMENTS = EDGE_CASE_DOCUMENTS + [
    (20, "😀 Before. WHICH of_the twelve\nmade up rivers, runs past École; after."),
    (21, "which of the twelve made up rivers runs past école on its way north"),
    (22, f"{generate_text(50_000, seed=1)} {QUESTION} {QUESTION}"),
    (8, QUESTION),
    (None, QUESTION),
]


@pytest.fixture
def benchmark(spark):
    return with_clashing_columns(create_literal_df(spark, ITEMS, SCHEMAS["benchmark"]))


def brute_force_contamination(text: str | None) -> tuple:
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids - {None}))


def test_plan_matches_reference_sql(spark, corpus):
    expected = corpus.query(plans_sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_rows(plans.benchmark_contamination(spark, corpus.path), expected)


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_report_matches_brute_force_on_edge_cases(documents, benchmark, options):
    report_df = contamination_report(
        with_clashing_columns(documents(DOCUMENTS)), benchmark, **options
    )
    assert_rows(
        report_df.drop("hits"),
        [(doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENTS],
    )


@pytest.mark.parametrize("remove", [drop_contaminated, remove_contaminated_spans])
def test_decontamination_with_few_matches_does_not_shuffle_documents(
    documents, benchmark, capsys, remove
):
    remove(documents(DOCUMENTS), benchmark).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_drop_contaminated_keeps_exactly_the_clean_rows(documents, benchmark, options):
    input_df = with_clashing_columns(documents(DOCUMENTS))
    clean_df = drop_contaminated(input_df, benchmark, **options)
    assert clean_df.columns == input_df.columns
    assert Counter(collect_id_text_pairs(clean_df)) == Counter(
        row for row in DOCUMENTS if not brute_force_contamination(row[1])[1]
    )


def test_removes_only_contaminated_spans(documents, benchmark):
    actual = Counter(
        collect_id_text_pairs(
            remove_contaminated_spans(
                with_clashing_columns(documents(DOCUMENTS)), benchmark
            )
        )
    )
    modified_rows = [
        (4, ""),
        (5, ""),
        (8, "?"),
        (None, "?"),
        (20, "😀 Before. ; after."),
        (22, f"{generate_text(50_000, 1)} ? ?"),
    ]
    assert actual == Counter(
        modified_rows
        + [row for row in DOCUMENTS if not brute_force_contamination(row[1])[1]]
    )
