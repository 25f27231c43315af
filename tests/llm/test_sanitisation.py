"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from brookmill.llm import plans
from brookmill.llm.sanitisation import find_pii_spans, sanitise
from brookmill.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_id_text_pairs,
    generate_text,
    with_clashing_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_identifiers(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid(kind, match.group())
    ]


def collect_spans_by_row(docs_df, terms: bool) -> Counter:
    rows = find_pii_spans(docs_df).collect()
    return Counter(
        (
            row.doc_id,
            *(span[:3] for span in row.spans if (span.kind == "term") == terms),
        )
        for row in rows
    )


def test_plan_matches_brute_force_and_only_adds_term_spans(spark, corpus):
    texts = corpus.texts()
    report = plans.personal_data(spark, corpus.path).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        expected = find_identifiers(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert re.fullmatch(
            rf"{serialised_spans}(,term:\d+:\d+)*" if serialised_spans else "",
            row.spans,
        )
    assert any("term" in row.spans for row in report)


def test_identifiers_match_brute_force_on_edge_cases_and_random_texts(documents):
    rng = random.Random(0)
    fragments = "a @ . - + ( ) 0 25 256 😀 x@y.z 1.2.3.4 4111111111111111 +1555 000000000000255 _".split() + [
        " "
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 300))))
        for n in range(100, 400)
    ]
    actual = collect_spans_by_row(with_clashing_columns(documents(rows)), terms=False)
    assert actual == Counter((doc_id, *find_identifiers(text)) for doc_id, text in rows)


def test_handles_long_character_runs_and_many_matches(documents):
    run_length = 300_000
    rows = [
        (1, "a" * run_length + " b@c.d"),
        (2, "1" * run_length + " 1.2.3.4"),
        (3, "a@b" + ".c" * run_length),
    ]
    rows.append((4, "é 1.1.1.1 " * 20_000))
    ip_spans = (("ip", 10 * n + 2, 10 * n + 9) for n in range(20_000))
    expected = [
        (1, ("email", run_length + 1, run_length + 6)),
        (2, ("ip", run_length + 1, run_length + 8)),
        (3, ("email", 0, 2 * run_length + 3)),
    ]
    assert collect_spans_by_row(documents(rows), terms=False) == Counter(
        [*expected, (4, *ip_spans)]
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_quasi_identifiers_are_generalised_or_redacted(documents, options):
    filler = generate_text(30, seed=3)
    clean_rows = [
        (n, f"Write to the market office {generate_text(5, n)}")
        for n in range(100, 160)
    ] + EDGE_CASE_DOCUMENTS
    clean_rows.append(
        (99, f"This is {filler}")
    )  # The filler must occur elsewhere, or it would also identify the email address
    redactions = {
        (
            1,
            "\ufeffWrite to Marzipanov Qxyl at mq@example.com",
        ): "\ufeffWrite to mar* [REDACTED] at [EMAIL]",
        (
            2,
            f"MQ@example.com is MARZIPANOV, qxyl. {filler} 😀 Qxyl",
        ): f"[EMAIL] is mar*, [REDACTED]. {filler} 😀 [REDACTED]",
        (None, "Onlyonce at +1 4222222222222, 10.0.0.1"): "[REDACTED] at [PHONE], [IP]",
        (8, "4111111111111111@example.com or 4111-1111-1111-1111"): "[EMAIL] or [CARD]",
    }
    docs_df = with_clashing_columns(
        documents(clean_rows + list(redactions))
    ).withColumn("n_chars", lit(-1))
    sanitised_df = sanitise(docs_df, length_column="n_chars", **options).cache()
    assert sanitised_df.dtypes == docs_df.dtypes
    assert Counter(collect_id_text_pairs(sanitised_df)) == Counter(
        clean_rows + [(doc_id, text) for (doc_id, _), text in redactions.items()]
    )
    assert sanitised_df.filter("n_chars = length(text)").count() == len(redactions)


def test_unique_name_next_to_unique_email_is_generalised_after_deduplication(documents):
    clean_rows = [
        (n, f"Write to the market office at {generate_text(20, n)}")
        for n in range(100, 120)
    ]
    duplicate_rows = [(n, "Write to Marzipanov at mq@example.com") for n in (1, 2)]
    deduplicated_df = drop_near_duplicates(
        documents(clean_rows + duplicate_rows), shingle_words=3, max_distance=2
    )
    assert Counter(collect_id_text_pairs(sanitise(deduplicated_df))) == Counter(
        [*clean_rows, (1, "Write to mar* at [EMAIL]")]
    )


def test_name_is_redacted_regardless_of_distance_from_emails(documents):
    body = generate_text(40, seed=4)
    emails = [f"member{n}@example.com" for n in range(3_000)]
    clean_rows = [(n, body) for n in range(100, 120)]
    pii_rows = [(1, f"Qxyl {body} mq@example.com")] * 2 + [
        (2, f"Wyvb {body} {' '.join(emails)}")
    ]
    redacted_rows = [(1, f"[REDACTED] {body} [EMAIL]")] * 2 + [
        (2, f"[REDACTED] {body}" + " [EMAIL]" * len(emails))
    ]
    assert Counter(
        collect_id_text_pairs(sanitise(documents(clean_rows + pii_rows)))
    ) == Counter(clean_rows + redacted_rows)


def test_quasi_identifiers_match_brute_force_pmi(documents):
    rng = random.Random(1)
    contacts = (
        [f"name{n} w{n // 2}x p{n}@example.com" for n in range(12)]
        + ["hot@example.com"] * 8
        + ["name0", ""] * 2
    )
    texts = [
        f"{generate_text(12, n)} {rng.choice(contacts)} {generate_text(12, n % 70)}"
        for n in range(150)
    ]
    doc_frequencies = Counter()
    cooccurrences = Counter()
    entity_by_doc = {}
    masked_texts = list(texts)
    for doc_id, text in enumerate(texts):
        doc_frequencies.update(set(re.findall(r"\w+", text)))
        for _, start, end in find_identifiers(text):
            entity_by_doc[doc_id] = text[start:end]
            cooccurrences.update(
                (text[start:end], term) for term in set(re.findall(r"\w+", text))
            )
            masked_texts[doc_id] = text[:start] + " " * (end - start) + text[end:]

    def is_quasi_identifier(entity, term):
        entity_prob = list(entity_by_doc.values()).count(entity) / len(texts)
        joint_count = cooccurrences[entity, term]
        return joint_count > 0 and math.log(
            joint_count / doc_frequencies[term] / entity_prob
        ) > 0.9 * -math.log(entity_prob)

    expected = [
        (
            doc_id,
            *(
                ("term", *match.span())
                for match in re.finditer(r"\w+", text)
                if is_quasi_identifier(entity_by_doc.get(doc_id), match[0])
            ),
        )
        for doc_id, text in enumerate(masked_texts)
    ]
    assert 20 < sum(len(row) > 1 for row in expected) < len(entity_by_doc)
    assert collect_spans_by_row(documents(enumerate(texts)), terms=True) == Counter(
        expected
    )
