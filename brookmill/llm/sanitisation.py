"""Redact PII and the terms that could disclose it, using only DataFrame functions.

Masking an address achieves little if a rare name beside it occurs nowhere else. Following Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization" (2016), each identifier c is a protected entity
with information content IC(c) = -log p(c), of which a term t reveals PMI(c; t) = log(p(c | t) / p(c)). Probabilities
are estimated from document frequencies over the whole corpus. A term's disclosure is PMI / IC, which is 1 if the term
uniquely determines the entity.

In a document that contains c, every occurrence of a term above the disclosure threshold is generalised to its prefix
if that prefix is within the threshold, and redacted otherwise. Documents without identifiers are never changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    explode,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    printf,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from brookmill.functions.columns import prevent_inlining
from brookmill.llm.identifiers import find_identifiers
from brookmill.llm.rows import BROADCAST_BYTES, broadcast_if_small, to_keyed_rows
from brookmill.llm.spans import bind, find_match_spans, find_matches, replace_spans
from brookmill.session import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term discloses an identifier and how it is generalised.

    A term co-occurs with an identifier if a document contains both, at any distance. It is revealing if its disclosure
    exceeds ``max_disclosure``, even based on a single document. Generalisation keeps its first ``stem_letters`` letters.
    """

    max_disclosure: float = 0.9
    stem_letters: int = 3


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    length_column: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace every span found by ``find_pii_spans`` in ``text``, preserving all rows and columns.

    Null text stays null, and overlapping spans are merged. If a text changes, ``length_column`` is set to its
    new length.
    """
    redacted_row = col("row").withField(
        "text", replace_spans(col("row.text"), col("spans"))
    )
    if length_column:
        length_type = documents.schema[length_column].dataType
        redacted_row = bind(
            redacted_row,
            lambda row: row.withField(
                length_column, length(row["text"]).cast(length_type)
            ),
        )
    output_row = when(size("spans") == 0, col("row")).otherwise(redacted_row)
    return _mark(documents, policy, broadcast_bytes).select(inline(array(output_row)))


def find_pii_spans(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` to redact, each with ``kind``, ``start``, ``end`` and ``replacement``.

    Identifiers come first, ordered by kind and position, followed by revealing terms by position. Texts are searched
    in full, and a null or empty text has no spans. Every input row produces one output row and counts as a document,
    even if its id is null or the row is a duplicate. Other columns are ignored, and empty input returns no rows.
    """
    return _mark(documents.select("doc_id", "text"), policy, broadcast_bytes).select(
        "row.doc_id", "spans"
    )


def _mark(
    documents: DataFrame, policy: DisclosurePolicy, broadcast_bytes: int
) -> DataFrame:
    """Return each ``row`` with its ``spans``. Only documents that contain an identifier are materialized or shuffled."""
    scanned_docs = to_keyed_rows(documents).withColumn(
        "found", prevent_inlining(find_identifiers(col("row.text")))
    )
    clean_docs = scanned_docs.filter(size("found") == 0).select(
        "row", array().cast(_SPANS_TYPE).alias("spans")
    )
    pii_docs = materialize(scanned_docs.filter(size("found") > 0))
    mentions = materialize(_find_entity_mentions(pii_docs))
    revealing_terms = broadcast_if_small(
        _find_revealing_terms(documents, pii_docs, mentions, policy), broadcast_bytes
    )

    identifier_spans = transform(
        "found",
        lambda span: struct(
            span["kind"], span["start"], span["end"], printf(lit("[%S]"), span["kind"])
        ),
    )
    spans = concat(identifier_spans.cast(_SPANS_TYPE), coalesce("term_spans", array()))
    annotated_docs = pii_docs.join(
        _find_term_spans(pii_docs, mentions, revealing_terms).hint("shuffle_hash"),
        "key",
        "left",
    )
    return annotated_docs.select("row", spans.alias("spans")).unionByName(clean_docs)


def _find_entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per ``key`` and ``entity``, with its ``copies`` and the entity's document frequency ``n_entity``.

    Identifiers that occur in exactly the same documents are revealed by the same terms, so they are merged into one
    entity. This makes the cost of a long list of addresses linear instead of quadratic.
    """
    doc_identifiers = pii_docs.select(
        "key", explode(array_distinct("found.entity")).alias("identifier")
    )
    doc_identifiers = doc_identifiers.groupBy("key", "identifier").agg(
        count("*").alias("copies")
    )
    doc_set_hash = bit_xor(xxhash64("key")).alias("entity")
    entities = doc_identifiers.groupBy("identifier").agg(
        doc_set_hash, F.sum("copies").alias("n_entity")
    )
    return doc_identifiers.join(entities, "identifier").drop("identifier").distinct()


def _find_revealing_terms(
    documents: DataFrame,
    pii_docs: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return each revealing ``term``, the ``entity`` it discloses, and its ``general`` form (null if unsafe)."""
    stem = left("term", lit(policy.stem_letters)).alias("stem")
    all_terms = array_distinct(
        transform(find_matches(col("text"), _TERM_PATTERN), lambda term: lower(term))
    )
    term_counts = (
        documents.select(explode(all_terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    term_counts = materialize(term_counts)
    # A stem occurs in at least as many documents as its most frequent term, so its disclosure is never underestimated.
    stem_counts = term_counts.groupBy(stem).agg(F.max("n_term").alias("n_stem"))

    texts = (
        pii_docs.select("key", "row.text").dropDuplicates(["key"]).join(mentions, "key")
    )
    all_stems = array_distinct(
        transform(all_terms, lambda term: left(term, lit(policy.stem_letters)))
    )

    def count_cooccurrences(values: Column, name: str) -> DataFrame:
        cooccurrences = texts.select(
            "entity", "n_entity", "copies", explode(values).alias(name)
        )
        return cooccurrences.groupBy("entity", "n_entity", name).agg(
            F.sum("copies").alias(f"with_{name}")
        )

    term_pairs = count_cooccurrences(all_terms, "term")
    stem_pairs = count_cooccurrences(all_stems, "stem").drop("n_entity")

    n_documents = lit(float(documents.count()))

    def exceeds_threshold(joint_column: str, marginal_column: str) -> Column:
        information = log(n_documents / col("n_entity"))
        return (
            log(col(joint_column) / col(marginal_column)) + information
            > policy.max_disclosure * information
        )

    revealing_terms = term_pairs.join(term_counts, "term").filter(
        exceeds_threshold("with_term", "n_term")
    )
    stemmed_terms = (
        revealing_terms.select("*", stem)
        .join(stem_pairs, ["entity", "stem"])
        .join(stem_counts, "stem")
    )
    is_safe = (col("stem") != col("term")) & ~exceeds_threshold("with_stem", "n_stem")
    return stemmed_terms.select(
        "term", "entity", when(is_safe, concat("stem", lit("*"))).alias("general")
    )


def _find_term_spans(
    pii_docs: DataFrame, mentions: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Return ``key`` and ``term_spans``, the spans of terms that disclose an identifier in the same document.

    A term fully contained in an identifier is masked with it and gets no span of its own.
    """
    terms = pii_docs.select(
        "key", inline(find_match_spans(col("row.text"), _TERM_PATTERN))
    )
    candidates = terms.select("key", "start", "end", lower("value").alias("term")).join(
        revealing_terms, "term"
    )
    identifiers = pii_docs.select("key", inline("found"))
    parts = identifiers.select(
        "key",
        "start",
        explode(find_match_spans(col("value"), _TERM_PATTERN)).alias("part"),
    )
    masked_spans = parts.select(
        "key",
        *(
            (col("start") + col("part")[field]).alias(field)
            for field in ("start", "end")
        ),
    )
    to_redact = candidates.join(mentions, ["key", "entity"], "semi").join(
        masked_spans, ["key", "start", "end"], "anti"
    )
    replacement = when(every(col("general").isNotNull()), F.max("general")).otherwise(
        REDACTION_PLACEHOLDER
    )
    spans = to_redact.groupBy("key", "start", "end").agg(
        replacement.alias("replacement")
    )
    span = struct(lit(TERM_KIND).alias("kind"), "start", "end", "replacement")
    return spans.groupBy("key").agg(sort_array(collect_list(span)).alias("term_spans"))
