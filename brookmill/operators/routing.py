"""Label lines using a short list of keywords in priority order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
)

from brookmill.functions.columns import case_when, integer_divide
from brookmill.functions.draws import entropy
from brookmill.operators.ordering import number_rows, top_per_key
from brookmill.session import create_literal_df, materialize

DEFAULT_LABEL = "Unknown"

# A candidate keyword is a space-delimited token of four or more ASCII letters.
_CANDIDATE_WORD_PATTERN = r"(?<![^ ])[A-Za-z]{4,}+(?![^ ])"
# Sentinel candidate added to every line, so its count is the total line count.
_ALL_LINES_SENTINEL = ""


def keyword_label(text: Column, keywords: Sequence[str]) -> Column:
    """Return the first of ``keywords`` found in ``text`` (case-sensitive), or the default label.

    Priority follows list order, not position in the text.
    """
    return case_when(
        ((text.contains(keyword), keyword) for keyword in keywords), DEFAULT_LABEL
    )


def label_lines(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add the ``label`` of each ``line``."""
    return lines.withColumn("label", keyword_label(col("line"), keywords))


def get_unrouted_lines(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the rows whose ``line`` gets the default label."""
    return lines.filter(keyword_label(col("line"), keywords) == DEFAULT_LABEL)


def paginate_by_keyword(
    lines: DataFrame, keywords: Sequence[str], page_size: int
) -> DataFrame:
    """Paginate each keyword's lines in ``line_id`` order, returning ``keyword``, ``page_no`` and a ``lines`` array.

    Unmatched lines are dropped. A keyword with no lines gets one empty page, unless the input is empty.
    """
    keyword = case_when(
        (col("line").contains(keyword), keyword) for keyword in keywords
    ).cast("string")
    matched = lines.select(keyword.alias("keyword"), "line_id", "line").filter(
        col("keyword").isNotNull()
    )
    numbered = number_rows(matched, ["keyword", "line_id"], into="row_no")
    offsets = numbered.groupBy("keyword").agg(F.min("row_no").alias("start"))
    page_no = integer_divide(col("row_no") - col("start"), page_size) + 1
    pages = (
        numbered.join(
            broadcast(offsets), "keyword"
        )  # At most one row per keyword to broadcast
        .groupBy("keyword", page_no.alias("page_no"))
        .agg(sort_array(collect_list(struct("row_no", "line")))["line"].alias("lines"))
    )
    distinct_keywords = array_distinct(lit(list(keywords)).cast("array<string>"))
    first_row = lines.limit(1)
    unused_keywords = first_row.select(
        explode(distinct_keywords).alias("keyword")
    ).join(offsets, "keyword", "anti")
    return pages.unionByName(
        unused_keywords.withColumns(
            {"page_no": lit(1), "lines": array().cast("array<string>")}
        )
    )


def sample_per_label(labelled: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample of ``sample_size`` rows per ``label``, with the label's total count in ``label_lines``.

    Selects the rows with the smallest hash of ``seed`` and ``line_id``, regardless of input order or partitioning.
    """
    order_cols = [entropy(seed, col("line_id")), "line_id"]
    sampled = top_per_key(labelled, ["label"], order_cols, sample_size, into="place")
    totals = labelled.groupBy("label").agg(count("*").alias("label_lines"))
    return sampled.join(totals, "label").select(
        "line_id", "label", "line", "label_lines"
    )


def select_keywords_greedily(lines: DataFrame, max_keywords: int) -> DataFrame:
    """Greedily select up to ``max_keywords`` keywords, each time taking the word found in the most unrouted lines.

    Word counts are computed once and updated incrementally: each round tokenizes only the newly routed lines and
    subtracts their counts.
    """
    remaining = materialize(lines.groupBy("line").agg(count("*").alias("copies")))
    counts = materialize(_sum_by_word(_extract_candidate_words(remaining, sign=1)))
    unrouted_count, top_candidate = _get_top_candidate(counts)
    results = []
    while top_candidate and len(results) < max_keywords:
        is_routed = col("line").contains(top_candidate.word)
        counts = materialize(
            _sum_by_word(
                counts.unionByName(
                    _extract_candidate_words(remaining.filter(is_routed), sign=-1)
                )
            )
        )
        remaining = remaining.filter(~is_routed)
        prev_count = unrouted_count
        selected = top_candidate
        unrouted_count, top_candidate = _get_top_candidate(counts)
        results.append(
            (
                len(results) + 1,
                selected.word,
                selected.lines,
                prev_count - unrouted_count,
                unrouted_count,
            )
        )
    schema = "round_no int, keyword string, word_lines bigint, routed_lines bigint, unknown_left bigint"
    return create_literal_df(lines.sparkSession, results, schema)


def _extract_candidate_words(lines: DataFrame, sign: int) -> DataFrame:
    words = array_append(
        array_distinct(regexp_extract_all("line", lit(_CANDIDATE_WORD_PATTERN), 0)),
        _ALL_LINES_SENTINEL,
    )
    return lines.select(
        explode(words).alias("word"), (sign * col("copies")).alias("lines")
    )


def _sum_by_word(words: DataFrame) -> DataFrame:
    return (
        words.groupBy("word")
        .agg(F.sum("lines").alias("lines"))
        .filter(col("lines") > 0)
    )


def _get_top_candidate(counts: DataFrame) -> tuple[int, Row | None]:
    """Return the remaining line count and the top candidate, if any. The sentinel always sorts first."""
    top = counts.orderBy(desc("lines"), "word").take(2)
    return (top[0].lines if top else 0), (top[1] if len(top) == 2 else None)
