"""Detect and remove benchmark text in training documents using only DataFrame functions.

Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
benchmark item yields n-grams of ``window`` words, or a single n-gram if it is shorter. Their hashes are broadcast,
every document n-gram is hashed and looked up, and hits are verified word for word.

In all functions, a document or item with null text or no words produces no hits. Texts are never truncated. Each
input row is evaluated independently and rows are never merged, even if they are duplicates or have null ids. An item
with a null id still produces hits but is omitted from ``item_ids``. An empty benchmark leaves every document clean,
and empty input produces empty output. Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from brookmill.functions.columns import prevent_inlining
from brookmill.llm.rows import (
    BROADCAST_BYTES,
    broadcast_if_small,
    to_keyed_rows,
    row_key,
)
from brookmill.llm.spans import (
    ascii_lower,
    bind,
    find_match_spans,
    find_matches,
    replace_spans,
)

WINDOW_WORDS = 10

_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by any hit), ``item_ids`` and ``hits`` per document.

    ``hits`` holds the sorted, zero-based word ranges that match a benchmark n-gram. Other columns are ignored.
    """
    word_counts = documents.select(
        row_key().alias("key"),
        size(find_matches(col("text"), _WORD_PATTERN)).alias("n_words"),
    )
    with_hits = word_counts.join(
        _find_hits(documents, benchmark, window, broadcast_bytes), "key", "left"
    )
    hits = coalesce("hits", array())
    return with_hits.select(
        "key.doc_id",
        col("n_words").cast("bigint"),
        _count_covered_words(hits).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        hits.alias("hits"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns.

    No text is shuffled as long as the keys of the contaminated documents fit within ``broadcast_bytes``.
    """
    contaminated_keys = _find_hits(
        documents, benchmark, window, broadcast_bytes
    ).select("key")
    return (
        to_keyed_rows(documents)
        .join(broadcast_if_small(contaminated_keys, broadcast_bytes), "key", "anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove each hit from ``text``, from its first word through its last, preserving all rows and columns."""

    def to_char_spans(word_spans: Column) -> Column:
        return transform(
            "hits",
            lambda hit: struct(
                word_spans[hit["start"]]["start"].alias("start"),
                word_spans[hit["end"] - 1]["end"].alias("end"),
                lit("").alias("replacement"),
            ),
        )

    text = col("row.text")
    hits = _find_hits(documents, benchmark, window, broadcast_bytes)
    cleaned_text = when(col("hits").isNull(), text).otherwise(
        replace_spans(text, bind(find_match_spans(text, _WORD_PATTERN), to_char_spans))
    )
    with_hits = to_keyed_rows(documents).join(
        broadcast_if_small(hits, broadcast_bytes), "key", "left"
    )
    return with_hits.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _find_hits(
    documents: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return ``key``, ``hits`` and ``item_ids`` for each contaminated document. The scan tasks emit only hits."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    benchmark_ngrams = broadcast_if_small(
        _build_benchmark_ngrams(benchmark, window), broadcast_bytes
    )
    lengths = benchmark_ngrams.agg(collect_set(size("item_words"))).first()[0] or [
        window
    ]
    tokenized = documents.select(row_key().alias("key"), _words().alias("words"))
    doc_ngrams = _explode_ngrams(tokenized.withColumn("length", explode(lit(lengths))))
    # As a plain predicate, the comparison would become a join key, computed for every n-gram instead of only for hits.
    candidates = doc_ngrams.join(benchmark_ngrams, "hash").withColumn(
        "same", prevent_inlining(col("stretch") == col("item_words"))
    )
    hit = struct("start", (col("start") + col("length")).alias("end"))
    return (
        candidates.filter("same")
        .groupBy("key")
        .agg(
            sort_array(collect_set(hit)).alias("hits"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).filter(
        size("words") > 0
    )
    ngrams = _explode_ngrams(
        items.withColumn("length", least(size("words"), lit(window)))
    )
    grouped = ngrams.groupBy("hash", col("stretch").alias("item_words"))
    return grouped.agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _words() -> Column:
    return prevent_inlining(find_matches(ascii_lower(col("text")), _WORD_PATTERN))


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of size ``length``, each with its ``start``, words (``stretch``) and ``hash``."""
    last_start = size("words") - col("length")
    exploded = df.filter(last_start >= 0).withColumn(
        "start", explode(sequence(lit(0), last_start))
    )
    ngram = F.slice("words", col("start") + 1, col("length"))
    return exploded.withColumns({"stretch": ngram, "hash": xxhash64(ngram)}).drop(
        "words"
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words in the union of the ``hits`` ranges, which must be sorted by start."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = greatest(acc["reach"], hit["end"])
        n_new_words = max_end - greatest(acc["reach"], hit["start"])
        return struct(
            max_end.alias("reach"), (acc["words"] + n_new_words).alias("words")
        )

    return aggregate(
        hits, struct(lit(0).alias("reach"), lit(0).alias("words")), merge_hit
    )["words"]
