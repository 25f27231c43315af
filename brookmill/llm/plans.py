"""Query plans that run the corpus operators on full tables and return reports that are easy to audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from brookmill.llm.decontamination import contamination_report
from brookmill.llm.identifiers import IDENTIFIER_KINDS
from brookmill.llm.language import fit_languages, identify_language
from brookmill.llm.packing import pack_documents, explode_pieces
from brookmill.llm.quality import fit_quality, quality_score
from brookmill.llm.sanitisation import TERM_KIND, find_pii_spans
from brookmill.llm.search import build_index, to_fixed_point, search_index
from brookmill.llm.simhash import near_duplicate_groups
from brookmill.llm.tables import (
    in_fold,
    label_is_held_out,
    load_table,
    load_training_labels,
)
from brookmill.llm.token_shards import read_token_shards, write_token_shards
from brookmill.llm.tokenization import TextEncoder
from brookmill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, toxicity_score
from brookmill.session import new_work_path

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, return the top 10 others by fixed-point inner product."""
    vectors = to_fixed_point(load_table(spark, sf_dir, "embeddings"))
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's dominant language. The 25% marked ``held_out`` are excluded from training."""
    documents = load_table(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = identify_language(
        col("text"), fit_languages(documents.filter(~held_out))
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(load_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model trained without the ``held_out`` labels."""
    documents = load_table(spark, sf_dir, "documents")
    model = fit_toxicity(documents, load_training_labels(spark, sf_dir, "toxic"))
    return _build_predictions(
        documents, toxicity_score(col("text"), model), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` labels."""
    documents = load_table(spark, sf_dir, "documents")
    model = fit_quality(documents, load_training_labels(spark, sf_dir, "quality"))
    return _build_predictions(
        documents, quality_score(col("text"), model), QUALITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item ids."""
    report = contamination_report(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a digest of their spans, and all spans to sanitise."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii_spans(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in IDENTIFIER_KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents (end token id 1) into 2,048-token sequences and return each piece's position and checksum."""
    pieces = explode_pieces(
        pack_documents(
            load_table(spark, sf_dir, "documents"), TextEncoder.word_bpe(end_id=1)
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents (end token id 2) as token shards, then read the shards back and report their contents."""
    output_dir = new_work_path(spark, "tokens")
    write_token_shards(
        load_table(spark, sf_dir, "documents"),
        TextEncoder.word_bpe(end_id=2),
        output_dir,
    )
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _build_predictions(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", label_is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
