"""Plans for reading text, counting words and suggesting routing keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from brookmill.functions.text import word_count
from brookmill.jobs.contacts import export_word_contacts
from brookmill.jobs.models import train_and_save_router
from brookmill.operators.classifier import suggest_labels
from brookmill.operators.contacts import CONTACT_COLUMNS, parse_contacts
from brookmill.operators.routing import (
    DEFAULT_LABEL,
    select_keywords_greedily,
    label_lines,
    sample_per_label,
    get_unrouted_lines,
)
from brookmill.operators.themes import assign_themes, describe_themes
from brookmill.plans.inputs import KEYWORDS, SEED
from brookmill.session import new_work_path
from brookmill.sinks.text_files import write_documents
from brookmill.sources.dataset import load_table
from brookmill.sources.text_files import read_lines, read_numbered_lines

NUM_SUGGESTIONS = 10
SAMPLE_SIZE = 100
HOLDOUT_INTERVAL = 5
NUM_THEMES = 8
NUM_TYPICAL_WORDS = 10


def text_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a directory of raw text files with any line endings, numbering the lines within each file."""
    input_dir = new_work_path(spark, "files")
    file_name = concat(col("file_id").cast("string"), lit(".txt"))
    files = load_table(spark, sf_dir, "text_files")
    write_documents(
        files.select(file_name.alias("file_name"), col("file_text").alias("text")),
        input_dir,
    )
    file_id = substring_index(substring_index("file_path", "/", -1), ".", 1).cast(
        "bigint"
    )
    return read_numbered_lines(spark, input_dir).select(
        file_id.alias("file_id"), "line_no", "line"
    )


def words_per_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each line, treating each individual space as a delimiter."""
    return load_table(spark, sf_dir, "text_lines").select(
        "line_id", word_count(col("line")).alias("num_words")
    )


def word_counts_to_contact_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export word counts as contact CSV files, and read them back with the parser used by the contact loaders."""
    output_dir = new_work_path(spark, "word-contacts")
    export_word_contacts(load_table(spark, sf_dir, "text_lines"), output_dir)
    return parse_contacts(read_lines(spark, output_dir)).select(*CONTACT_COLUMNS)


def suggest_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select ten new keywords, each matching the most remaining unrouted lines."""
    return select_keywords_greedily(
        get_unrouted_lines(load_table(spark, sf_dir, "text_lines"), KEYWORDS),
        NUM_SUGGESTIONS,
    )


def sample_lines_per_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible sample of lines, stratified by label, for manual review."""
    return sample_per_label(
        label_lines(load_table(spark, sf_dir, "text_lines"), KEYWORDS),
        SAMPLE_SIZE,
        SEED,
    )


def route_unknown_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on routed lines, save it, and predict a label for each unrouted line.

    Every fifth routed line is held out from training and also scored, so the model's accuracy can be evaluated.
    """
    lines = load_table(spark, sf_dir, "text_lines").select("line_id", "line")
    is_holdout = col("line_id") % HOLDOUT_INTERVAL == 0
    model = train_and_save_router(
        lines.filter(~is_holdout), KEYWORDS, new_work_path(spark, "router")
    )
    lines_to_score = label_lines(lines, KEYWORDS).filter(
        is_holdout | (col("label") == DEFAULT_LABEL)
    )
    return suggest_labels(lines_to_score, model).drop("line")


def cluster_unknown_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster unrouted lines by theme, and return each cluster's top terms as candidate routing keywords."""
    unrouted_lines = get_unrouted_lines(
        load_table(spark, sf_dir, "text_lines"), KEYWORDS
    )
    return describe_themes(
        assign_themes(unrouted_lines, NUM_THEMES, SEED), NUM_TYPICAL_WORDS
    )
