"""Plans for routing text lines by keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from brookmill.jobs.grep import (
    grep_files,
    read_rule_folders,
    route_by_rules,
    write_report,
)
from brookmill.operators.routing import paginate_by_keyword
from brookmill.operators.rules import (
    RuleMatcher,
    find_keyword_occurrences,
    compute_rule_coverage,
)
from brookmill.plans.inputs import KEYWORDS, temp_text_files, subscribe_to_table
from brookmill.session import new_work_path
from brookmill.sinks.tables import read_table
from brookmill.sources.dataset import load_table
from brookmill.sources.text_files import read_lines_by_file
from brookmill.streaming.replay import replay
from brookmill.streaming.routing import archive_and_count_rules, route_to_folders

REVISED_KEYWORDS = ("Brenzo", "Oru")
LISTED_KEYWORDS = ("Oru", "Quilm")
PAGE_SIZE = 1000


def grep_to_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route lines from text files into one file per keyword, and return each output file's lines."""
    output_dir = new_work_path(spark, "routed")
    with temp_text_files(load_table(spark, sf_dir, "text_lines")) as input_dir:
        grep_files(spark, input_dir, output_dir, KEYWORDS)
    return read_lines_by_file(spark, output_dir)


def grep_rerun_over_old_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route the same files into one directory twice with different keywords, and count line occurrences per file.

    Stale files produced only by the first run are not removed, so some lines appear in two files.
    """
    output_dir = new_work_path(spark, "routed")
    with temp_text_files(load_table(spark, sf_dir, "text_lines")) as input_dir:
        for keywords in (KEYWORDS, REVISED_KEYWORDS):
            grep_files(spark, input_dir, output_dir, keywords)
    return (
        read_lines_by_file(spark, output_dir)
        .groupBy("file_name", "line")
        .agg(count("*").alias("copies"))
    )


def keyword_report_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a single report with lines grouped by keyword, and return its numbered lines."""
    prefix = f"{new_work_path(spark, 'report')}/keywords"
    return write_report(load_table(spark, sf_dir, "text_lines"), KEYWORDS, prefix).read(
        spark
    )


def keyword_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect the lines for two keywords into ordered arrays, paginated to limit row size."""
    return paginate_by_keyword(
        load_table(spark, sf_dir, "text_lines"), LISTED_KEYWORDS, PAGE_SIZE
    )


def grep_by_rule_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route lines into one directory per rule in the rule table, and return each directory's lines."""
    rules = load_table(spark, sf_dir, "keyword_rules")
    output_dir = new_work_path(spark, "routed")
    route_by_rules(load_table(spark, sf_dir, "text_lines"), rules, output_dir)
    return read_rule_folders(rules, output_dir)


def grep_all_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first position and occurrence count of every matching rule keyword in each line."""
    matcher = RuleMatcher(load_table(spark, sf_dir, "keyword_rules"))
    return find_keyword_occurrences(load_table(spark, sf_dir, "text_lines"), matcher)


def keyword_rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report rule coverage, showing which rules match nothing and which are shadowed by an earlier rule."""
    matcher = RuleMatcher(load_table(spark, sf_dir, "keyword_rules"))
    return compute_rule_coverage(load_table(spark, sf_dir, "text_lines"), matcher)


def stream_grep_to_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route the message stream into a table partitioned by keyword and day, and return the table."""
    output_dir = new_work_path(spark, "routed")
    route_to_folders(
        subscribe_to_table(spark, sf_dir, "topic_messages"), output_dir, KEYWORDS
    ).awaitTermination()
    return read_table(spark, output_dir)


def stream_keyword_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the message stream and return message counts per rule and window."""
    matcher = RuleMatcher(load_table(spark, sf_dir, "keyword_rules"))
    archive_dir = new_work_path(spark, "archive")
    counts_dir = new_work_path(spark, "rule-counts")
    messages = load_table(spark, sf_dir, "topic_messages")
    replay(
        lambda source: archive_and_count_rules(
            source, matcher, archive_dir, counts_dir
        ),
        {"publish_time": messages},
    )
    return read_table(spark, counts_dir).drop("window_day")
