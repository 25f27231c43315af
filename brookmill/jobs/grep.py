"""Jobs that route text lines into files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from brookmill.functions.columns import case_when
from brookmill.operators.routing import DEFAULT_LABEL, label_lines
from brookmill.operators.rules import RuleMatcher, rule_label
from brookmill.operators.skew import join_skewed
from brookmill.session import create_literal_df
from brookmill.sinks.text_files import safe_file_name, write_lines, write_single_files
from brookmill.sources.text_files import read_lines, read_numbered_lines

# The suffix of every output file, and the header line for each label's block in a report.
FILE_SUFFIX = ".txt"
REPORT_HEADER = ">>>>>{label}<<<<< :"

_DEFAULT_FOLDER = "default"


def grep_files(
    spark: SparkSession, source: str, output_folder: str, keywords: Sequence[str]
) -> list[str]:
    """Route each line of the text files at ``source`` to ``<label>.txt`` and return the files written.

    Only labels with at least one line get a file. An existing file of that name is overwritten; others are untouched.
    """
    labels = _get_distinct_labels(keywords)
    lines = read_lines(spark, source).withColumns(
        {"file_no": _label_index(keywords), "section": lit(0)}
    )
    return write_single_files(
        lines, output_folder, [safe_file_name(label + FILE_SUFFIX) for label in labels]
    )


def grep_folders(
    spark: SparkSession, source: str, output_folder: str, keywords: Sequence[str]
) -> None:
    """Route lines like ``grep_files``, but into ``label=<label>`` partitions, for output too large for single files."""
    labelled_df = label_lines(read_lines(spark, source), keywords)
    write_lines(labelled_df, output_folder, partition_by=["label"])


def route_by_rules(lines: DataFrame, rules: DataFrame, output_folder: str) -> None:
    """Write each line to the ``rule=<rule_id>`` partition of its first matching rule, or to ``rule=default``.

    Partitions are named by rule ID, so keywords cannot affect output paths. Rebalancing coalesces a small partition
    into one file and splits a large one across several.
    """
    rule = coalesce(col("rule_id").cast("string"), lit(_DEFAULT_FOLDER))
    routed_df = (
        RuleMatcher(rules)
        .with_winner(lines.select("line"), "line")
        .select(rule.alias("rule"), "line")
    )
    write_lines(
        routed_df.hint("rebalance", "rule"), output_folder, partition_by=["rule"]
    )


def read_rule_folders(rules: DataFrame, folder: str) -> DataFrame:
    """Read the output of ``route_by_rules`` as ``rule_id``, ``label`` and ``line`` columns."""
    lines = rules.sparkSession.read.schema("line string").text(folder)
    rule = (
        nullif(col("rule").cast("string"), lit(_DEFAULT_FOLDER))
        if "rule" in lines.columns
        else lit(None)
    )
    joined_df = join_skewed(
        lines.select(rule.cast("bigint").alias("rule_id"), "line"), rules, "rule_id"
    )
    return joined_df.select(
        "rule_id", rule_label(col("keyword")).alias("label"), "line"
    )


@dataclass(frozen=True)
class Report:
    """Metadata for a written report: its file path and the line count per label, in block order."""

    path: str
    blocks: dict[str, int]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the report's lines with their ``line_no``, block ``label`` and ``role`` within the block."""
        label_cases = []
        header_line_nos = []
        footer_line_nos = []
        line_no = col("line_no")
        for label, line_count in self.blocks.items():
            header_line_nos.append(footer_line_nos[-1] + 1 if footer_line_nos else 1)
            footer_line_nos.append(header_line_nos[-1] + line_count + 1)
            label_cases.append((line_no <= footer_line_nos[-1], label))
        role = case_when(
            [
                (line_no.isin(header_line_nos), "header"),
                (line_no.isin(footer_line_nos), "closing"),
            ],
            "line",
        )
        label = case_when(label_cases).cast("string")
        return read_numbered_lines(spark, self.path).select(
            line_no, label.alias("label"), role.alias("role"), "line"
        )


def write_report(lines: DataFrame, keywords: Sequence[str], prefix: str) -> Report:
    """Write a single file, ``<prefix>.txt``, with one block per label: a header, its lines and a blank line."""
    spark = lines.sparkSession
    labels = _get_distinct_labels(keywords)
    indexed_df = lines.select(_label_index(keywords).alias("block"), "line")
    line_counts = dict(sorted(indexed_df.groupBy("block").count().collect()))
    headers = [
        (3 * block, REPORT_HEADER.format(label=labels[block])) for block in line_counts
    ]
    footers = [(3 * block + 2, "") for block in line_counts]
    body_df = indexed_df.select((3 * col("block") + 1).alias("section"), "line")
    report_df = body_df.unionByName(
        create_literal_df(spark, headers + footers, "section int, line string")
    )
    folder, _, file_name = (prefix + FILE_SUFFIX).rpartition("/")
    write_single_files(
        report_df.withColumn("file_no", lit(0)),
        folder or ".",
        [file_name],
        keep_empty=True,
    )
    return Report(
        prefix + FILE_SUFFIX,
        {labels[block]: line_count for block, line_count in line_counts.items()},
    )


def _get_distinct_labels(keywords: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*keywords, DEFAULT_LABEL]))


def _label_index(keywords: Sequence[str]) -> Column:
    """Return the index of a line's label in the list from ``_get_distinct_labels``."""
    labels = _get_distinct_labels(keywords)
    cases = (
        (col("line").contains(keyword), labels.index(keyword)) for keyword in keywords
    )
    return case_when(cases, labels.index(DEFAULT_LABEL))
