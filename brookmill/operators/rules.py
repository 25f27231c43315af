"""Match text against a large table of keyword rules.

A rule (``rule_id``, ``keyword``) matches text that contains its keyword as a literal, case-sensitive substring. Null
and empty keywords never match, and a lower ``rule_id`` takes priority.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    position,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from brookmill.operators.routing import DEFAULT_LABEL
from brookmill.session import materialize

# The automaton uses about 50 bytes of memory per keyword byte in each Python worker.
SHARD_KEYWORD_BYTES = 2 << 20

_MATCHES_TYPE = "array<struct<rule_id: bigint, keyword: string>>"


class RuleMatcher:
    """Find all rules that match a text column.

    Keywords are hash-partitioned into shards of about ``shard_bytes``, and each shard is compiled into an
    Aho-Corasick automaton. The automata are applied sequentially, so a worker holds only one at a time and matching
    requires no shuffle.
    """

    def __init__(self, rules: DataFrame, shard_bytes: int = SHARD_KEYWORD_BYTES):
        self.rules = rules
        valid_rules = rules.filter(col("keyword") != "")
        num_shards = (
            1
            + (valid_rules.agg(F.sum(octet_length("keyword"))).first()[0] or 0)
            // shard_bytes
        )
        keywords = (
            valid_rules.groupBy("keyword")
            .agg(F.min("rule_id").alias("rule_id"))
            .select("rule_id", "keyword")
        )
        shard_id = pmod(xxhash64("keyword"), lit(num_shards))
        self._searches = [
            _compile_shard(keywords.filter(shard_id == index))
            for index in range(num_shards)
        ]

    def with_matches(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``matches``: the highest-priority rule for each keyword found in ``text_col``, sorted by priority."""
        first_search, *other_searches = self._searches
        matched = df.withColumn("matches", first_search(text_col))
        for search in other_searches:
            matched = materialize(matched).withColumn(
                "matches", sort_array(concat("matches", search(text_col)))
            )
        return matched

    def with_winner(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the highest-priority match's ``rule_id`` and its keyword as ``label``, or null and the default label."""
        top_match = get("matches", 0)
        columns = {
            "rule_id": top_match["rule_id"],
            "label": rule_label(top_match["keyword"]),
        }
        return self.with_matches(df, text_col).withColumns(columns).drop("matches")


def _compile_shard(shard: DataFrame) -> Callable[[str], Column]:
    keywords = shard.toArrow().sort_by("rule_id")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for priority, keyword in enumerate(keywords["keyword"].to_pylist()):
        automaton.add_word(keyword, priority)
    automaton.make_automaton()
    rules = pa.array(keywords.to_pylist(), pa.struct(keywords.schema))
    shard_broadcast = shard.sparkSession.sparkContext.broadcast((automaton, rules))

    def search(texts: pa.Array) -> pa.Array:
        automaton, rules = shard_broadcast.value
        offsets, rule_indices = [0], []
        for text in texts.to_pylist():
            if text and len(rules):
                rule_indices += sorted(
                    {priority for _, priority in automaton.iter(text)}
                )
            offsets.append(len(rule_indices))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            rules.take(pa.array(rule_indices, pa.int32())),
        )

    # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF for a filter.
    return arrow_udf(search, _MATCHES_TYPE).asNondeterministic()


def rule_label(keyword: Column) -> Column:
    """Return the rule's keyword, or the default label when no rule matches."""
    return coalesce(keyword, lit(DEFAULT_LABEL))


def find_keyword_occurrences(lines: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Return the first character position (1-based) and non-overlapping occurrence count per line and keyword."""
    matches = matcher.with_matches(lines, "line").select(
        "line_id", "line", explode("matches.keyword").alias("keyword")
    )
    removed_bytes = octet_length("line") - octet_length(replace("line", "keyword"))
    return matches.select(
        "line_id",
        "keyword",
        position("keyword", "line").alias("first_position"),
        (removed_bytes / octet_length("keyword")).cast("int").alias("occurrences"),
    )


def compute_rule_coverage(lines: DataFrame, matcher: RuleMatcher) -> DataFrame:
    """Count the lines each rule matches and wins on priority. ``hidden_by`` is the rule that shadows it most often."""
    match_counts = (
        matcher.with_matches(lines, "line")
        .select(
            get("matches", 0)["rule_id"].alias("winner"),
            explode("matches.keyword").alias("keyword"),
        )
        .groupBy("keyword", "winner")
        .agg(count("*").alias("lines"))
    )
    is_top_match = col("winner") == col("rule_id")
    top_shadowing_rule = F.min(when(~is_top_match, struct(-col("lines"), "winner")))[
        "winner"
    ]
    return (
        matcher.rules.join(match_counts, "keyword", "left")
        .groupBy("rule_id", "keyword")
        .agg(
            zeroifnull(F.sum("lines")).alias("matched_lines"),
            zeroifnull(F.sum(when(is_top_match, col("lines")))).alias("won_lines"),
            top_shadowing_rule.alias("hidden_by"),
        )
    )
