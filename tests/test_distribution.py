"""Tests for skew handling and distributed ordering, with partition coalescing and auto-broadcast joins disabled."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from brookmill.operators.components import connected_components
from brookmill.operators.ordering import running_max, number_rows, running_sum
from brookmill.operators.rules import RuleMatcher
from brookmill.operators.skew import HotKeys, join_skewed
from brookmill.session import create_literal_df, scoped_settings
from brookmill.sources.sequences import expand_ranges
from tests import brute_force
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def many_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        yield


def _max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_contiguous_with_skewed_sort_key(spark):
    keys = [5] * 600 + random.Random(1).choices(range(100), k=400)
    df = create_literal_df(spark, [(key,) for key in keys], "key int").repartition(8)
    numbered_df = number_rows(df, ["key"], into="n")
    assert_rows(numbered_df.select("n", "key"), enumerate(sorted(keys), start=1))
    assert _max_partition_fraction(numbered_df) < 0.3


def test_running_sum_spans_partitions_within_groups(spark):
    rng = random.Random(2)
    group_sizes = {"large": 700, None: 300, "single": 1}
    values = {
        group: [rng.randint(-50, 50) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, *entry) for group in group_sizes for entry in enumerate(values[group])
    ]
    rng.shuffle(rows)
    result_df = running_sum(
        create_literal_df(spark, rows, "g string, at int, value long"),
        "value",
        ["at"],
        "sum",
        by=["g"],
    )
    expected = [
        (group, *entry)
        for group in group_sizes
        for entry in enumerate(accumulate(values[group]))
    ]
    assert_rows(result_df.drop("value"), expected)


def test_running_max_spans_partitions_with_skewed_sort_key(spark):
    rng = random.Random(5)
    rows = [(7, 7)] * 3000 + [
        (n, n * 2**33 + rng.randint(0, 2**40))
        for n in rng.choices(range(-500, 500), k=2000)
    ]
    df = create_literal_df(spark, rows, "at long, value long").repartition(16)
    result_df = running_max(df, col("value"), col("at"), into="mark")
    expected_maxima = accumulate((value for _, value in sorted(rows)), max)
    assert_rows(
        result_df,
        [
            (*row, maximum)
            for row, maximum in zip(sorted(rows), expected_maxima, strict=True)
        ],
    )
    assert _max_partition_fraction(result_df.filter("mark IS NOT NULL")) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    )
    lookup_df = spark.range(1000).select(
        (col("id") % 500).alias("key"), col("id").alias("value")
    )
    hot_keys = HotKeys.find(facts_df, "key", min_rows=500)
    assert len(hot_keys.hashes) == 2
    assert_rows(
        join_skewed(facts_df, lookup_df, "key", how, hot_keys),
        facts_df.join(lookup_df, "key", how),
    )


def test_frequent_but_uniform_keys_are_not_salted(spark):
    assert not HotKeys.find(
        spark.range(2_000_000).select((col("id") % 100).alias("key")), "key"
    ).hashes


def test_salting_distributes_identical_rows_across_partitions(spark):
    facts_df = spark.range(400_000, numPartitions=16).select(
        (col("id") % 2 * col("id")).alias("key")
    )
    lookup_df = spark.range(10).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    assert _max_partition_fraction(facts_df.join(lookup_df, "key", "left")) > 0.5
    assert _max_partition_fraction(join_skewed(facts_df, lookup_df, "key")) < 0.3


def test_large_range_is_expanded_across_partitions(spark):
    ranges_df = create_literal_df(
        spark,
        [(1, 200_000), (5, 4), (2**63 - 2, 2**63 - 1), (1, None)],
        "a long, b long",
    )
    expanded_df = expand_ranges(ranges_df, col("a"), col("b"), into="n")
    summary_df = (
        expanded_df.groupBy("a")
        .agg(F.min("n"), F.max("n"), count("n"), count_distinct("n"))
        .drop("a")
    )
    assert_rows(
        summary_df, [(1, 200_000, 200_000, 200_000), (2**63 - 2, 2**63 - 1, 2, 2)]
    )
    assert _max_partition_fraction(expanded_df) < 0.2


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(-200, 200), 400)))
    edges += [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [(rng.randint(3000, 3500), rng.randint(3000, 3500)) for _ in range(300)]
    expected = [
        (node, min(nodes))
        for nodes in brute_force.components(edges)
        for node in nodes - {min(nodes)}
    ]
    assert_rows(
        connected_components(create_literal_df(spark, edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 60}], ids=["one shard", "several shards"]
)
def test_rule_matcher_agrees_with_substring_search(spark, options):
    rng = random.Random(4)
    alphabet = "ab?.\\\n\x00é🧭"
    keywords = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(60)),
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(200)),
    ] * 2
    matcher = RuleMatcher(
        create_literal_df(spark, enumerate(keywords), "rule_id long, keyword string"),
        **options,
    )
    matched_df = matcher.with_matches(
        create_literal_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    expected = [
        (
            text,
            tuple(
                sorted(
                    {
                        keywords.index(keyword)
                        for keyword in keywords
                        if keyword and keyword in (text or "")
                    }
                )
            ),
        )
        for text in texts
    ]
    assert_rows(matched_df.select("text", "matches.rule_id"), expected)
