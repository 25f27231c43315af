"""An end-to-end load test of the publisher and the ingest job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, zeroifnull

from brookmill.functions.times import SECOND, to_micros, micros_between
from brookmill.session import scoped_settings, get_shuffle_partitions
from brookmill.sinks.tables import read_table
from brookmill.sinks.topics import Topics
from brookmill.sources.templates import Template
from brookmill.streaming.ingest import ingest_measured
from brookmill.streaming.publisher import template_publisher
from brookmill.streaming.subscription import wait_until_caught_up, subscribe

_TOPIC = "load-test"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def measure_sustained_rate(
    spark: SparkSession,
    template: Template | str,
    qps: int,
    num_messages: int,
    folder: str,
) -> DataFrame:
    """Publish at ``qps`` while the ingest job runs concurrently, and return one row of throughput and lag metrics.

    ``seconds`` spans from the first message's scheduled time until the last message is written, so ``achieved_qps``
    approaches the target from below as the test gets longer. A batch's lag is the delay between its oldest message's
    scheduled time and the write. ``drain_seconds`` is that delay for the final message: it stays flat over longer
    tests if the cluster keeps up, and grows if it does not.
    """
    topics = Topics(spark, f"{folder}/topics")
    # The topic gains a directory every second, and Spark would run one listing task per directory for every batch.
    # A file stream reads this setting from the session while it runs, so setting it only at startup is not enough.
    with scoped_settings(
        spark,
        {
            _LISTING_PARALLELISM_KEY: spark.conf.get(
                _LISTING_PARALLELISM_KEY, str(get_shuffle_partitions(spark))
            )
        },
    ):
        source = subscribe(spark, topics.path(_TOPIC), f"{folder}/reader")
        ingest_query = ingest_measured(
            source, f"{folder}/messages", f"{folder}/metrics"
        )
        try:
            if num_messages:
                template_publisher(
                    topics, _TOPIC, template, qps, f"{folder}/publisher", num_messages
                ).run()
            wait_until_caught_up(ingest_query)
        finally:
            ingest_query.stop()
        published_count = topics.read().count()
        metrics_df = read_table(spark, f"{folder}/metrics")

    lag = _seconds_between(col("oldest_publish"), col("written_at"))
    elapsed = _seconds_between(F.min("oldest_publish"), F.max("written_at"))
    cores = spark.sparkContext.defaultParallelism
    return metrics_df.agg(
        lit(qps).cast("bigint").alias("target_qps"),
        lit(published_count).cast("bigint").alias("published"),
        zeroifnull(F.sum("messages")).alias("ingested"),
        elapsed.alias("seconds"),
        (F.sum("messages") / elapsed).alias("achieved_qps"),
        lit(cores).alias("cores"),
        (F.sum("messages") / elapsed / cores).alias("qps_per_core"),
        avg(lag).alias("mean_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        _seconds_between(F.max("newest_publish"), F.max("written_at")).alias(
            "drain_seconds"
        ),
    )


def _seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / to_micros(SECOND)
