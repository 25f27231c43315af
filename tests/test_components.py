import random
from itertools import pairwise

import pytest

from brookmill.operators.components import connected_components
from brookmill.session import create_literal_df, scoped_settings
from tests.support import assert_rows

# Disable partition coalescing and use small Arrow batches so edges span tasks and batches, as in a large graph.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


@pytest.mark.parametrize("edges_in_memory", [3, 1000])
def test_chains_and_hubs_are_merged_across_partitions_and_batches(
    spark, edges_in_memory
):
    chain = random.Random(0).sample(range(-50, 50), 100)
    max_hub_edges = [(2000, node) for node in range(1000, 1300)]
    min_hub_edges = [(3000, node) for node in range(3001, 3300)]
    edges = [
        *pairwise(chain),
        *max_hub_edges,
        *min_hub_edges,
        *min_hub_edges,
        (77, 77),
        (88, None),
    ]
    expected = [(node, -50) for node in range(-49, 50)] + [
        (node, 3000) for node in range(3001, 3300)
    ]
    expected += [(node, 1000) for node in (*range(1001, 1300), 2000)]
    with scoped_settings(spark, SMALL_PARTITIONS_CONF):
        assert_rows(
            connected_components(
                create_literal_df(spark, edges, "a bigint, b bigint"), edges_in_memory
            ),
            expected,
        )
