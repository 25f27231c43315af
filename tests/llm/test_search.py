import math

import numpy as np
import pytest

from brookmill.llm import plans, plans_sql
from brookmill.llm.impact_index import ImpactShard
from brookmill.llm.search import build_index, to_fixed_point, search_index
from brookmill.llm.tables import SCHEMAS
from brookmill.session import create_literal_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows


def brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    ranked = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return ranked


def test_plan_matches_reference_sql(spark, corpus):
    assert_rows(
        plans.nearest_vectors(spark, corpus.path),
        corpus.query(plans_sql.NEAREST_VECTORS),
    )


@pytest.mark.parametrize("spread", [1, 3, 1000, 1 << 28])
@pytest.mark.parametrize("levels", [1, 32])
def test_shard_returns_exact_top_k_regardless_of_quantisation(spread, levels):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (400, 12)) * (
        rng.random((400, 12)) < 0.7
    )
    ids = rng.permutation(400)
    shard = ImpactShard.build(ids, vectors, levels)
    for query_id, query in [*zip(ids[:30], vectors[:30]), (None, np.zeros(12, int))]:
        result = shard.search(query, 10, query_id)
        expected = brute_force_top_k(
            list(zip(ids, vectors.tolist())), [(query_id, query.tolist())], 10
        )
        assert list(zip(result.ids, result.scores)) == [row[2:] for row in expected]


def test_search_terminates_early_when_a_few_impacts_dominate():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-20, 21, (5000, 32))
    vectors[:20, :2] = 1000
    result = ImpactShard.build(np.arange(5000), vectors, 32).search(vectors[0], 10, 0)
    assert set(result.ids) < set(range(1, 20))
    assert result.postings_read < 0.1 * vectors.size and result.rescored < 100


def test_persisted_index_matches_brute_force_across_query_blocks_and_shards(
    spark, path
):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-4, 5, (300, 6)).tolist())
    )
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(300, 450)]
    vectors_df = create_literal_df(
        spark, vectors, "vec_id bigint, vector array<bigint>"
    )
    build_index(vectors_df, shard_components=200).write.parquet(path("index"))
    result_df = search_index(
        spark.read.parquet(path("index")),
        vectors_df.filter("vec_id % 10 = 0"),
        k=5,
        block_queries=7,
    )
    assert_rows(result_df, brute_force_top_k(vectors, vectors[::10], 5))


def test_search_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [(0, [1.0, -0.0001]), (0, [1.0, -0.0001]), (1, [0.5]), (1, [0.5])]
    valid_rows += [(2, []), (3, [0.0, 0.0, 9.0]), (4, [0.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [3e38]),
        (None, [1.0]),
    ]
    vectors_df = to_fixed_point(
        with_clashing_columns(
            create_literal_df(spark, valid_rows + invalid_rows, SCHEMAS["embeddings"])
        )
    )
    scaled_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert_rows(
        search_index(build_index(vectors_df), vectors_df),
        brute_force_top_k(scaled_rows, list(dict(scaled_rows).items()), 10),
    )
