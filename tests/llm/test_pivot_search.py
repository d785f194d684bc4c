"""Test pivot-table search against brute-force scoring of every pair."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.building import make_df, values
from tests.comparing import assert_same_table
from tests.llm.texts import run_sql
from wardlake.llm import queries
from wardlake.llm.pivot_search import (
    PivotTable,
    farthest_first,
    pivot_distances,
    quantize,
    top_inner_products,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_id, vectors, k):
    scores = {
        n: sum(a * b for a, b in zip(vectors[query_id], v)) for n, v in vectors.items()
    }
    return sorted((-score, n) for n, score in scores.items() if n != query_id)[:k]


@pytest.mark.parametrize("k", [5, 1000])
def test_top_k_is_exact_across_blocks_with_ties_and_edge_cases(spark, k):
    rng = np.random.default_rng(8)
    vectors = dict(enumerate(rng.integers(-2, 3, (200, 4)).tolist()))
    vectors |= {n: [1, 1, 1, 1] for n in range(200, 300)}
    vectors |= {300: [], 301: [2**30] * 4, 302: [2**30, 2**30 - 1]}
    vectors |= {310: [0, 0, 0, 1, 7], 320: [2**30 + 1] * 4}
    edge_cases = [
        (330, None),
        (None, [9, 9, 9, 9]),
        (0, vectors[0]),
        (10, [3, 3, 3, 3]),
    ]
    df = make_df(spark, VECTORS_SCHEMA, [*vectors.items(), *edge_cases])
    df = df.withColumns(dict.fromkeys(["score", "rank", "distances"], lit("clash")))
    actual_df = top_inner_products(df.filter("vec_id % 10 = 0"), df, k, 4, 16, 100)
    assert values(actual_df) == [
        (query_id, rank, vec_id, -neg_score)
        for query_id in sorted(vectors)
        if query_id % 10 == 0
        for rank, (neg_score, vec_id) in enumerate(
            brute_force_top_k(query_id, vectors, k), 1
        )
    ]


def test_search_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(9)
    centroids = rng.normal(0, 100, (30, 32))
    vectors = (centroids[np.arange(6000) % 30] + rng.normal(0, 3, (6000, 32))).astype(
        np.int64
    )
    distances = pivot_distances(vectors, farthest_first(vectors[:500], 32))
    table = PivotTable(np.arange(6000), vectors, distances)
    for query_id in range(10):
        ids, scores = table.search(query_id, vectors[query_id], distances[query_id], 5)
        assert list(zip(-scores, ids)) == brute_force_top_k(
            query_id, dict(enumerate(vectors.tolist())), 5
        )
    assert table.scored < 0.1 * 10 * 6000


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [-math.inf], [3e38]]
    df = make_df(spark, "n int, x array<float>", list(enumerate(vectors)))
    actual = sorted(df.select("n", quantize("x", 256)).collect())
    assert [vector for _, vector in actual] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty = make_df(spark, VECTORS_SCHEMA, [])
    one_row = make_df(spark, VECTORS_SCHEMA, [(0, [1])])
    for query_df, candidate_df in (
        (empty, empty),
        (one_row, empty),
        (empty, one_row),
        (one_row, one_row),
    ):
        assert top_inner_products(query_df, candidate_df, 5).count() == 0


def test_nearest_embeddings_query_matches_sql_definition(spark, sample_dir):
    expected = run_sql("nearest_embeddings", sample_dir)
    assert_same_table(queries.nearest_embeddings(spark, sample_dir), expected)
