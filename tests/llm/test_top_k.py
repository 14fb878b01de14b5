"""Tests for exact top-k search, checked against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from itinera.llm import queries
from itinera.llm.ball_tree import HIGHEST, LOWEST, BallTreeNode, TopKResults
from itinera.llm.sql_equivalents import NEAREST_EMBEDDINGS
from itinera.llm.top_k import quantise, top_k_by_inner_product
from tests.llm.support import SAMPLE_FOLDER
from tests.support import assert_matches_sql, assert_rows_equal, create_df, collect_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def compute_score(left: list[int], right: list[int]) -> int:
        return max(LOWEST, min(HIGHEST, sum(a * b for a, b in zip(left, right))))

    def rank_candidates(query_id: int, query: list[int]) -> list[tuple]:
        return sorted(
            (-compute_score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in query_rows
        for rank, (negated_score, vec_id) in enumerate(
            rank_candidates(query_id, query)[:k], 1
        )
    ]


def test_query_matches_sql_equivalent(spark):
    assert_matches_sql(
        queries.nearest_embeddings(spark, SAMPLE_FOLDER),
        SAMPLE_FOLDER,
        NEAREST_EMBEDDINGS,
    )


@pytest.mark.parametrize("shard_rows", [60, 700])
def test_handles_ties_and_duplicate_vectors_across_search_rounds_and_blocks(
    spark, shard_rows
):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices(range(-3, 4), k=3) if vec_id % 3 else [3, -3, 3])
        for vec_id in range(-50, 1400)
    ]
    query_rows = [*rows[::20], (5000, [0, 0, 0])]
    input_dfs = create_df(spark, rows, VECTOR_SCHEMA), create_df(
        spark, query_rows, VECTOR_SCHEMA
    )
    assert_rows_equal(
        top_k_by_inner_product(*input_dfs, 7, shard_rows=shard_rows, block_rows=30),
        brute_force_top_k(rows, query_rows, 7),
    )


def test_handles_edge_case_vectors_duplicate_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 1, 2]),
        (3, []),
        (4, [1, 1, 1]),
        (4, [1, 1, 1]),
        (5, [-(2**62), 2**62]),
    ]
    vectors_df = create_df(
        spark, [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        {
            name: vectors_df["vec_id"]
            for name in ("score", "rank", "query_id", "shard", "count")
        }
    )
    assert_rows_equal(
        top_k_by_inner_product(vectors_df, vectors_df, shard_rows=2),
        brute_force_top_k(valid_rows, list(dict(valid_rows).items()), 10),
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001, 1e30], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    actual = collect_rows(
        create_df(spark, enumerate(rows), "key int, v array<float>").select(
            "key", quantise("v", 1024)
        )
    )
    assert [vector for _, vector in sorted(actual)] == [
        [512, -1, HIGHEST],
        [],
        None,
        None,
        None,
        None,
    ]


def test_ball_tree_prunes_clusters_with_and_without_shared_score_bound():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (16, 8))
    vectors = centres[rng.integers(16, size=8000)] + rng.integers(-20, 20, (8000, 8))
    tree = BallTreeNode(np.arange(8000), vectors)
    ids = np.arange(40)
    baseline = TopKResults(10, np.full(40, LOWEST), np.full(40, HIGHEST))
    n_scored_baseline = tree.search(ids, vectors[ids], baseline)
    bounded = TopKResults(10, baseline.scores[:, -1], np.full(40, HIGHEST))
    assert (
        tree.search(ids, vectors[ids], bounded) <= n_scored_baseline < 0.5 * 40 * 8000
    )
    assert (bounded.ids == baseline.ids).all()


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], []), ([(1, [1])], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])],
)
def test_returns_empty_result_without_candidate_pairs(spark, rows, asked):
    result = top_k_by_inner_product(
        create_df(spark, rows, VECTOR_SCHEMA), create_df(spark, asked, VECTOR_SCHEMA)
    )
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert collect_rows(result) == []
