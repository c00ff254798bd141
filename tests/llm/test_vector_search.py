"""Tests for collision-counting nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from patentloom.llm import queries
from patentloom.llm.collision_index import CollisionHashing, CollisionIndex
from patentloom.llm.vector_search import find_nearest_neighbours
from tests.comparison import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(
    rows: list[tuple], vectors: np.ndarray, stride: int, k: int
) -> float:
    """Validate the scores and ranks of the search results, then return recall@k."""
    dot_products = vectors[::stride] @ vectors.T
    dot_products[
        np.arange(len(dot_products)), np.arange(len(dot_products)) * stride
    ] = -np.inf
    assert len(rows) == k * len(dot_products)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        math.isclose(score, dot_products[query_id // stride, vec_id])
        for query_id, _, vec_id, score in rows
    )
    top_k_thresholds = np.sort(dot_products)[:, -k] - 1e-12
    return np.mean(
        [
            score >= top_k_thresholds[query_id // stride]
            for query_id, _, _, score in rows
        ]
    )


def test_recall_on_generated_embeddings(spark, data_dir, generated):
    rows = sorted(generated("embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            collect_rows(queries.nearest_embeddings(spark, data_dir)), vectors, 20, 20
        )
        > 0.95
    )


def test_recall_across_blocks_with_varying_norms_and_duplicate_vectors(table):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))
    vectors[::3] = vectors[0]
    vectors_df = table(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 10 = 0")
    neighbours_df = find_nearest_neighbours(
        queries_df, vectors_df, 10, block_vectors=400, block_queries=60
    )
    assert compute_recall(collect_rows(neighbours_df), vectors, 10, 10) > 0.95


@pytest.mark.parametrize("clusters, share", [(4000, 0.25), (40, 0.1)])
def test_index_verifies_only_a_small_fraction_of_vectors(clusters, share):
    rng = np.random.default_rng(1)
    vectors = np.resize(rng.standard_normal((clusters, 64)), (4000, 64))
    vectors += 0.3 * rng.standard_normal(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), vectors, CollisionHashing())
    assert (
        np.isfinite(index.verified_scores(np.arange(50), vectors[:50], 10)).mean()
        < share
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(5, [9.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(
        f"{VECTOR_SCHEMA}, id string, score string", [(*row, "a", "b") for row in rows]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 1 OR vec_id >= 5"), vectors_df, 20
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_empty_corpus_returns_no_neighbours(table):
    assert (
        find_nearest_neighbours(
            table(VECTOR_SCHEMA, [(1, [1.0])]), table(VECTOR_SCHEMA, []), 3
        ).collect()
        == []
    )
