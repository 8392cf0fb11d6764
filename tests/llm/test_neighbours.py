"""Tests for nearest-neighbour search against brute-force inner products."""

from __future__ import annotations

import numpy as np
import pytest

from snapledger.llm.kmeans_tree import KMeansTree
from snapledger.llm.neighbours import VectorIndex
from tests.llm.corpus import documents
from tests.support import bag


def embeddings(spark, rows):
    return documents(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")


def clustered(count: int, spread: float) -> np.ndarray:
    """Generate vectors with widely varying norms around a few cluster centres."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[
        rng.integers(0, 30, count)
    ] + spread * rng.normal(size=(count, 16))
    return (vectors * rng.uniform(0.5, 2, (count, 1))).astype(np.float32).astype(float)


def reference_nearest_neighbours(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple]:
    scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
    neighbour_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(neighbour_ids[:k], start=1)
    ]


@pytest.mark.parametrize("spread", [0.3, 10], ids=["clustered", "shapeless"])
def test_recall_target_holds_beyond_calibration_queries(spark, spread):
    vectors = clustered(4000, spread)
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = VectorIndex.build(embeddings_df, sample_size=1500, leaf_size=16)
    results = index.search(
        embeddings_df.filter("vec_id % 10 = 0"),
        k=10,
        calibration_size=100,
        block_rows=300,
    ).collect()
    expected = {
        (query_id, vec_id)
        for n in range(0, 4000, 10)
        for query_id, _, vec_id, _ in reference_nearest_neighbours(vectors, n, 10)
    }
    assert index.leaf_rows.sum() == len(vectors) and len(results) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in results}) >= 0.9 * len(
        expected
    )
    assert all(
        row.score == np.cumsum(vectors[row.query_id] * vectors[row.vec_id])[-1]
        for row in results
    )


def test_nearest_neighbour_leaf_ranks_high_for_clustered_vectors():
    vectors = clustered(4000, 0.3)
    tree = KMeansTree.fit(vectors, branching=8, leaf_size=16)
    leaves = tree.leaves_of(vectors)
    leaf_ranks = [
        list(tree.best_leaves(vectors[n])).index(
            leaves[reference_nearest_neighbours(vectors, n, 1)[0][2]]
        )
        for n in range(50)
    ]
    assert np.quantile(leaf_ranks, 0.9) < 0.05 * len(set(leaves))


def test_ties_between_many_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = clustered(900, 1)
    vectors[::3] = 8 * vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    actual_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id < 9"), k=5, recall=1, block_rows=64
    )
    assert bag(actual_df) == bag(
        row
        for query_id in range(9)
        for row in reference_nearest_neighbours(vectors, query_id, 5)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-2.0, 1.0]), (3, [0.0, 3.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [9.0, 9.0])]
    )
    actual_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id NOT IN (2, 3)")
    )
    assert bag(actual_df) == bag([(1, 1, 3, 0.0), (1, 2, 2, -2.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no vector", "one vector"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        VectorIndex.build(embeddings(spark, rows))
        .search(embeddings(spark, rows))
        .collect()
        == []
    )
