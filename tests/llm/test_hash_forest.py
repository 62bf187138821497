"""Tests for hash-prefix forest nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from hearthline.llm import queries
from hearthline.llm.hash_forest import ForestConfig, HashForest, find_nearest_neighbours
from hearthline.session import create_small_table
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import assert_same_rows


def make_embeddings_df(spark, vectors):
    rows = enumerate(np.asarray(vectors).tolist())
    return create_small_table(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )


def compute_recall(neighbours_df, vectors: np.ndarray) -> float:
    """Validate the scores and ranking of each query's results, then return the mean recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    results_by_query = dict(
        list(neighbours_df.toPandas().sort_values("rank").groupby("query_id"))
    )
    assert list(results_by_query) == list(range(0, len(vectors), 50))
    for query_id, rows in results_by_query.items():
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        assert (
            rows["rank"].tolist() == [1, 2, 3, 4, 5]
            and rows.score.is_monotonic_decreasing
            and rows.vec_id.is_unique
        )
        np.testing.assert_allclose(rows.score, cosines[rows.vec_id], rtol=1e-12)
        recalls.append(np.isin(np.argsort(-cosines)[:5], rows.vec_id).mean())
    return np.mean(recalls)


def test_recall_on_shared_embeddings(spark, shared_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(shared_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert compute_recall(queries.nearest_embeddings(spark, shared_dir), vectors) >= 0.9


@pytest.mark.parametrize("task_values", [2**20, 2**11])
def test_recall_on_clustered_vectors_with_single_and_multiple_shards(
    spark, task_values
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.4, (4000, 24)
    )
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, vectors))
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 50 = 0"),
        settings=ForestConfig(task_values=task_values),
    )
    assert compute_recall(neighbours_df, vectors) >= 0.9


def test_query_with_close_neighbours_needs_few_comparisons():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 32)).repeat(10, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = HashForest(np.arange(5000), vectors, ForestConfig())
    _, ids, _ = forest.search(vectors[:1], own_ids=np.array([0]), k=5)
    assert set(ids) < set(range(1, 10)) and len(ids) == 5 and forest.comparisons < 50


def test_ties_are_broken_by_smallest_id_across_shards(spark):
    embeddings_df = make_embeddings_df(spark, [[3e200, 1e200, -7e200]] * 300)
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id IN (1, 250)"),
        3,
        ForestConfig(task_values=2**12),
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (250, 1, 0), (250, 2, 1), (250, 3, 2)]
    assert_same_rows(neighbours_df, [(*row, 1.0) for row in expected])


def test_handles_invalid_and_duplicate_vectors(spark, odd_corpus, empty_corpus):
    cos_45 = 0.5**0.5
    expected = [(0, 1, 1, 1.0), (0, 2, 2, cos_45), (0, 3, 100, -1.0)]
    expected += [(100, 1, 2, -cos_45), (100, 2, 0, -1.0), (100, 3, 1, -1.0)]
    assert_same_rows(queries.nearest_embeddings(spark, odd_corpus), expected)
    assert queries.nearest_embeddings(spark, empty_corpus).collect() == []
