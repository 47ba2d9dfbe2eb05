"""Tests for the random projection forest and nearest neighbour search against brute force."""

from __future__ import annotations

import math
from itertools import islice

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns
from tests.support import connect_duckdb, make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.forest import RandomProjectionForest
from tillhouse.llm.neighbours import SearchSettings, nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 24))
    points = centres[rng.integers(60, size=count)] + rng.normal(0, 0.3, (count, 24))
    return points * rng.uniform(0.7, 1.4, (count, 1))


def validate_and_compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate the neighbour lists for query ids 0, 20, ... and return the mean recall@k."""
    groups = result_df.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    recalls = []
    assert sorted(groups.groups) == list(range(0, len(vectors), 20))
    for query_id, neighbours in groups:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.vec_id.is_unique
        )
        assert neighbours.score.is_monotonic_decreasing
        np.testing.assert_allclose(
            neighbours.score, scores[neighbours.vec_id], rtol=1e-12
        )
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:k], neighbours.vec_id).mean()
        )
    return float(np.mean(recalls))


def test_search_visits_each_leaf_once_and_prioritizes_nearest_leaves():
    vectors = generate_clustered_vectors(6000)
    forest = RandomProjectionForest(vectors[:4000], trees=16, depth=7)
    assert sorted(forest.search(vectors[0])) == list(range(16 * 128))
    leaf_ids = forest.leaves_of(vectors)
    candidate_fractions = []
    recalls = []
    for query in vectors[::200]:
        is_candidate = np.isin(leaf_ids, list(islice(forest.search(query), 32))).any(
            axis=1
        )
        candidate_fractions.append(is_candidate.mean())
        recalls.append(is_candidate[np.argsort(-vectors @ query)[:10]].mean())
    assert np.mean(recalls) >= 0.9 and np.mean(candidate_fractions) < 0.25


def test_forest_neighbours_query_meets_recall_target(spark, data_root):
    dataset = str(data_root / "sf0.1")
    rows = (
        connect_duckdb(dataset)
        .sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        .fetchall()
    )
    assert (
        validate_and_compute_recall(
            queries.forest_neighbours(spark, dataset), np.array(rows)[:, 0], 20
        )
        >= 0.9
    )


def test_meets_recall_target_with_many_tiles_and_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    settings = SearchSettings(trees=8, sample_values=24_000, tile_values=10_000)
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, settings
    )
    assert validate_and_compute_recall(neighbours_df, vectors, 10) >= 0.9


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (7, [2, 5]),
        (3, [2, -1]),
        (4, [2]),
        (2, [-3, 1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "id", "vector"
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df.where("vec_id = 1 OR vec_id > 9"), vectors_df)
    ) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 7, 2.0),
        (1, 4, 2, -3.0),
    ]


@pytest.mark.parametrize(("n_queries", "n_vectors"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_when_no_neighbours_exist(spark, n_queries, n_vectors):
    df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert nearest_neighbours(df.limit(n_queries), df.limit(n_vectors)).collect() == []
