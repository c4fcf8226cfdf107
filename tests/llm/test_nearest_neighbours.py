"""Tests for k-means tree nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tests.llm.support import EMBEDDINGS_SCHEMA, with_conflicting_columns, write_table
from tests.support import create_df, collect_sorted_tuples
from tripline.llm.kmeans_tree import KMeansTree
from tripline.llm.nearest_neighbours import build_index, calibrate, search
from tripline.llm.queries import embedding_neighbours


def brute_force_neighbours(points, query_ids, k):
    """Return each query's exact top-k neighbours by inner product, using row indices as ids."""
    points = np.asarray(points, np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    pairs = [
        {(query_id, vec_id) for query_id, _, vec_id, *_ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_calibration_meets_target_recall_with_few_leaf_visits_on_clustered_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 24))[rng.integers(60, size=6000)]
    points = (points + rng.normal(size=points.shape) * 0.4) * rng.uniform(
        0.3, 3, (6000, 1)
    )
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(points.tolist()))
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    index = build_index(embeddings_df, branching=6, leaf_points=25, sample_rows=2000)
    calibration = calibrate(index, queries_df, 10, sample_queries=150)
    actual = collect_sorted_tuples(
        search(index, queries_df, 10, calibration.leaf_visits, shard_rows=500)
    )
    assert index.leaf_rows.sum() == 6000 and len(actual) == 6000
    assert (
        calibration.recall >= 0.95
        and calibration.leaf_visits < np.count_nonzero(index.leaf_rows) / 4
    )
    assert (
        recall(actual, brute_force_neighbours(points, range(0, 6000, 10), 10)) >= 0.93
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 33))
    points[rng.permutation(900)[:300]] = points[0] * 2
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(points.tolist()))
    index = build_index(embeddings_df, branching=4, leaf_points=30)
    result_df = search(
        index, embeddings_df.filter("vec_id % 5 = 0"), 7, leaf_visits=900, shard_rows=40
    )
    assert collect_sorted_tuples(result_df) == brute_force_neighbours(
        points, range(0, 900, 5), 7
    )


def test_search_has_high_recall_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_neighbours(
        [row.embedding for row in rows], range(0, len(rows), 20), 20
    )
    actual = collect_sorted_tuples(embedding_neighbours(spark, sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (3, [2, 0]),
        (2, [0, 2]),
        (2, [0, 9]),
        (1, [-1, 0]),
    ]
    rows += [
        (None, [9, 9]),
        (20, None),
        (40, [0, 0]),
        (5, [1, None]),
        (6, [np.inf, 1]),
        (7, []),
    ]
    rows += [(60, [1, 1, 1]), (8, [1, 2, 3]), (80, [5])]
    data_dir = write_table(
        with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows)),
        tmp_path,
        "embeddings",
    )
    assert collect_sorted_tuples(
        embedding_neighbours(spark, data_dir), "query_id", "rank", "vec_id", "score"
    ) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
        (60, 1, 8, 6.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    data_dir = write_table(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), tmp_path, "embeddings"
    )
    assert embedding_neighbours(spark, data_dir).count() == 0


def test_traversal_visits_each_leaf_once_and_reaches_best_match_early():
    points = np.random.default_rng(3).normal(size=(2000, 8))
    tree = KMeansTree.fit(points, branching=4, leaf_points=20, seed=1)
    leaf_ids = tree.leaves_of(points)
    visit_order = list(tree.best_bins(points[0]))
    assert (
        sorted(visit_order) == np.unique(leaf_ids).tolist()
        and np.bincount(leaf_ids).max() <= 20
    )
    assert (
        visit_order.index(leaf_ids[(points @ points[0]).argmax()])
        < len(visit_order) / 10
    )
