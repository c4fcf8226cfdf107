"""Tests for the embedding deduplication range join against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    min_label_by_component,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples
from tripline.llm.embedding_dedup import Pivots, find_near_duplicate_vectors
from tripline.llm.vectors import block_join, normalize_rows


def brute_force_duplicates(rows, threshold=0.95):
    ids = [vec_id for vec_id, _ in rows]
    points = [np.array(vector or [0], np.float32).astype(float) for _, vector in rows]
    valid_indices = [
        i for i, point in enumerate(points) if np.isfinite(point).all() and point.any()
    ]
    norms = [np.linalg.norm(point) for point in points]
    pairs = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if len(points[a]) == len(points[b])
        and points[a] @ points[b] / (norms[a] * norms[b]) >= threshold
    ]
    match_counts = Counter(i for pair in pairs for i in pair)
    return Counter(
        (
            vec_id,
            match_counts[i],
            canonical_id,
            vec_id is not None and vec_id == canonical_id,
        )
        for i, (vec_id, canonical_id) in enumerate(
            zip(ids, min_label_by_component(ids, pairs))
        )
    )


@pytest.mark.parametrize("width, n_pivots", [(4, 25), (32, 6)])
def test_finds_each_pair_once_across_cells_and_blocks(spark, width, n_pivots):
    rng = np.random.default_rng(width)
    random_points = rng.normal(size=(400, width)) * rng.uniform(0.1, 9, (400, 1))
    dense_cluster = random_points[0] / np.linalg.norm(random_points[0])
    dense_cluster = dense_cluster + rng.normal(size=(200, width)) * 0.24 / width**0.5
    points = np.vstack(
        [random_points, dense_cluster, random_points[:20], random_points[:10]]
    )
    rows = list(zip(rng.permutation(len(points)).tolist(), points.tolist()))
    result_df = find_near_duplicate_vectors(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), n_pivots=n_pivots, block_rows=60
    )
    assert Counter(collect_sorted_tuples(result_df)) == brute_force_duplicates(rows)


def test_edge_case_rows_match_brute_force(spark):
    unit_vector = [1, 0, 0, 0, 0]
    at_threshold = [19, 6, 1, 1, 1]
    invalid_vectors = [
        None,
        [],
        [0] * 5,
        [1, None, 0, 0, 0],
        [np.nan] * 5,
        [np.inf, 0, 0, 0, 0],
    ]
    vectors = [
        unit_vector,
        at_threshold,
        [19, -6.001, 1, 1, 1],
        [1, 0],
        [9, 1],
        [0, 0, 0, 3e38, 3e38],
    ]
    rows = [
        *enumerate(vectors + invalid_vectors * 2),
        (0, unit_vector),
        (None, unit_vector),
        (None, [0, 0, 1, 0, 0]),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
        )
    )
    assert Counter(actual) == brute_force_duplicates(rows)
    assert (
        (1, 3, 0, False) in actual
        and (2, 0, 2, True) in actual
        and (4, 1, 3, False) in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_finds_no_duplicates_without_valid_vectors(spark, rows):
    result_df = find_near_duplicate_vectors(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert Counter(collect_sorted_tuples(result_df)) == brute_force_duplicates(rows)


def test_clustered_vectors_are_replicated_to_few_cells():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 64)), 50, axis=0)
    points += rng.normal(size=points.shape) * 0.2
    pivots = Pivots.fit(pa.array(points.tolist()), 120, seed=1)
    _, replica_mask = pivots.route(normalize_rows(points), radius=0.1**0.5)
    assert replica_mask.sum(axis=1).mean() < len(pivots.points) / 20


@pytest.mark.parametrize("width", [2, 3, 64])
def test_routing_colocates_pairs_at_similarity_threshold(width):
    rng = np.random.default_rng(width)
    left, orthogonal = (
        normalize_rows(rng.normal(size=(5000, width))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = 0.95 * left + (1 - 0.95**2) ** 0.5 * orthogonal
    pivots = Pivots.fit(pa.array(left.tolist()), 256, seed=1)
    (left_cells, left_replica_mask), (right_cells, right_replica_mask) = (
        pivots.route(side, radius=0.1**0.5) for side in (left, right)
    )
    pair_indices = np.arange(len(left))
    assert (
        (left_cells == right_cells)
        | left_replica_mask[pair_indices, right_cells]
        | right_replica_mask[pair_indices, left_cells]
    ).all()
    assert right_replica_mask.mean() < 0.2


def test_block_join_splits_skewed_cells(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id % 50) AS cell")

    def count_block_rows(left, right):
        return pa.table({"left": [len(left)], "right": [len(right)]})

    block_sizes = collect_sorted_tuples(
        block_join(
            skewed_df,
            skewed_df,
            count_block_rows,
            "left long, right long",
            block_rows=200,
        )
    )
    assert max(map(max, block_sizes)) < 250
    assert sum(left * right for left, right in block_sizes) == 2020**2 + 49 * 20**2
