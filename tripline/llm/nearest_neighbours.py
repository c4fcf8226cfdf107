"""Approximate maximum inner product search with measured recall.

``build_index`` assigns every vector to a leaf of a k-means tree. ``calibrate`` runs a brute-force
search for a sample of the queries, and increases the number of leaves visited per query until the
target recall is reached. ``search`` routes each query to the shards that hold its leaves.

All three read ``vec_id`` and ``embedding`` and ignore other columns. A row is dropped if its id is
null, or if its vector is null, empty or zero or has a null or non-finite component. Rows are
deduplicated by id, keeping the minimum vector. Only vectors of equal dimension are compared; each
dimension except the most common gets a single leaf. If either input is empty, so is the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.expressions import typed_literal
from tripline.llm.kmeans_tree import KMeansTree
from tripline.llm.tasks import apply_arrow_udf, broadcast_model, groups, tile_slices
from tripline.llm.vectors import (
    TILE_ENTRIES,
    bounded_sample,
    most_common_dimension,
    is_valid_vector,
    block_join,
    to_matrix,
    vector_dimensions,
)
from tripline.session import scratch_table

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_VISITS_TYPE = "array<struct<cell long, leaves array<int>>>"
_WIDENING_FACTOR = 1.05
# Matrix product rounding may misorder scores that are this close, relative to the norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the indexed rows (``id``, ``vector``, ``leaf``) and row counts per node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_rows: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query, and the resulting recall on the query sample."""

    leaf_visits: int
    recall: float


def build_index(
    embeddings: DataFrame,
    branching: int = 16,
    leaf_points: int = 160,
    sample_rows: int = 32_768,
    seed: int = 42,
) -> TreeIndex:
    """Index all rows with a tree fitted on at most ``sample_rows``, ``leaf_points`` per leaf."""
    rows = scratch_table(_select_valid_embeddings(embeddings))
    dimension, n_rows = most_common_dimension(rows)
    sample = bounded_sample(
        rows.filter(F.size("vector") == dimension), n_rows, sample_rows, seed
    )
    tree = KMeansTree.fit(to_matrix(sample["vector"]), branching, leaf_points, seed)
    get_tree = broadcast_model(rows.sparkSession, tree)

    def assign_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = get_tree()
        for batch in batches:
            leaves = -vector_dimensions(batch)
            matches_dim = leaves == -model.width
            leaves[matches_dim] = model.leaves_of(to_matrix(batch.filter(matches_dim)))
            yield pa.array(leaves)

    leaves = apply_arrow_udf(rows.sparkSession, assign_leaves, "int", F.col("vector"))
    rows = scratch_table(rows.withColumn("leaf", leaves))
    leaf_rows = np.zeros(len(tree.children), np.int64)
    for leaf, count in rows.filter("leaf >= 0").groupBy("leaf").count().collect():
        leaf_rows[leaf] = count
    return TreeIndex(tree, rows, leaf_rows)


def calibrate(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_queries: int = 256,
    seed: int = 42,
) -> Calibration:
    """Find the leaf visit count at which recall@k is two standard errors above ``recall``.

    Recall is measured on at most ``sample_queries`` queries, against all indexed rows.
    """
    valid_queries = _select_valid_embeddings(queries).filter(
        F.size("vector") == index.tree.width
    )
    # Use a different seed from the tree's to avoid bias towards its training sample.
    sample = bounded_sample(
        valid_queries, valid_queries.count(), sample_queries, seed + 1
    )
    ground_truth = _exact_neighbours(index, sample, k)
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    true_leaf_ranks = []
    for query_id, query in zip(sample["id"].to_pylist(), to_matrix(sample["vector"])):
        if query_id in true_leaves:
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(index.tree.best_bins(query), 1)
            }
            true_leaf_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )
    visits = 1
    while True:
        recalls = np.array(
            [np.mean(ranks <= visits) for ranks in true_leaf_ranks] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / sqrt(len(recalls)) >= min(recall, 1):
            return Calibration(visits, float(recalls.mean()))
        visits = ceil(visits * _WIDENING_FACTOR)


def search(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    leaf_visits: int,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded. The score is the inner product, summed sequentially in double
    precision, and ties go to the smaller id. A query visits more than ``leaf_visits`` leaves if
    they hold too few rows. Adjacent leaves are searched together in shards of about ``shard_rows``
    rows, or fewer if cores would be left idle. A skewed leaf, or a shard with many queries, is
    split across several tasks.
    """
    per_core = (
        index.leaf_rows.sum() // queries.sparkSession.sparkContext.defaultParallelism
        + 1
    )
    shard_of = (np.cumsum(index.leaf_rows) - index.leaf_rows) // min(
        shard_rows, per_core
    )
    get_model = broadcast_model(
        queries.sparkSession, (index.tree, index.leaf_rows.tolist(), shard_of)
    )

    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        plan = partial(_plan_visits, *get_model(), leaf_visits, k)
        dtype = pa.list_(
            pa.struct([("cell", pa.int64()), ("leaves", pa.list_(pa.int32()))])
        )
        for batch in batches:
            for tile in tile_slices(len(batch), TILE_ENTRIES // leaf_visits):
                yield pa.array(
                    [plan(np.asarray(vec.values, float)) for vec in batch[tile]], dtype
                )

    visits = apply_arrow_udf(
        queries.sparkSession, route_queries, _VISITS_TYPE, F.col("vector")
    )
    routed_queries = scratch_table(
        _select_valid_embeddings(queries).withColumn("visits", visits)
    )
    shard = F.coalesce(
        F.get(typed_literal(shard_of.tolist(), "array<long>"), "leaf"), "leaf"
    )
    candidates = block_join(
        index.rows.withColumn("cell", shard),
        routed_queries.select("id", "vector", F.inline("visits")),
        partial(_search_block, k=k),
        _NEIGHBOURS_SCHEMA,
        2 * shard_rows,
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("id"), "embedding")
        .filter(F.col("id").isNotNull() & is_valid_vector(F.col("embedding")))
        .groupBy("id")
        .agg(F.min("embedding").alias("vector"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _exact_neighbours(index: TreeIndex, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded set of queries by visiting every leaf."""
    all_leaves = pa.array(
        [np.flatnonzero(index.leaf_rows)] * len(queries), pa.list_(pa.int32())
    )
    get_queries = broadcast_model(
        index.rows.sparkSession, queries.append_column("leaves", all_leaves)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_table = get_queries()
        for batch in batches:
            if len(query_table) and len(batch):
                yield from _search_block(pa.table(batch), query_table, k).to_batches()

    return _select_top_k(
        index.rows.filter("leaf >= 0").mapInArrow(scan, _NEIGHBOURS_SCHEMA), k
    )


def _plan_visits(
    tree: KMeansTree,
    leaf_rows: list[int],
    shard_of: np.ndarray,
    leaf_visits: int,
    k: int,
    query: np.ndarray,
) -> list[tuple[int, np.ndarray]]:
    """Return the shards that a query is routed to, each with the leaves to visit."""
    if len(query) != tree.width:
        return [(-len(query), np.array([-len(query)], np.int32))]
    selected, n_rows = [], 0
    for leaf in tree.best_bins(query):
        selected.append(leaf)
        n_rows += leaf_rows[leaf]
        if len(selected) >= leaf_visits and n_rows > k:
            break
    leaves = np.array(selected, np.int32)
    return [(shard, leaves[indices]) for shard, indices in groups(shard_of[leaves])]


def _search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows from the ``leaves`` that it visits."""
    rows = _drop_excess_duplicates(
        rows.sort_by([("leaf", "ascending"), ("id", "ascending")]), k
    )
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    points = to_matrix(rows["vector"])
    tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(points, axis=1).max()
    results = []
    for tile in tile_slices(len(queries), 2 * TILE_ENTRIES // len(rows)):
        query_ids, query_vecs = queries["id"][tile].to_numpy(), to_matrix(
            queries["vector"][tile]
        )
        query_leaves = queries["leaves"][tile]
        query_idx = np.repeat(
            np.arange(len(query_vecs)), vector_dimensions(query_leaves)
        )
        approx = np.full((len(query_vecs), len(rows)), -np.inf)
        for leaf, visits in groups(pc.list_flatten(query_leaves).to_numpy()):
            span = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
            approx[query_idx[visits], span] = (
                query_vecs[query_idx[visits]] @ points[span].T
            )
        approx[query_ids[:, None] == ids] = -np.inf

        kth = max(len(rows) - k, 0)
        cutoff = np.partition(approx, kth)[:, kth] - tolerance * np.linalg.norm(
            query_vecs, axis=1
        )
        query, row = np.nonzero(approx > np.nextafter(cutoff, -np.inf)[:, None])
        # Rescore so that equal vectors tie: matrix product rounding depends on position.
        scores = sum(
            query_vecs[query, axis] * points[row, axis]
            for axis in range(points.shape[1])
        )
        order = np.lexsort((ids[row], -scores, query))
        top_k = order[_offsets_within_runs(query[order]) < k]
        columns = (
            query_ids[query[top_k]],
            ids[row[top_k]],
            scores[top_k],
            leaves[row[top_k]],
        )
        results.append(
            pa.table(list(columns), names=["query_id", "vec_id", "score", "leaf"])
        )
    return pa.concat_tables(results)


def _drop_excess_duplicates(rows: pa.Table, k: int) -> pa.Table:
    """Keep the first ``k + 1`` copies of each vector: ``k`` results plus a possible self-match."""
    points = to_matrix(rows["vector"])
    _, group_ids = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return rows.take(np.sort(order[_offsets_within_runs(group_ids[order]) <= k]))


def _offsets_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based offset within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
