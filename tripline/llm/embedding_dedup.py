"""Group near-duplicate embeddings using an exact range join on the unit sphere.

Each vector is assigned to the Voronoi cell of its nearest pivot, called its home cell. If a
matching pair spans two cells, one of the vectors is within half the radius of their boundary, so
only vectors that close to a boundary are replicated across it. Cells are then joined
independently. The choice of pivots affects only performance, never the result. High-dimensional
vectors with no cluster structure lie near many boundaries, so with few pivots the cost approaches
that of an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import UnionFind, with_component_leaders
from tripline.llm.tasks import apply_arrow_udf, broadcast_model, tile_slices
from tripline.llm.vectors import (
    TILE_ENTRIES,
    bounded_sample,
    most_common_dimension,
    is_valid_vector,
    block_join,
    k_means,
    nearest_centres,
    to_matrix,
    normalize_rows,
    vector_dimensions,
)
from tripline.operators.joins import prepare_lookup_side
from tripline.session import scratch_table

MAX_PIVOTS = 2048

# Added to the radius so that floating-point error cannot exclude a vector from a cell.
_TOLERANCE = 1e-6
_TILE_ROWS = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    n_pivots: int | None = None,
    sample_rows: int = 16_384,
    block_rows: int = 16_384,
    seed: int = 42,
) -> DataFrame:
    """Match rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows it
    matches), ``component_id`` (the minimum ID in its connected component) and ``kept`` (whether
    that is its own ID). Similarity is computed in double precision. Pivots are fitted on at most
    ``sample_rows`` vectors, and their default count scales with the square root of the table size.
    Identical vectors are deduplicated before the join, and oversized cells are split into blocks
    of about ``block_rows`` rows.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element.
    Vectors of different dimensions do not match each other. Identical valid vectors always match,
    so duplicate rows count towards ``n_links``. Rows with a null ID match normally but are never
    kept. Empty input produces empty output, and other columns are ignored.
    """
    valid_vector = F.when(is_valid_vector(F.col("embedding")), F.col("embedding"))
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), valid_vector.alias("vector")
    )
    nodes = scratch_table(
        vectors.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("candidate"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    dim, n_rows = most_common_dimension(nodes)
    same_dim_vectors = nodes.select("vector").filter(F.size("vector") == dim)
    sample = bounded_sample(same_dim_vectors, n_rows, sample_rows, seed)["vector"]
    pivots = Pivots.fit(
        sample, min(n_pivots or ceil(sqrt(n_rows) / 16), MAX_PIVOTS), seed
    )

    matches = scratch_table(_range_join(nodes, pivots, threshold, block_rows))
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    duplicates = (
        with_component_leaders(nodes, matches.selectExpr("node AS src", "root AS dst"))
        .join(match_counts, "node", "left")
        .selectExpr("vector", "leader", "copies - 1 + coalesce(partners, 0) AS n_links")
        .filter("n_links > 0")
    )
    component_id = F.coalesce("leader", "vec_id")
    return vectors.join(prepare_lookup_side(duplicates), "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


@dataclass(frozen=True)
class Pivots:
    """Unit vectors that partition the sphere into Voronoi cells, and their pairwise distances."""

    points: np.ndarray
    distances: np.ndarray

    @classmethod
    def fit(cls, sample: pa.ChunkedArray, n_pivots: int, seed: int) -> "Pivots":
        """Select the normalized sample vectors nearest to up to ``n_pivots`` k-means centroids."""
        points = normalize_rows(to_matrix(sample))
        if len(points):
            centroids = k_means(points, n_pivots, np.random.default_rng(seed))
            points = points[np.unique(nearest_centres(centroids, points))]
        return cls(points, _chord_distance(points @ points.T))

    def route(
        self, unit_vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and a mask of the other cells to replicate it to."""
        cosines = unit_vectors @ self.points.T
        home = cosines.argmax(axis=1)
        max_cosines = cosines.max(axis=1, keepdims=True)
        # Between two matching vectors in different cells lies a point equidistant from both pivots,
        # and one vector is within half the radius of it. By the triangle inequality, that vector
        # is at most one radius farther from the other pivot than from its own.
        replica_mask = _chord_distance(cosines) - _chord_distance(max_cosines) <= radius
        # The equidistant point lies on the hyperplane that bisects the two pivots.
        replica_mask &= (
            max_cosines - cosines <= radius / 2 * self.distances[home] + _TOLERANCE
        )
        return home, replica_mask & (home[:, None] != np.arange(len(self.points)))


def _chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _range_join(
    nodes: DataFrame, pivots: Pivots, threshold: float, block_rows: int
) -> DataFrame:
    """Return each matched ``node`` with its match count (``partners``) and ``root`` per block."""
    get_pivots = broadcast_model(nodes.sparkSession, pivots)
    radius = float(_chord_distance(threshold)) + _TOLERANCE

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield each vector's cell IDs, home cell first.

        Vectors whose dimension differs from the pivots' go to one dedicated cell per dimension.
        """
        model = get_pivots()
        for batch in batches:
            for tile in tile_slices(len(batch), TILE_ENTRIES // MAX_PIVOTS):
                dims = vector_dimensions(batch[tile])
                cells = [[-dim] for dim in dims.tolist()]
                same_dim_rows = np.flatnonzero(dims == model.points.shape[1])
                if len(same_dim_rows):
                    unit_vectors = normalize_rows(
                        to_matrix(batch[tile].take(same_dim_rows))
                    )
                    for row, home, mask in zip(
                        same_dim_rows, *model.route(unit_vectors, radius)
                    ):
                        cells[row] = [int(home), *np.flatnonzero(mask).tolist()]
                yield pa.array(cells, pa.list_(pa.int32()))

    cells = apply_arrow_udf(
        nodes.sparkSession, assign_cells, "array<int>", F.col("vector")
    )
    routed = scratch_table(
        nodes.select("node", "vector", "copies", cells.alias("cells"))
    )
    columns = ("node AS id", "vector", "copies")
    earlier_cells_expr = "filter(cells, other -> other < cells[0]) AS earlier_cells"
    return block_join(
        routed.selectExpr(*columns, "cells[0] AS cell", earlier_cells_expr),
        routed.selectExpr(*columns, "explode(cells) AS cell", "cells[0] AS home"),
        partial(_join_block, threshold=threshold),
        "node long, partners long, root long",
        block_rows,
    )


def _join_block(residents: pa.Table, callers: pa.Table, threshold: float) -> pa.Table:
    """Match a cell's own vectors (``residents``) against its probe vectors (``callers``).

    The probe side contains the cell's own vectors plus replicas from other cells.
    """
    sides = (residents, callers)
    left, right = (normalize_rows(to_matrix(side["vector"])) for side in sides)
    table = pa.concat_tables(sides)
    nodes, idx, inverse = np.unique(
        table["id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = table["copies"].to_numpy()[idx]
    left_node_idx = inverse[: len(left)]
    right_node_idx = inverse[len(left) :]
    is_replica = callers["home"].to_numpy() != callers["cell"].to_numpy()
    home_cells, home_idx = np.unique(callers["home"].to_numpy(), return_inverse=True)
    in_earlier_cell = _membership_matrix(residents["earlier_cells"], home_cells)

    match_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for row_tile in tile_slices(len(left), _TILE_ROWS):
        for col_tile in tile_slices(len(right), TILE_ENTRIES // _TILE_ROWS):
            cosines = left[row_tile] @ right[col_tile].T
            row, col = np.divmod(np.flatnonzero(cosines >= threshold), cosines.shape[1])
            row = row + row_tile.start
            col = col + col_tile.start
            src, dst = left_node_idx[row], right_node_idx[col]
            # Deduplicate pairs. A pair appears twice if its vectors share a home cell or are
            # replicated to each other's cells.
            keep_mask = np.where(
                is_replica[col], ~in_earlier_cell[row, home_idx[col]], src < dst
            )
            src, dst = src[keep_mask], dst[keep_mask]
            np.add.at(match_counts, src, copies[dst])
            np.add.at(match_counts, dst, copies[src])
            union_find.unite(src, dst)
    result = pa.table(
        {"node": nodes, "partners": match_counts, "root": nodes[union_find.roots]}
    )
    return result.filter(match_counts > 0)


def _membership_matrix(lists: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` each list contains. ``values`` must be unique and sorted."""
    row_idx = np.repeat(np.arange(len(lists)), vector_dimensions(lists))
    elements = pc.list_flatten(lists).to_numpy()
    in_values = np.isin(elements, values)
    membership = np.zeros((len(lists), len(values)), bool)
    membership[row_idx[in_values], np.searchsorted(values, elements[in_values])] = True
    return membership
