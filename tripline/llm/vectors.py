"""Shared utilities for the embedding operators: validation, sampling, k-means and block joins."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.llm.tasks import tile_slices
from tripline.operators.joins import prepare_lookup_side, union_by_name

# Approximate number of entries per tile in tiled matrix multiplication.
TILE_ENTRIES = 2**20

_KMEANS_ITERATIONS = 8


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and entirely finite. Never returns null."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def vector_dimensions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the dimension of each vector."""
    return np.asarray(pc.list_value_length(vectors), np.int32)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, prescaling by a power of two to avoid overflow when squaring."""
    exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def most_common_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the most common dimension of ``vector`` and its row count."""
    counts = df.groupBy(F.size("vector").alias("width")).count()
    return tuple(counts.orderBy(F.desc("count"), "width").first() or (0, 0))


def bounded_sample(df: DataFrame, n_rows: int, limit: int, seed: int) -> pa.Table:
    """Sample up to ``limit`` of ``n_rows`` distinct rows, independent of order and partitioning."""
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) / 2**53
    return (
        df.where(sample_key * n_rows < 2 * limit)
        .orderBy(sample_key)
        .limit(limit)
        .toArrow()
    )


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest cluster centre for each point."""
    offsets = (centres**2).sum(axis=1) / 2
    labels = np.empty(len(points), np.intp)
    for tile in tile_slices(len(points), TILE_ENTRIES // len(centres)):
        labels[tile] = (points[tile] @ centres.T - offsets).argmax(axis=1)
    return labels


def k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``k`` cluster centres with Lloyd's algorithm. Requires at least one point."""
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest_centres(points, centres)
        order = np.argsort(labels, kind="stable")
        _, start_indices, counts = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(points[order], start_indices) / counts[:, None]
    return centres


def block_join(
    left: DataFrame,
    right: DataFrame,
    join_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``join_fn`` blockwise, covering each left-right row pair in a ``cell`` exactly once.

    A side with more than ``block_rows`` rows in a cell is hash-partitioned into blocks by ``id``.
    Each block pair is processed as a separate group, so no task loads an entire skewed cell. Both
    inputs are read twice and should be materialized.
    """
    df = union_by_name(
        left.withColumn("side", F.lit(0)), right.withColumn("side", F.lit(1))
    )
    block_counts = [
        F.ceil(F.count_if(F.col("side") == side) / block_rows) for side in (0, 1)
    ]
    cell_blocks = df.groupBy("cell").agg(F.array(*block_counts).alias("blocks"))
    df = df.join(
        prepare_lookup_side(cell_blocks.where(F.array_max("blocks") > 1)),
        "cell",
        "left",
    )
    for side in (0, 1):
        n_blocks = F.greatest(F.col("blocks")[side], F.lit(1))
        hashed_block = F.when(
            F.col("side") == side, F.array(F.pmod(F.xxhash64("id"), n_blocks))
        )
        block_ids = hashed_block.otherwise(F.sequence(F.lit(0), n_blocks - 1))
        df = df.withColumn(f"block_{side}", F.explode(block_ids))
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def join_block_pair(group: pa.Table) -> pa.Table:
        sides = [group.filter(pc.equal(group["side"], side)) for side in (0, 1)]
        return (
            join_fn(*sides).cast(empty_table.schema)
            if all(map(len, sides))
            else empty_table
        )

    block_pairs = df.drop("blocks").groupBy("cell", "block_0", "block_1")
    return block_pairs.applyInArrow(join_block_pair, schema)
