"""Helpers for NumPy code that runs inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_MODEL_BYTES = 256 * 2**20
# Several copies of each batch exist in the JVM and in Python, outside Spark-managed memory.
BATCH_BYTES = 4 * 2**20
# Fixed cost added to each chunk's length when sizing a batch; it caps the chunks per batch.
PIECE_OVERHEAD = 64
# Fibonacci hashing constant (2**64 / golden ratio). Multiplying mixes all bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHARED_SLOT = -1


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Check a model's size, broadcast it and return a function that tasks call to load it."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"A model of {len(payload)} bytes is too large to broadcast")
    broadcast = spark.sparkContext.broadcast(payload)
    return lambda: pickle.loads(broadcast.value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    spark.conf.set(
        _BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    )


def apply_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str, column: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must be annotated as iterator-to-iterator of Arrow arrays.

    The UDF is marked non-deterministic only so that a filter on its result does not run it twice.
    """
    limit_arrow_batch_size(spark)
    return F.arrow_udf(func, return_type).asNondeterministic()(column)


def batch_texts(
    texts: Iterable[Iterable[str]], limit: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Batch text chunks to about ``limit`` characters, yielding their row indices and the chunks."""
    rows, chunks, size = [], [], 0
    for row, text in enumerate(texts):
        for chunk in text:
            rows.append(row)
            chunks.append(chunk)
            size += len(chunk) + PIECE_OVERHEAD
            if size >= limit:
                yield rows, chunks
                rows, chunks, size = [], [], 0
    if rows:
        yield rows, chunks


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer, in ascending order, with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    if len(order):
        for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
            yield int(values[indices[0]]), indices


def tile_slices(size: int, batch_size: int) -> Iterator[slice]:
    """Split ``range(size)`` into slices of at most ``max(batch_size, 1)`` elements."""
    batch_size = max(batch_size, 1)
    return (
        slice(start, min(start + batch_size, size))
        for start in range(0, size, batch_size)
    )


def hash_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Map unsigned 64-bit keys to hash table slots. ``n_slots`` must be a power of two."""
    return ((keys * HASH_MULTIPLIER) >> np.uint64(65 - n_slots.bit_length())).view(
        np.int64
    )


@dataclass(frozen=True)
class SortedKeys:
    """Sorted 64-bit keys with a sparse hash index that lets most lookups skip binary search.

    Each slot records whether it is occupied and the index of its key, or a sentinel on collision.
    """

    keys: np.ndarray
    occupied: np.ndarray
    hints: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "SortedKeys":
        """Build the index from distinct unsigned keys, which must be in ascending order."""
        n_slots = 16 << len(keys).bit_length()
        slots = hash_slots(keys, n_slots)
        indices = np.arange(len(keys))
        occupied = np.zeros(n_slots, bool)
        hints = np.zeros(n_slots, np.int32)
        occupied[slots], hints[slots] = True, indices
        hints[slots[hints[slots] != indices]] = _SHARED_SLOT
        return cls(keys, occupied, hints)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the probes that match a key, and the indices of those keys."""
        slots = hash_slots(probes, len(self.occupied))
        candidates = np.flatnonzero(self.occupied[slots])
        values = probes[candidates]
        key_indices = self.hints[slots[candidates]].astype(np.intp)
        collisions = np.flatnonzero(key_indices == _SHARED_SLOT)
        key_indices[collisions] = np.searchsorted(self.keys[:-1], values[collisions])
        matches = np.flatnonzero(self.keys[key_indices] == values)
        return candidates[matches], key_indices[matches]
