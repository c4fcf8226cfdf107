"""Clusters near-duplicate texts with a meet-in-the-middle search over SimHash fingerprints.

Two fingerprints within a given Hamming radius share a bit-flipped variant within half that radius
of both. Each distinct fingerprint is therefore expanded to all such variants, and fingerprints that
collide are verified and linked. There are no false negatives.

A radius of 3 gives 2,081 variants. To reduce shuffle size, variants are bucketed by their XOR fold
(the XOR of their fixed-width bit slices), and all variants of a fingerprint in the same bucket are
shuffled as one row. The fold width grows with the corpus to keep buckets small. The fold depends on
every bit, so a large cluster of near duplicates is spread across many buckets.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations, islice, repeat, tee
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.components import UnionFind, with_component_leaders
from tripline.llm.corpus import (
    document_key,
    fetch_documents,
    text_or_empty,
    flatten_struct,
)
from tripline.llm.expressions import typed_literal
from tripline.llm.tasks import (
    SortedKeys,
    apply_arrow_udf,
    broadcast_model,
    groups,
    tile_slices,
)
from tripline.session import scratch_table

BITS = 64
HASH_SEED = 42
# Beyond this radius a fingerprint has over half a million variants.
MAX_RADIUS = 6

_MIN_FOLD_BITS = 7
_SHINGLE_BATCH_SIZE = 2**15
_VARIANT_BATCH_SIZE = 2**18
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def find_near_duplicate_texts(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 2**21
) -> DataFrame:
    """Cluster rows whose fingerprints differ in at most ``radius`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id`` (the minimum id in the row's connected component). Each task expands about
    ``bucket_size`` variants at a time.

    Null or blank text has fingerprint 0 and is clustered normally. Rows are distinguished by their
    text, so duplicate rows get identical results. Rows with null ids are also clustered normally,
    and a component's id is null only if all of its ids are. Empty input gives empty output. Only
    ``doc_id`` and ``text`` are read.
    """
    return _with_group_leaders(docs, shingle_words, radius, bucket_size).selectExpr(
        "key.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 2**21
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_texts`` cluster.

    The row with the minimum id is kept, with nulls last. Ties are broken by a digest of the text;
    among rows with the same id and text, the choice is arbitrary.
    """
    leaders = (
        _with_group_leaders(docs, shingle_words, radius, bucket_size)
        .filter("key = leader")
        .groupBy("key")
        .agg(F.count("*").alias("repeats"))
    )
    return flatten_struct(
        fetch_documents(docs, document_key("text"), scratch_table(leaders)), "document"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Long texts are processed in chunks.
    """
    words = chain.from_iterable(
        match[0].lower().split() for match in _CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    iterators = tee(chain(first_words, words), len(first_words))
    shingles = zip(
        *(islice(iterator, offset, None) for offset, iterator in enumerate(iterators))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def link_fingerprints(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connectivity as all pairs within ``radius``.

    ``nodes`` must be a materialized table with distinct fingerprints in its ``node`` column.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be 0 to {MAX_RADIUS} bits")
    max_flips = (radius + 1) // 2
    n_variants = nodes.count() * sum(
        comb(BITS, flips) for flips in range(max_flips + 1)
    )
    fold_bits = min(
        max((n_variants // bucket_size).bit_length(), _MIN_FOLD_BITS), BITS - 1
    )
    mask_groups = _group_flip_masks(max_flips, fold_bits)
    get_masks = broadcast_model(nodes.sparkSession, list(mask_groups.values()))

    def link_bucket(bucket: pa.Table) -> pa.Table:
        return _link_cell(
            bucket["node"].to_numpy(), bucket["bundle"].to_numpy(), get_masks(), radius
        )

    deltas = F.posexplode(typed_literal(list(mask_groups), "array<long>")).alias(
        "bundle", "shift"
    )
    return (
        nodes.select("node", _xor_fold(F.col("node"), fold_bits).alias("fold"))
        .select("node", "fold", deltas)
        .selectExpr("node", "bundle", "fold ^ shift AS cell")
        .groupBy("cell")
        .applyInArrow(link_bucket, "src long, dst long")
    )


def _with_group_leaders(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and cluster representative (``leader``)."""

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch], pa.int64()
            )

    text = text_or_empty("text").cast("binary")
    node = apply_arrow_udf(docs.sparkSession, compute_fingerprints, "long", text)
    rows = scratch_table(
        docs.select(document_key("text").alias("key"), node.alias("node"))
    )
    candidate = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    nodes = scratch_table(rows.groupBy("node").agg(F.min(candidate).alias("candidate")))
    components = with_component_leaders(
        nodes, link_fingerprints(nodes, radius, bucket_size)
    )
    return rows.join(
        scratch_table(components.selectExpr("node", "leader.key AS leader")), "node"
    )


def _xor_fold(bits: Column, width: int) -> Column:
    slices = (F.shiftrightunsigned(bits, shift) for shift in range(0, BITS, width))
    return reduce(lambda acc, x: acc.bitwiseXOR(x), slices).bitwiseAND(2**width - 1)


def _group_flip_masks(max_flips: int, fold_bits: int) -> dict[int, np.ndarray]:
    """Group all masks with at most ``max_flips`` set bits by their effect on the XOR fold."""
    mask_groups: dict[int, list[int]] = {}
    for n_flips in range(max_flips + 1):
        for bits in combinations(range(BITS), n_flips):
            delta = reduce(xor, (1 << bit % fold_bits for bit in bits), 0)
            mask_groups.setdefault(delta, []).append(sum(1 << bit for bit in bits))
    return {delta: np.array(masks, np.uint64) for delta, masks in mask_groups.items()}


def _link_cell(
    fingerprints: np.ndarray,
    group_ids: np.ndarray,
    mask_groups: list[np.ndarray],
    radius: int,
) -> pa.Table:
    """Build edges between fingerprints that collide on a variant within one bucket.

    If a shared variant proves that two fingerprints are within the radius, one of them is at most
    ``radius // 2`` from it, and so is within the radius of every fingerprint sharing that variant.
    A star graph around one such hub per variant is enough, which avoids comparing all pairs.
    """
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = nodes.view(np.uint64)
    probes = [
        (node_indices[rows], mask_groups[group_id])
        for group_id, rows in groups(group_ids)
    ]
    hub_probes = [
        (indices, masks[np.bitwise_count(masks) <= radius // 2])
        for indices, masks in probes
    ]
    variants = np.concatenate(
        [(bits[indices, None] ^ masks).ravel() for indices, masks in hub_probes]
    )
    hub_variants, first = np.unique(variants, return_index=True)
    hubs = np.concatenate(
        [np.repeat(indices, len(masks)) for indices, masks in hub_probes]
    )[first]

    union_find = UnionFind(len(nodes))
    variant_lookup = SortedKeys.of(hub_variants)
    for indices, masks in probes:
        for batch in tile_slices(len(indices), _VARIANT_BATCH_SIZE // len(masks)):
            probe_hits, hub_hits = variant_lookup.find(
                (bits[indices[batch], None] ^ masks).ravel()
            )
            pairs = np.unique(
                indices[batch][probe_hits // len(masks)] * len(nodes) + hubs[hub_hits]
            )
            src, dst = np.divmod(pairs, len(nodes))
            within_radius = np.bitwise_count(bits[src] ^ bits[dst]) <= radius
            union_find.unite(src[within_radius], dst[within_radius])
    roots = nodes[union_find.roots]
    return pa.table({"src": nodes, "dst": roots}).filter(nodes != roots)
