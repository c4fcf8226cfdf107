"""Find sources that try similar credential sets, using MinHash LSH with exact verification."""

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import sharded_join
from tripline.session import materialize

HASHES_PER_BAND = 5
# False negative rate for pairs exactly at the threshold; it drops quickly as similarity increases.
MISS_RATE = 0.01

_CREDENTIAL_COLUMNS = ["username", "password"]


def find_similar_sources(
    attempts: DataFrame, min_similarity: float, min_credentials: int
) -> DataFrame:
    """Find source pairs whose credential sets have a Jaccard similarity of at least ``min_similarity``.

    Members of a botnet all have the same set, so each distinct set is searched only once,
    represented by its minimum ``source_ip``. Sets are kept as one row per credential throughout,
    regardless of their size.
    """
    if not 0 < min_similarity < 1:
        raise ValueError("The similarity must lie between 0 and 1")
    credentials = materialize(
        attempts.select("source_ip", *_CREDENTIAL_COLUMNS).dropna().distinct()
    )
    source_sets = materialize(
        _fingerprint_credential_sets(credentials).filter(
            F.col("set.size") >= min_credentials
        )
    )
    representatives = source_sets.groupBy("set").agg(
        F.min("source_ip").alias("source_ip")
    )
    set_elements = materialize(
        credentials.join(representatives, "source_ip").drop("source_ip")
    )

    self_pairs = representatives.select(
        F.col("set").alias("a"),
        F.col("set").alias("b"),
        F.col("set.size").alias("shared"),
    )
    similarity = F.col("shared") / (F.col("a.size") + F.col("b.size") - F.col("shared"))
    similar_pairs = (
        _count_shared_credentials(
            _find_candidate_pairs(set_elements, min_similarity), set_elements
        )
        .unionByName(self_pairs)
        .withColumn("similarity", similarity)
        .filter(F.col("similarity") >= min_similarity)
    )
    return (
        sharded_join(
            similar_pairs.join(source_sets.toDF("one", "a"), "a"),
            source_sets.toDF("other", "b"),
            "b",
        )
        .filter((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("source_a"),
            F.greatest("one", "other").alias("source_b"),
            "shared",
            "similarity",
        )
    )


def _fingerprint_credential_sets(credentials: DataFrame) -> DataFrame:
    """Compute each source's ``set`` fingerprint: its size and an order-independent 128-bit digest."""
    digest = [
        F.bit_xor(F.xxhash64(F.lit(half), *_CREDENTIAL_COLUMNS)).alias(half)
        for half in ("lo", "hi")
    ]
    fingerprint = F.struct(*digest, F.count("*").alias("size"))
    return credentials.groupBy("source_ip").agg(fingerprint.alias("set"))


def _find_candidate_pairs(set_elements: DataFrame, min_similarity: float) -> DataFrame:
    """Find set pairs (``a``, ``b``) that share an LSH bucket and have compatible sizes."""
    num_bands = ceil(log(MISS_RATE) / log(1 - min_similarity**HASHES_PER_BAND))
    minhashes = [
        F.min(F.xxhash64("credential", "band", F.lit(seed)))
        for seed in range(HASHES_PER_BAND)
    ]
    buckets = materialize(
        set_elements.select("set", F.xxhash64(*_CREDENTIAL_COLUMNS).alias("credential"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    sizes = F.col("a.size"), F.col("b.size")
    return (
        sharded_join(buckets.toDF("a", "bucket"), buckets.toDF("b", "bucket"), "bucket")
        .filter(
            (F.col("a") < F.col("b"))
            & (F.least(*sizes) / F.greatest(*sizes) >= min_similarity)
        )
        .select("a", "b")
        .distinct()
    )


def _count_shared_credentials(pairs: DataFrame, set_elements: DataFrame) -> DataFrame:
    return (
        pairs.join(set_elements.withColumnRenamed("set", "a"), "a")
        .join(set_elements.withColumnRenamed("set", "b"), ["b", *_CREDENTIAL_COLUMNS])
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
