"""Union helpers, and joins that handle skewed keys and oversized lookup tables."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import DAY, floor_to, to_micros
from tripline.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
MATCHES_PER_SHARD = 1000

# Inclusive (start, end) bounds in epoch microseconds; an end of None means unbounded.
TimeRange = tuple[int, int | None]

_HASH_ENTRY_BYTES = 32
_MAX_TIME_RANGES = 32


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepare_lookup_side(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Prepare ``df`` as the right side of a join whose left side may be skewed.

    It is materialised and its size estimated. Up to ``limit_bytes`` it is broadcast, which avoids
    shuffling the left side. Otherwise a sort-merge join is used, and adaptive query execution can
    split the skewed partitions because no aggregation remains in this side's plan.
    """
    materialized = materialize(df)
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_ENTRY_BYTES
    size_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized)
        if size_bytes <= limit_bytes
        else materialized.hint("merge")
    )


def sharded_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    matches_per_shard: int = MATCHES_PER_SHARD,
) -> DataFrame:
    """Perform a salted inner join on a key that may be skewed on both sides.

    Such a key shuffles few bytes but produces many rows, so adaptive query execution misses the
    skew. Its left rows are salted across shards and its right rows are replicated to each shard.
    """
    counts = right.groupBy(key).agg(
        F.ceil(F.count("*") / matches_per_shard).alias("_shards")
    )
    hot_keys = prepare_lookup_side(counts.filter(F.col("_shards") > 1))
    num_shards = F.coalesce("_shards", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_shard", salt).drop("_shards")

    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), num_shards))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_shards - 1)))
    return salted_left.join(replicated_right, [key, "_shard"]).drop("_shard")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with a matching key in ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with no matching key in ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_anti")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select([F.col(key).alias(f"_other_{key}") for key in keys])
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, assuming rows with equal keys are identical and duplicates are rare.

    Duplicate keys are found from the key columns alone. As long as they can be broadcast, the
    remaining rows avoid a shuffle, however wide they are.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    duplicates = prepare_lookup_side(counts.filter("_copies > 1"))
    return null_safe_anti_join(df, duplicates, keys).union(
        null_safe_semi_join(df, duplicates, keys).distinct()
    )


def compute_time_ranges(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> list[TimeRange]:
    """Return a bounded list of ranges covering every ``time_col`` value, padded by ``margin``.

    There is one range per day, and the closest ranges are merged if there are too many. This
    keeps an outlier timestamp from selecting all the history between it and the valid ones.
    """
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    daily_bounds = (
        df.filter(micros.isNotNull())
        .groupBy(floor_to(micros, to_micros(DAY)))
        .agg(F.min(micros).alias("low"), F.max(micros).alias("high"))
    )
    ranges = daily_bounds.take(_MAX_TIME_RANGES + 1)
    if len(ranges) > _MAX_TIME_RANGES:
        by_start = Window.orderBy("low")
        by_gap = Window.orderBy(F.desc("gap"), "low")
        ranges = (
            daily_bounds.withColumn(
                "gap", F.col("low").cast("double") - F.lag("high").over(by_start)
            )
            .withColumn("is_cut", F.row_number().over(by_gap) < _MAX_TIME_RANGES)
            .withColumn("range", F.count_if("is_cut").over(by_start))
            .groupBy("range")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .collect()
        )
    return [
        (row.low - to_micros(margin), row.high + to_micros(margin)) for row in ranges
    ]


def filter_by_time_ranges(
    df: DataFrame, time_col: str, ranges: Sequence[TimeRange]
) -> DataFrame:
    """Keep rows whose ``time_col`` is in any range, using a predicate that allows file skipping."""

    def to_time_literal(microseconds: int) -> Column:
        return F.timestamp_micros(F.lit(microseconds)).cast(
            df.schema[time_col].dataType
        )

    def in_range(low: int, high: int | None) -> Column:
        return (F.col(time_col) >= to_time_literal(low)) & (
            high is None or F.col(time_col) <= to_time_literal(high)
        )

    return df.filter(reduce(or_, starmap(in_range, ranges), F.lit(False)))
