"""Size partitions by uncompressed rather than compressed data volume."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Once parsed and cached, records take about three times their raw size.
RAW_BYTES_PER_TASK = 16 * 2**20

_ROW_OVERHEAD_BYTES = 64


def repartition_by_size(
    df: DataFrame, raw_col: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Repartition if needed so that each task can parse and cache its share of ``raw_col``.

    Spark sizes scan partitions by compressed bytes and cannot split gzip files. If a partition
    exceeds twice the target size, the data is range-partitioned on ``sort_cols``, which must
    uniquely identify rows. Adjacent rows stay together, preserving data skipping on output files.
    """
    row_bytes = F.zeroifnull(F.octet_length(raw_col)) + _ROW_OVERHEAD_BYTES
    total_bytes, max_partition_bytes = (
        df.select(F.spark_partition_id().alias("task"), row_bytes.alias("bytes"))
        .groupBy("task")
        .agg(F.sum("bytes").alias("bytes"))
        .agg(F.sum("bytes"), F.max("bytes"))
        .first()
    )
    if not total_bytes or max_partition_bytes <= 2 * RAW_BYTES_PER_TASK:
        return df
    num_partitions = max(
        ceil(total_bytes / RAW_BYTES_PER_TASK), _default_parallelism(df)
    )
    return df.repartitionByRange(num_partitions, *sort_cols)


def repartition_by_keys(
    df: DataFrame, min_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Shuffle into at least ``min_partitions`` partitions for an aggregation or window on ``keys``.

    AQE does not coalesce these partitions. Data that fits in one partition is returned unchanged.
    """
    return (
        df.repartition(max(min_partitions, _default_parallelism(df)), *keys)
        if min_partitions > 1
        else df
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
