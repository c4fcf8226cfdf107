"""Look up IPv4 addresses in tables of possibly overlapping address ranges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.network import cidr_range, ipv4_to_number
from tripline.operators.joins import BROADCAST_LIMIT_BYTES, prepare_lookup_side

_BLOCK_BITS = 12
# A block with more subranges than this is split into sub-blocks of this many addresses.
_DENSE_BLOCK_THRESHOLD = 64
_MAX_IPV4_ADDRESS = 2**32 - 1


class RangeLookup:
    """An IP range lookup that runs as an equi-join with at most one match per row.

    ``ranges`` has the inclusive bounds ``ip_start`` and ``ip_end``. Where ranges overlap, the
    one with the smallest ``precedence`` supplies the ``value``. Ranges are split into blocks of
    4,096 addresses, and the block number is the join key. Overlaps are resolved once up front,
    so the lookup needs no aggregation and also works on streaming DataFrames.
    """

    def __init__(
        self,
        ranges: DataFrame,
        precedence: Column,
        value: Column,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        subranges = _split_ranges(
            ranges, F.struct(precedence.alias("rank"), value.alias("value"))
        )
        self._segments = prepare_lookup_side(
            _build_disjoint_segments(subranges), broadcast_limit
        )

    @classmethod
    def of_blocks(
        cls, cidr_blocks: DataFrame, precedence: Column, value: Column
    ) -> "RangeLookup":
        """Build a lookup from the ``cidr`` column, skipping malformed CIDR blocks."""
        ranges = cidr_blocks.select("*", F.inline(F.array(cidr_range(F.col("cidr")))))
        return cls(ranges, precedence, value)

    def attach(self, df: DataFrame, address_col: str, output_col: str) -> DataFrame:
        """Add the value of the range containing each row's address; null if no range matches."""
        ip_number = F.col("_address")
        join_condition = (
            F.shiftright(ip_number, _BLOCK_BITS) == F.col("_block")
        ) & ip_number.between(F.col("_first"), F.col("_last"))
        return (
            df.withColumn("_address", ipv4_to_number(F.col(address_col)))
            .join(self._segments, join_condition, "left")
            .select(*df.columns, F.col("_value").alias(output_col))
        )


def _split_ranges(ranges: DataFrame, entry: Column) -> DataFrame:
    """Split ranges at block boundaries, and split dense blocks further into sub-blocks.

    This caps each ``part`` at 2,080 distinct subranges, however many ranges overlap it.
    """
    clamped = ranges.filter(F.col("ip_start") <= F.col("ip_end")).select(
        F.greatest("ip_start", F.lit(0)).cast("bigint").alias("first"),
        F.least("ip_end", F.lit(_MAX_IPV4_ADDRESS)).alias("last"),
        entry.alias("entry"),
    )
    block_size = F.lit(2**_BLOCK_BITS)
    is_dense = F.count("*").over(Window.partitionBy("_block")) > _DENSE_BLOCK_THRESHOLD
    blocks = (
        _cut(clamped.filter("first <= last").withColumn("width", block_size))
        .withColumn("_block", F.shiftright("part", _BLOCK_BITS))
        .withColumn(
            "width", F.when(is_dense, _DENSE_BLOCK_THRESHOLD).otherwise(block_size)
        )
    )
    return _cut(blocks, "_block")


def _cut(ranges: DataFrame, *keys: str) -> DataFrame:
    """Split ranges at multiples of ``width``.

    Return each distinct subrange with its ``part`` and highest-priority entry.
    """
    first = F.col("first")
    last = F.col("last")
    width = F.col("width")
    return (
        ranges.withColumn(
            "part", F.explode(F.sequence(first - first % width, last, width))
        )
        .groupBy(
            *keys,
            "part",
            F.greatest(first, "part").alias("first"),
            F.least(last, F.col("part") + width - 1).alias("last"),
        )
        .agg(F.min("entry").alias("entry"))
    )


def _build_disjoint_segments(subranges: DataFrame) -> DataFrame:
    """Split each ``part`` at subrange boundaries and assign each segment its highest-priority value."""
    sorted_by_priority = F.sort_array(
        F.collect_list(F.struct("entry", "first", "last"))
    )
    boundaries = F.array_union(
        F.col("pieces.first"), F.transform("pieces.last", lambda last: last + 1)
    )

    def build_segment(start: Column, index: Column) -> Column:
        covering = F.filter(
            "pieces",
            lambda subrange: start.between(subrange["first"], subrange["last"]),
        )
        return F.struct(
            start.alias("_first"),
            (F.get("cuts", index + 1) - 1).alias("_last"),
            F.get(covering, 0)["entry"].alias("winner"),
        )

    return (
        subranges.groupBy("_block", "part")
        .agg(sorted_by_priority.alias("pieces"))
        .withColumn("cuts", F.sort_array(boundaries))
        .select("_block", F.inline(F.transform("cuts", build_segment)))
        .filter(F.col("winner").isNotNull())
        .select("_block", "_first", "_last", F.col("winner.value").alias("_value"))
    )
