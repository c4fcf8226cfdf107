"""Skew-resistant, time-ordered window operations per key.

A window over ``partitionBy(key)`` sorts all rows of a hot key in a single task. These operators
partition by key and time slice instead, and pass state between slices as one summary row per
slice. The number of summary rows per key is bounded by the number of time slices, regardless of
how many rows the key has.

Keys and timestamps must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import HOUR, floor_to, to_micros
from tripline.operators.joins import union_by_name

# Maximum slice width; longer trailing windows are split into multiple slices.
MAX_SLICE = timedelta(minutes=10)


@dataclass(frozen=True)
class TrailingWindow:
    """A window over rows with the same ``keys``, covering the ``span`` up to each row's ``time``.

    ``closed`` specifies which bounds are inclusive.
    """

    keys: Sequence[str]
    time: str
    span: timedelta
    closed: Literal["start", "end", "both"] = "both"


@dataclass(frozen=True)
class Measure:
    """A nullable value expression with an aggregate whose partial results can be merged.

    If ``subtractable`` is set, a partial result can also be subtracted from a total.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    subtractable: bool = False


def count(condition: Column) -> Measure:
    """Return a measure that counts the rows matching ``condition``."""

    def add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return Measure(F.when(condition, 1), F.sum, add, subtractable=True)


def greatest(value: Column) -> Measure:
    """Return a measure for the maximum non-null value, which is null if there is none."""
    return Measure(value, F.max, F.greatest)


def least(value: Column) -> Measure:
    """Return a measure for the minimum non-null value, which is null if there is none."""
    return Measure(value, F.min, F.least)


def trailing_aggregates(
    df: DataFrame,
    output_filter: Column,
    window: TrailingWindow,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return the rows matching ``output_filter``, with ``measures`` over their trailing window.

    A window consists of a suffix of the slice it starts in, any full slices, and a prefix of the
    row's own slice. Every value is copied and shifted forward by one span. Within the row's slice,
    the prefix is then a running aggregate over the preceding originals, and the suffix is one over
    the following copies. The cost is that of a sort, regardless of how many rows a window holds.
    """
    keys, span = window.keys, to_micros(window.span)
    slice_width = span if window.span <= MAX_SLICE else gcd(span, to_micros(MAX_SLICE))
    value_cols = [measure.value.alias(name) for name, measure in measures.items()]
    values_df = df.select(
        "*",
        *value_cols,
        F.unix_micros(window.time).alias("_at"),
        output_filter.alias("_wanted"),
    )
    has_value = F.greatest(
        F.lit(False), *[F.col(name).isNotNull() for name in measures]
    )
    is_copy = F.col("_copy")
    sliced_df = (
        values_df.withColumn("_copy", F.explode(F.lit([False, True])))
        .filter(has_value | ~is_copy)
        .withColumn("_at", F.when(is_copy, F.col("_at") + span).otherwise(F.col("_at")))
        .withColumn("_slice", floor_to(F.col("_at"), slice_width))
    )
    if slice_width < span:
        sliced_df = union_by_name(
            sliced_df,
            _aggregate_full_slices(values_df, keys, measures, span, slice_width),
        )

    slice_window = Window.partitionBy("_slice", *keys)
    unbounded = Window.unboundedPreceding
    ascending = slice_window.orderBy("_at")
    preceding = ascending.rangeBetween(unbounded, -1 if window.closed == "start" else 0)
    expired = ascending.rangeBetween(unbounded, 0 if window.closed == "end" else -1)
    following = slice_window.orderBy(F.desc("_at")).rangeBetween(
        unbounded, -1 if window.closed == "end" else 0
    )

    def aggregate_measure(name: str, measure: Measure) -> Column:
        prefix_agg = measure.aggregate(F.when(~is_copy, F.col(name))).over(preceding)
        copies_agg = measure.aggregate(F.when(is_copy, F.col(name)))
        if not measure.subtractable:
            return measure.merge(prefix_agg, copies_agg.over(following))
        # Subtract the expired copies from the total to avoid a second, descending sort.
        copies_total = copies_agg.over(
            ascending.rowsBetween(unbounded, Window.unboundedFollowing)
        )
        return measure.merge(
            prefix_agg, copies_total - F.zeroifnull(copies_agg.over(expired))
        )

    return (
        sliced_df.withColumns(
            {
                name: aggregate_measure(name, measure)
                for name, measure in measures.items()
            }
        )
        .filter(F.col("_wanted") & ~is_copy)
        .select(*df.columns, *measures)
    )


def _aggregate_full_slices(
    values_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    span: int,
    slice_width: int,
) -> DataFrame:
    """For each slice with an output row, aggregate the slices that its windows fully cover."""
    full_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(slice_width - span, -slice_width)
    )
    aggregates = {
        name: measure.aggregate(F.col(name)) for name, measure in measures.items()
    }
    return (
        values_df.groupBy(floor_to(F.col("_at"), slice_width).alias("_slice"), *keys)
        .agg(
            F.bool_or("_wanted").alias("needed"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .withColumns(
            {
                name: aggregate.over(full_slices)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("needed")
        .selectExpr(*keys, *measures, "_slice", "_slice - 1 AS _at", "false AS _copy")
    )


def trailing_distinct_count(
    df: DataFrame, events: DataFrame, window: TrailingWindow, value_col: str
) -> DataFrame:
    """Add ``distinct_values``: the distinct count of ``value_col`` in each row's window of events.

    Within a slice one span wide, a value is counted until its last event from the previous slice
    expires, and again from its first event in the current slice. This gives at most three deltas
    per value and slice, and their running sum is the distinct count.
    """
    if window.closed != "both":
        raise ValueError(
            "Distinct values are only counted over a span that includes both ends"
        )
    keys = window.keys
    time_micros = F.unix_micros(window.time)
    slice_width = to_micros(window.span)
    expiry = time_micros + slice_width + 1
    null_time = F.lit(None).cast("bigint")

    def build_occurrence(
        slice_start: Column, seen_at: Column, expires_at: Column
    ) -> Column:
        return F.struct(
            slice_start.alias("_slice"),
            seen_at.alias("seen"),
            expires_at.alias("expires"),
        )

    def build_delta(timestamp: Column, delta: int, condition: Column) -> Column:
        return F.when(
            condition, F.struct(timestamp.alias("_at"), F.lit(delta).alias("_change"))
        )

    current_slice = floor_to(time_micros, slice_width)
    occurrences = F.array(
        build_occurrence(current_slice, time_micros, null_time),
        build_occurrence(current_slice + slice_width, null_time, expiry),
    )
    in_previous_slice = F.col("expires").isNotNull()
    deltas = F.array(
        build_delta(F.col("_slice"), 1, in_previous_slice),
        build_delta(F.least("expires", "seen"), -1, in_previous_slice),
        build_delta(F.col("seen"), 1, F.col("seen").isNotNull()),
    )
    deltas_df = (
        events.filter(F.col(value_col).isNotNull())
        .select(*keys, value_col, F.inline(occurrences))
        .groupBy(*keys, value_col, "_slice")
        .agg(F.min("seen").alias("seen"), F.max("expires").alias("expires"))
        .select(*keys, "_slice", F.inline(deltas))
        .filter(F.col("_change").isNotNull())
    )
    running_window = Window.partitionBy("_slice", *keys).orderBy("_at")
    return (
        union_by_name(
            df.withColumns({"_at": time_micros, "_slice": current_slice}), deltas_df
        )
        .withColumn(
            "distinct_values", F.zeroifnull(F.sum("_change").over(running_window))
        )
        .filter(F.col("_change").isNull())
        .select(*df.columns, "distinct_values")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the preceding row as ``previous``.

    ``order_cols`` must start with a timestamp and be unique within a key. ``previous`` is a struct
    of ``order_cols`` and ``value_cols``; it is null for a key's first row.
    """
    sliced_df = df.withColumn(
        "_slice", floor_to(F.unix_micros(order_cols[0]), to_micros(slice_width))
    )
    row_struct = F.struct(*order_cols, *value_cols)
    across_slices = Window.partitionBy(*keys).orderBy("_slice")
    slice_boundaries = (
        sliced_df.groupBy("_slice", *keys)
        .agg(F.max(row_struct).alias("last"), F.count("*").alias("rows"))
        .select(
            "_slice",
            *keys,
            F.lag("last").over(across_slices).alias("_handed"),
            (F.sum("rows").over(across_slices) - F.col("rows")).alias("_earlier"),
        )
    )
    within_slice = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    return sliced_df.join(slice_boundaries, ["_slice", *keys]).select(
        *df.columns,
        (F.col("_earlier") + F.row_number().over(within_slice)).alias("position"),
        F.coalesce(F.lag(row_struct).over(within_slice), "_handed").alias("previous"),
    )


def with_run_start(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize ``started_at``..``ended_at`` intervals, adding the session start as ``run_start``.

    Intervals of a key share a session if they overlap or are at most ``gap`` apart. Pass per-slice
    aggregates rather than individual events, as all intervals of a key are processed in one task.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.coalesce(F.col("started_at") > max_previous_end + gap, F.lit(True))
    flagged_df = intervals.withColumn(
        "run_start", F.when(is_run_start, F.col("started_at"))
    )
    return flagged_df.withColumn("run_start", F.max("run_start").over(window))
