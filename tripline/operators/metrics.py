"""Counter time series, with their instant value, increase and rate at each tick.

A *series* is a metric with its labels, and a *tick* is a multiple of the evaluation step. Times
are handled as microseconds inside this module.

Samples use far more memory in a sort than their shuffle size suggests, so tasks are sized by row
count. Operators count their input unless they are given ``tasks`` from ``estimate_task_count``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import HOUR, ceil_to, floor_to, to_micros
from tripline.operators.partitioning import repartition_by_keys

EVENTS_TOTAL = "security_events_total"
UNIQUE_SOURCES = "unique_source_ips"

# Series are evaluated every STEP, and a sample goes stale after LOOKBACK.
STEP = timedelta(seconds=15)
LOOKBACK = timedelta(minutes=5)

SAMPLES_PER_TASK = 200_000

_STEP_MICROS = to_micros(STEP)
# Time slice width in lookback windows. The overlap between slices duplicates one sample in four.
_SPANS_PER_SLICE = 4


@dataclass(frozen=True)
class TickRange:
    """The ticks in ``(end - length, end]``, from ``first`` to ``last`` in microseconds."""

    end: datetime
    length: timedelta = STEP

    def __post_init__(self) -> None:
        if self.length < STEP:
            raise ValueError(f"A time range must be at least {STEP} long")

    @property
    def first(self) -> int:
        return (to_micros(self.end - self.length) // _STEP_MICROS + 1) * _STEP_MICROS

    @property
    def last(self) -> int:
        return to_micros(self.end) // _STEP_MICROS * _STEP_MICROS


def label(name: str) -> Column:
    """Return a label's value, or null if it is missing or empty."""
    return F.nullif(F.try_element_at("label_set", F.lit(name)), F.lit(""))


def matches_series(metric: str, labels: Mapping[str, str] | None = None) -> Column:
    """Check whether a row belongs to ``metric`` and exactly matches each given label value."""
    condition = F.col("metric") == metric
    for name, value in (labels or {}).items():
        condition &= label(name).eqNullSafe(value or None)
    return condition


def series_name() -> Column:
    """Format a row's metric and labels as ``metric{a=x,b=y}``."""
    pairs = F.transform(
        F.sort_array(F.map_entries("label_set")),
        lambda pair: F.when(
            pair["value"] != "", F.concat_ws("=", pair["key"], pair["value"])
        ),
    )
    return F.concat("metric", F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def estimate_task_count(
    df: DataFrame, span: timedelta = HOUR, ticks: TickRange | None = None
) -> int:
    """Estimate the tasks needed for all rows, or for those in the ticks' trailing ``span``.

    Counting rows is much cheaper before ``series_samples`` than after it.
    """
    return ceil(_filter_to_tick_range(df, span, ticks).count() / SAMPLES_PER_TASK) or 1


def series_samples(
    df: DataFrame, *extra_cols: Column | str, tasks: int | None = None
) -> DataFrame:
    """Deduplicate samples by ``series`` and ``sampled_at``, keeping the largest finite ``reading``.

    ``extra_cols``, such as individual labels, are passed through by the operators below.
    """
    samples = df.filter(F.col("reading").isNotNull()).select(
        series_name().alias("series"), *extra_cols, "sampled_at", "reading"
    )
    return (
        repartition_by_keys(
            samples, tasks or estimate_task_count(df), ["series", "sampled_at"]
        )
        .groupBy(*_series_keys(samples), "sampled_at")
        .agg(F.max("reading").alias("reading"))
    )


def instant_values(
    samples: DataFrame,
    lookback: timedelta = LOOKBACK,
    ticks: TickRange | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the latest sample in ``(tick - lookback, tick]``, if any, per series and tick."""
    keys = _series_keys(samples)
    next_entry_tick = F.lead("enters").over(
        Window.partitionBy("slice", *keys).orderBy("at")
    )
    return (
        _assign_time_slices(samples, lookback, ticks, tasks)
        .withColumns(
            {"begins": F.col("enters"), "ends": F.least("leaves", next_entry_tick)}
        )
        .transform(_explode_ticks, lookback, ticks)
        .select(
            *keys, F.timestamp_micros("tick").alias("tick"), "sampled_at", "reading"
        )
    )


def counter_increase(
    samples: DataFrame,
    span: timedelta = HOUR,
    ticks: TickRange | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute each counter's increase over ``(tick - span, tick]``, given at least two samples.

    With running totals of samples and resets, the increase depends only on the window's oldest
    and newest samples. These change only when a sample enters or leaves the window, so a single
    pass over those changes finds them, at a cost independent of the window length.
    """
    keys = _series_keys(samples)
    slice_window = Window.partitionBy("slice", *keys)
    ordered_window = slice_window.orderBy("begins")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)

    def get_boundary_sample(flag_col: str) -> Column:
        sample_time = F.when(F.col(flag_col), F.col("at"))
        return F.struct(
            F.count(sample_time).over(cumulative_window).alias("number"),
            F.max(sample_time).over(cumulative_window).alias("at"),
            F.max_by("reading", sample_time).over(cumulative_window).alias("reading"),
            F.sum(F.when(F.col(flag_col), F.col("lost")))
            .over(cumulative_window)
            .alias("lost"),
        )

    boundary_cols = {
        "oldest": get_boundary_sample("is_oldest"),
        "newest": get_boundary_sample("is_newest"),
        "ends": F.lead("begins").over(ordered_window),
    }
    return (
        _window_boundary_changes(_assign_time_slices(samples, span, ticks, tasks), keys)
        .withColumns(boundary_cols)
        .withColumn("sample_count", F.col("newest.number") - F.col("oldest.number") + 1)
        .filter(F.col("sample_count") >= 2)
        .transform(_explode_ticks, span, ticks)
        .select(
            *keys,
            F.timestamp_micros("tick").alias("tick"),
            "sample_count",
            _extrapolate_increase(
                F.col("oldest"), F.col("newest"), F.col("tick"), span
            ).alias("increase"),
        )
    )


def _window_boundary_changes(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the ticks at which each sample becomes the newest and the oldest in its window.

    ``lost`` is the counter value discarded by a reset immediately before the sample.
    """
    by_time = Window.partitionBy("slice", *keys).orderBy("at")
    lag_lead_cols = {
        "before": F.lag("reading").over(by_time),
        "next_at": F.lead("at").over(by_time),
        "next": F.lead("reading").over(by_time),
    }
    changes_sql = """inline(array(
        struct(enters AS begins, true AS is_newest, before IS NULL AS is_oldest,
               at, reading, if(reading < before, before, 0) AS lost),
        struct(leaves AS begins, false AS is_newest, true AS is_oldest,
               next_at AS at, next AS reading, if(next < reading, reading, 0) AS lost)))"""
    return sliced.withColumns(lag_lead_cols).selectExpr("slice", *keys, changes_sql)


def counter_rate(
    samples: DataFrame,
    span: timedelta,
    ticks: TickRange | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute each counter's per-second rate over the trailing ``span``."""
    rate = F.col("increase") / span.total_seconds()
    return counter_increase(samples, span, ticks, tasks).select(
        *_series_keys(samples), "tick", rate.alias("events_per_second")
    )


def _extrapolate_increase(
    oldest: Column, newest: Column, tick: Column, span: timedelta
) -> Column:
    """Extrapolate the increase between two samples to the window boundaries.

    If a boundary is at least 1.1 mean sample intervals away, the series is assumed to start or end
    inside the window and only half an interval is added on that side. The counter is never
    extrapolated below zero.
    """
    delta = newest["reading"] - oldest["reading"] + (newest["lost"] - oldest["lost"])
    duration = newest["at"] - oldest["at"]
    num_intervals = newest["number"] - oldest["number"]

    def limit_gap(gap: Column) -> Column:
        exceeds_threshold = gap.cast("double") * num_intervals * 10 >= duration * 11
        return F.when(exceeds_threshold, duration / num_intervals / 2).otherwise(gap)

    time_to_zero = F.when(
        (delta > 0) & (oldest["reading"] >= 0), duration * oldest["reading"] / delta
    )
    start_gap = F.least(
        limit_gap(oldest["at"] - (tick - to_micros(span))), time_to_zero
    )
    return delta * (duration + start_gap + limit_gap(tick - newest["at"])) / duration


def _series_keys(samples: DataFrame) -> list[str]:
    return [name for name in samples.columns if name not in ("sampled_at", "reading")]


def _slice_width(span: timedelta) -> int:
    return ceil(span / STEP) * _STEP_MICROS * _SPANS_PER_SLICE


def _filter_to_tick_range(
    df: DataFrame, span: timedelta, ticks: TickRange | None
) -> DataFrame:
    if not ticks:
        return df
    return df.filter(
        (F.col("sampled_at") > F.timestamp_micros(F.lit(ticks.first - to_micros(span))))
        & (F.col("sampled_at") <= F.timestamp_micros(F.lit(ticks.last)))
    )


def _assign_time_slices(
    samples: DataFrame, span: timedelta, ticks: TickRange | None, tasks: int | None
) -> DataFrame:
    """Assign each sample to every time slice that has a tick whose window contains it.

    A sample is in the window from tick ``enters`` (inclusive) to tick ``leaves`` (exclusive).
    """
    samples = _filter_to_tick_range(samples, span, ticks)
    micros = F.unix_micros("sampled_at")
    width = _slice_width(span)
    entry_tick = ceil_to(micros, _STEP_MICROS)
    exit_tick = ceil_to(micros + to_micros(span), _STEP_MICROS)
    slices = F.sequence(
        floor_to(entry_tick, width), floor_to(exit_tick, width), F.lit(width)
    )
    with_bounds = samples.withColumns(
        {"at": micros, "enters": entry_tick, "leaves": exit_tick}
    )
    sliced = with_bounds.withColumn("slice", F.explode(slices))
    return repartition_by_keys(
        sliced, tasks or estimate_task_count(samples), ["slice", *_series_keys(samples)]
    )


def _explode_ticks(
    stretches: DataFrame, span: timedelta, ticks: TickRange | None
) -> DataFrame:
    """Explode each ``[begins, ends)`` interval into one row per tick within its slice."""
    first = F.greatest("begins", "slice")
    last = F.least("ends", F.col("slice") + _slice_width(span)) - _STEP_MICROS
    if ticks:
        first = F.greatest(first, F.lit(ticks.first))
        last = F.least(last, F.lit(ticks.last))
    non_empty = stretches.filter(first <= last)
    return non_empty.withColumn(
        "tick", F.explode(F.sequence(first, last, F.lit(_STEP_MICROS)))
    )


def threat_level_distribution(df: DataFrame, now: datetime) -> DataFrame:
    """Sum the current values of the event counter's series by threat level."""
    is_recent = (F.col("sampled_at") > now - LOOKBACK) & (F.col("sampled_at") <= now)
    level = label("threat_level").alias("threat_level")
    return (
        series_samples(df.filter(matches_series(EVENTS_TOTAL) & is_recent), level)
        .groupBy("series", "threat_level")
        .agg(F.max_by("reading", "sampled_at").alias("current"))
        .groupBy("threat_level")
        .agg(F.sum("current").alias("total"), F.count("*").alias("series_count"))
    )


def top_source_ips(
    df: DataFrame, ticks: TickRange, top_n: int, span: timedelta = HOUR
) -> DataFrame:
    """Return the ``top_n`` source IPs by event counter rate at each tick."""
    source_ip = label("source_ip").alias("source_ip")
    counters = df.filter(matches_series(EVENTS_TOTAL))
    tasks = estimate_task_count(counters, span, ticks)
    return rank_sources(
        series_samples(counters, source_ip, tasks=tasks), ticks, top_n, span, tasks
    )


def rank_sources(
    samples: DataFrame,
    ticks: TickRange,
    top_n: int,
    span: timedelta,
    tasks: int | None = None,
) -> DataFrame:
    """Return the ``top_n`` sources by rate at each tick, from samples with a ``source_ip`` column.

    Rates are computed per series before summing, as a reset in one series would corrupt the sum.
    """
    # Spark applies the per-tick top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("tick").orderBy(
        F.round("events_per_second", 9).desc(), F.asc_nulls_last("source_ip")
    )
    return (
        counter_rate(samples, span, ticks, tasks)
        .groupBy("tick", "source_ip")
        .agg(F.sum("events_per_second").alias("events_per_second"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("tick", "place", "source_ip", "events_per_second")
    )
