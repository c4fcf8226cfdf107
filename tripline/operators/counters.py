"""Derive cumulative counters from stored events for dashboard panels and alert rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.severity import severity_name, severity_rank, threat_level
from tripline.functions.times import HOUR, floor_to, to_micros
from tripline.operators.events import deduplicate_events, filter_with_time_and_source
from tripline.operators.joins import null_safe_semi_join
from tripline.operators.metrics import STEP, UNIQUE_SOURCES, TickRange, series_name
from tripline.session import materialize

_STEP_MICROS = to_micros(STEP)


def build_event_counters(raw_events: DataFrame, ticks: TickRange) -> DataFrame:
    """Compute the all-time count of events strictly before each tick, per severity."""
    severity = F.coalesce(
        severity_name(severity_rank(F.col("severity"))), F.lit("unknown")
    )
    valid_events = raw_events.filter(F.col("event_time").isNotNull())
    events = deduplicate_events(valid_events, severity.alias("severity"), "event_time")
    tick = _next_tick("event_time", ticks.first, ticks.last)
    increments = materialize(events.groupBy("severity", tick).count())
    severities = increments.select("severity").distinct()
    return _running_counts(
        increments, severities, "severity", ticks.first, ticks.last
    ).select(
        "severity",
        F.timestamp_micros("tick").alias("tick"),
        threat_level(F.col("severity")).alias("threat_level"),
        F.col("count").alias("events_total"),
    )


def unique_source_ips(raw_events: DataFrame, ticks: TickRange) -> DataFrame:
    """Count distinct sources seen before each tick, and those first seen in the preceding hour."""
    first_tick = ticks.first - to_micros(HOUR)
    metric = F.lit(UNIQUE_SOURCES).alias("metric")
    increments = (
        filter_with_time_and_source(raw_events)
        .groupBy("source_ip")
        .agg(F.min("event_time").alias("first_seen"))
        .groupBy(metric, _next_tick("first_seen", first_tick, ticks.last))
        .count()
    )
    counter_keys = raw_events.sparkSession.range(1, numPartitions=1).select(metric)
    count_hour_ago = F.lag("count", HOUR // STEP).over(
        Window.partitionBy("metric").orderBy("tick")
    )
    return (
        _running_counts(increments, counter_keys, "metric", first_tick, ticks.last)
        .withColumn("new_last_hour", F.col("count") - count_hour_ago)
        .filter(F.col("tick") >= ticks.first)
        .select(
            F.timestamp_micros("tick").alias("tick"),
            F.col("count").alias("unique_source_ips"),
            "new_last_hour",
        )
    )


def build_source_counters(raw_events: DataFrame, ticks: TickRange) -> DataFrame:
    """Count events before each tick per source active in the range, including the null source."""
    event_time = F.col("event_time")
    events = deduplicate_events(
        raw_events.filter(event_time < ticks.end), "source_ip", "event_time"
    )
    increments = materialize(
        events.groupBy(
            "source_ip", _next_tick("event_time", ticks.first, ticks.last)
        ).agg(
            F.count("*").alias("count"),
            F.max(event_time >= ticks.end - ticks.length).alias("in_range"),
        )
    )
    active_sources = increments.filter("in_range").select("source_ip").distinct()
    active_increments = null_safe_semi_join(
        increments.drop("in_range"), active_sources, ["source_ip"]
    )
    return _running_counts(
        active_increments, active_sources, "source_ip", ticks.first, ticks.last
    ).select(
        "source_ip",
        F.timestamp_micros("tick").alias("tick"),
        F.col("count").alias("events_total"),
    )


def _next_tick(time_col: str, first_tick: int, last_tick: int) -> Column:
    """Return the first tick after a timestamp, clamped to ``[first_tick, last_tick + STEP]``."""
    tick = floor_to(F.unix_micros(time_col), _STEP_MICROS) + _STEP_MICROS
    return F.least(
        F.greatest(tick, F.lit(first_tick)), F.lit(last_tick + _STEP_MICROS)
    ).alias("tick")


def _running_counts(
    increments: DataFrame,
    counter_keys: DataFrame,
    key: str,
    first_tick: int,
    last_tick: int,
) -> DataFrame:
    """Compute each counter's running total at every tick. The window has one row per tick."""
    tick_grid = F.sequence(
        F.lit(first_tick).cast("bigint"), F.lit(last_tick), F.lit(_STEP_MICROS)
    )
    zero_counts = counter_keys.select(
        key, F.explode(tick_grid).alias("tick"), F.lit(0).alias("count")
    )
    return (
        increments.unionByName(zero_counts)
        .repartition(key)
        .groupBy(key, "tick")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "count", F.sum("count").over(Window.partitionBy(key).orderBy("tick"))
        )
        .filter(F.col("tick") <= last_tick)
    )


def counts_to_samples(
    counts: DataFrame, metric: str, value_col: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Convert per-tick counts to the scraped-sample schema used by panels and alert rules."""
    label_set = F.create_map(
        *[expr for name in labels for expr in (F.lit(name), F.col(name))]
    )
    return counts.select(
        F.lit(metric).alias("metric"),
        label_set.cast("map<string,string>").alias("label_set"),
        F.col("tick").alias("sampled_at"),
        F.col("tick").alias("received_at"),
        F.col(value_col).cast("double").alias("reading"),
    ).withColumn("series", series_name())
