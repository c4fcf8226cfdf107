"""Build attack chains by sessionizing each source's events on an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from functools import reduce
from math import ceil
from operator import or_

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.severity import severity_name, severity_rank
from tripline.functions.times import seconds_between, window_start
from tripline.functions.values import collect_sorted_set, collect_sorted_union
from tripline.operators.events import filter_with_time_and_ipv4_source
from tripline.operators.joins import TimeRange, prepare_lookup_side
from tripline.operators.timeline import with_previous, with_run_start
from tripline.session import materialize

# A gap longer than CHAIN_GAP ends a run. A run with at least MIN_CHAIN_EVENTS events is a chain.
CHAIN_GAP = timedelta(minutes=30)
MIN_CHAIN_EVENTS = 2


def select_chain_candidates(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Select events eligible for a chain and add their severity ``rank``. Keeps duplicates."""
    rank = severity_rank(F.col("severity")).alias("rank")
    valid_events = filter_with_time_and_ipv4_source(raw_events)
    return valid_events.select("event_id", "source_ip", "event_time", rank, *columns)


def build_partial_runs(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events per source and ``gap``-sized time bucket. A bucket never spans two runs."""
    return events.groupBy(
        "source_ip", window_start("event_time", gap).alias("slice")
    ).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("event_count"),
        F.max("rank").alias("rank"),
    )


def merge_runs(runs: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each source's partial runs that overlap or are at most ``gap`` apart."""
    return (
        with_run_start(runs, ["source_ip"], gap)
        .groupBy("source_ip", F.col("run_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.max("rank").alias("rank"),
        )
    )


def filter_overlapping_runs(runs: DataFrame, ranges: Sequence[TimeRange]) -> DataFrame:
    """Keep runs that overlap any of the ranges, using a filter that supports predicate pushdown."""
    predicates = [
        (F.col("ended_at") >= F.timestamp_micros(F.lit(low)))
        & (F.col("started_at") <= F.timestamp_micros(F.lit(high)))
        for low, high in ranges
    ]
    return runs.filter(reduce(or_, predicates, F.lit(False)))


def with_chain_start(candidates: DataFrame, gap: timedelta) -> DataFrame:
    """Deduplicate events from ``select_chain_candidates`` and add their run's ``started_at``."""
    events = candidates.distinct()
    run_starts = with_run_start(
        build_partial_runs(events, gap), ["source_ip"], gap
    ).select("source_ip", "slice", F.col("run_start").alias("started_at"))
    bucketed_events = events.withColumn("slice", window_start("event_time", gap))
    return bucketed_events.join(run_starts, ["slice", "source_ip"]).drop("slice")


def _aggregate_run_steps(
    candidates: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate events by source, ``gap``-sized time bucket and type, and add ``run_start``.

    Runs are derived from the aggregates, so the events are read once and never joined back.
    """
    time_bucket = window_start("event_time", gap).alias("slice")
    summaries = (
        candidates.distinct()
        .groupBy("source_ip", time_bucket, "event_type")
        .agg(
            F.min(F.struct("event_time", "event_id")).alias("first"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            *extra_aggs,
        )
    )
    intervals = summaries.withColumn("started_at", F.col("first.event_time"))
    return with_run_start(intervals, ["source_ip"], gap)


def _event_types_by_first_seen() -> Column:
    """Collect a chain's non-null event types, ordered by ``first``. Expects one row per type."""
    steps = F.collect_list(
        F.when(F.col("event_type").isNotNull(), F.struct("first", "event_type"))
    )
    return F.sort_array(steps)["event_type"]


def build_chains(
    raw_events: DataFrame, technique_map: DataFrame, gap: timedelta
) -> DataFrame:
    """Return one row per chain with its steps, techniques, severity, duration and targets."""
    techniques = technique_map.groupBy("event_type").agg(
        collect_sorted_set("technique_id").alias("used")
    )
    extra_aggs = (
        F.max("rank").alias("rank"),
        F.collect_set("destination_ip").alias("targets"),
    )
    steps = (
        _aggregate_run_steps(
            select_chain_candidates(raw_events, "event_type", "destination_ip"),
            gap,
            *extra_aggs,
        )
        .groupBy(F.col("run_start").alias("started_at"), "source_ip", "event_type")
        .agg(
            F.min("first").alias("first"),
            F.sum("events").alias("events"),
            F.max("ended_at").alias("last"),
            F.max("rank").alias("rank"),
            collect_sorted_union("targets").alias("targets"),
        )
    )
    chain_key = F.concat_ws("@", "source_ip", F.unix_micros("started_at"))
    return (
        steps.join(prepare_lookup_side(techniques), "event_type", "left")
        .groupBy("source_ip", "started_at")
        .agg(
            F.substring(F.sha2(chain_key, 256), 1, 32).alias("chain_id"),
            F.sum("events").alias("event_count"),
            _event_types_by_first_seen().alias("attack_sequence"),
            collect_sorted_union("used").alias("techniques"),
            severity_name(F.max("rank")).alias("severity"),
            F.floor(seconds_between("started_at", F.max("last")) / 60).alias(
                "duration_minutes"
            ),
            collect_sorted_union("targets").alias("affected_assets"),
        )
        .filter(F.col("event_count") >= MIN_CHAIN_EVENTS)
    )


def build_attack_sequences(raw_events: DataFrame, gap: timedelta) -> DataFrame:
    """Return only the ``attack_sequence`` of each chain."""
    return (
        _aggregate_run_steps(select_chain_candidates(raw_events, "event_type"), gap)
        .groupBy("run_start", "source_ip", "event_type")
        .agg(F.min("first").alias("first"), F.sum("events").alias("events"))
        .groupBy("run_start", "source_ip")
        .agg(
            F.sum("events").alias("events"),
            _event_types_by_first_seen().alias("attack_sequence"),
        )
        .filter(F.col("events") >= MIN_CHAIN_EVENTS)
        .select("attack_sequence")
    )


def compute_step_transitions(raw_events: DataFrame, gap: timedelta) -> DataFrame:
    """Compute the count, chain count, probability and mean gap of each event type transition."""
    events = with_chain_start(select_chain_candidates(raw_events, "event_type"), gap)
    steps = materialize(events.filter(F.col("event_type").isNotNull()).drop("rank"))
    chain_keys = ["source_ip", "started_at"]
    transition_stats = (
        with_previous(
            steps, chain_keys, ["event_time", "event_id"], ["event_type"], gap
        )
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.event_type").alias("from_type"),
            F.col("event_type").alias("to_type"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*chain_keys).alias("chains"),
            F.avg(seconds_between("previous.event_time", "event_time")).alias(
                "mean_gap_seconds"
            ),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    probability = (F.col("transitions") / outgoing_total).alias("probability")
    return transition_stats.select(
        "from_type", "to_type", "transitions", "chains", probability, "mean_gap_seconds"
    )


def mine_frequent_patterns(
    sequences: DataFrame, min_support: float, min_chains: int
) -> DataFrame:
    """Mine frequent sequential patterns of two or more steps, with no maximum length."""
    singletons = F.transform("attack_sequence", lambda step: F.array(step))
    itemsets = materialize(sequences.select(singletons.alias("sequence")))
    n_chains, max_length = itemsets.agg(F.count("*"), F.max(F.size("sequence"))).first()
    min_count = max(min_chains, ceil(Fraction(str(min_support)) * n_chains))
    # PrefixSpan rounds minSupport * n_chains up, so subtracting 0.5 yields exactly `min_count`.
    adjusted_support = min((min_count - 0.5) / max(n_chains, 1), 1.0)
    prefix_span = PrefixSpan(
        minSupport=adjusted_support, maxPatternLength=max_length or 1
    )
    return (
        prefix_span.findFrequentSequentialPatterns(itemsets)
        .filter((F.size("sequence") >= 2) & (F.col("freq") >= min_count))
        .select(
            F.array_join(F.flatten("sequence"), ">").alias("pattern"),
            F.size("sequence").alias("pattern_length"),
            F.col("freq").alias("chains"),
            (F.col("freq") / max(n_chains, 1)).alias("support"),
        )
    )
