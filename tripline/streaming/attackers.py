"""Streaming jobs that maintain the attack chains and profile of each source IP."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.severity import severity_name
from tripline.operators import chains, profiles
from tripline.operators.chains import CHAIN_GAP
from tripline.operators.events import filter_with_time_and_source
from tripline.operators.joins import null_safe_semi_join, compute_time_ranges
from tripline.sources import layouts
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions


def attack_chains_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    gap: timedelta = CHAIN_GAP,
) -> DataFrame:
    """Update attack chains incrementally. A late event can extend a stored chain or merge two.

    Single-event runs are also stored because they may later become chains.
    """
    job = StreamJob(spark, data_dir, options)
    seen_events_table = job.table(layouts.CHAINED_EVENTS)
    runs_table = job.keyed_table(layouts.SOURCE_RUNS)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        new_events = seen_events_table.append_new(batch, load_id)
        source_ips = new_events.select("source_ip").distinct()
        time_ranges = compute_time_ranges(new_events, "event_time", gap)
        candidate_runs = runs_table.read_during(
            [(start, None) for start, _ in time_ranges], before=load_id
        )
        affected_runs = null_safe_semi_join(
            chains.filter_overlapping_runs(candidate_runs, time_ranges),
            source_ips,
            ["source_ip"],
        )
        partial_runs = (
            chains.build_partial_runs(new_events, gap)
            .drop("slice")
            .unionByName(affected_runs)
        )
        runs_table.upsert(
            chains.merge_runs(partial_runs, gap), load_id, replacing=affected_runs
        )

    candidates = chains.select_chain_candidates(job.source("raw_events"), "ingested_at")
    job.add_stage("attack_chains", candidates, write_batch)
    job.run()
    return (
        runs_table.read()
        .filter(F.col("event_count") >= chains.MIN_CHAIN_EVENTS)
        .withColumn("severity", severity_name(F.col("rank")))
        .drop("rank")
    )


def source_profile_upsert_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Upsert one profile per source IP, deduplicating events regardless of how late they arrive.

    The table merges partial profiles itself, so micro-batches do not read existing profiles.
    """
    job = StreamJob(spark, data_dir, options)
    seen_events_table = job.table(layouts.PROFILED_EVENTS)
    profiles_table = job.keyed_table(layouts.SOURCE_PROFILES)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        new_events = seen_events_table.append_new(batch, load_id)
        profiles_table.upsert(profiles.profile_sources(new_events), load_id)

    events = filter_with_time_and_source(job.source("raw_events")).select(
        seen_events_table.schema.names
    )
    job.add_stage("source_profiles", events, write_batch)
    job.run()
    return profiles_table.read().drop("last_event_id")
