"""Jobs that enrich stored events with geolocation, reputation, history, network and host data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.severity import is_severe
from tripline.functions.times import HOUR
from tripline.operators import context, enrichment
from tripline.operators.events import deduplicate_events
from tripline.plans.graph import read_graph
from tripline.sources.inputs import read_table


def enrich_events_with_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the geolocation of its source IP."""
    events = deduplicate_events(read_table(spark, data_dir, "raw_events"), "source_ip")
    geo_lookup = enrichment.build_geo_lookup(read_table(spark, data_dir, "geo_ranges"))
    return enrichment.enrich_geo(events, geo_lookup).select(
        "event_id",
        "source_ip",
        F.col("geolocation").isNotNull().alias("located"),
        "geolocation.*",
    )


def look_up_source_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's source IP reputation using the first matching CIDR block."""
    events = deduplicate_events(read_table(spark, data_dir, "raw_events"), "source_ip")
    return enrichment.enrich_reputation(
        events, read_table(spark, data_dir, "cidr_reputation")
    )


def report_attack_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by day and source country."""
    events = deduplicate_events(
        read_table(spark, data_dir, "raw_events").filter(
            F.col("event_time").isNotNull()
        ),
        F.to_date("event_time").alias("event_date"),
        "source_ip",
        is_severe(F.col("severity")).alias("severe"),
    )
    geo_lookup = enrichment.build_geo_lookup(read_table(spark, data_dir, "geo_ranges"))
    return enrichment.summarize_daily_origins(events, geo_lookup)


def build_related_events_context(
    spark: SparkSession, data_dir: str, lookback: timedelta = HOUR
) -> DataFrame:
    """For each severe event, summarize its source's activity in the preceding lookback window."""
    return context.related_events(read_table(spark, data_dir, "raw_events"), lookback)


def build_historical_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily activity with its activity over the preceding week."""
    return context.compute_historical_patterns(
        read_table(spark, data_dir, "raw_events")
    )


def build_network_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the asset, most specific subnet and firewalls for each event's destination IP."""
    events = deduplicate_events(
        read_table(spark, data_dir, "raw_events"), "destination_ip"
    )
    return context.network_context(events, read_graph(spark, data_dir))


def build_system_metrics_context(
    spark: SparkSession, data_dir: str, max_age: timedelta = context.READING_MAX_AGE
) -> DataFrame:
    """Enrich events targeting a monitored host with that host's metrics as of the event time."""
    snapshots = read_table(spark, data_dir, "host_snapshots")
    return context.lookup_system_metrics(
        read_table(spark, data_dir, "raw_events"), snapshots, max_age
    )


def build_triage_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all context into one row per severe event for analyst triage."""
    return context.gather_context(
        read_table(spark, data_dir, "raw_events"),
        read_graph(spark, data_dir),
        read_table(spark, data_dir, "host_snapshots"),
        read_table(spark, data_dir, "cidr_reputation"),
    )
