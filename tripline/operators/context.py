"""Enrich events with context for analysts: source history, network topology and host metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.severity import is_severe
from tripline.functions.times import HOUR
from tripline.functions.values import array_or_empty, collect_sorted_set
from tripline.operators import timeline
from tripline.operators.enrichment import enrich_reputation
from tripline.operators.events import deduplicate_events, filter_with_time_and_source
from tripline.operators.graph import Graph
from tripline.operators.joins import prepare_lookup_side, union_by_name
from tripline.operators.ranges import RangeLookup
from tripline.session import scratch_table

READING_MAX_AGE = timedelta(minutes=5)


def related_events(raw_events: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Summarize the source's activity in the ``lookback`` strictly before each severe event."""
    events = deduplicate_events(
        filter_with_time_and_source(raw_events),
        "source_ip",
        "event_time",
        "risk_score",
        is_severe(F.col("severity")).alias("severe"),
    )
    return _with_related_events(events, lookback)


def _with_related_events(events: DataFrame, lookback: timedelta) -> DataFrame:
    aggregates = {
        "related_events": timeline.count(F.lit(True)),
        "related_severe": timeline.count(F.col("severe")),
        "max_related_risk": timeline.greatest(F.col("risk_score")),
        "latest": timeline.greatest(F.struct("event_time", "event_id")),
    }
    trailing_window = timeline.TrailingWindow(
        ["source_ip"], "event_time", lookback, closed="start"
    )
    return (
        timeline.trailing_aggregates(
            events, F.col("severe"), trailing_window, aggregates
        )
        .withColumn("previous_event_id", F.col("latest.event_id"))
        .drop("risk_score", "severe", "latest")
    )


def compute_historical_patterns(raw_events: DataFrame) -> DataFrame:
    """Compute daily activity per source, with prior-week totals and a count of new event types.

    Window functions run over each source's daily counts rather than individual events.
    """
    events = deduplicate_events(
        filter_with_time_and_source(raw_events),
        "source_ip",
        F.to_date("event_time").alias("event_date"),
        "event_type",
    )
    return _daily_history(events)


def _daily_history(events: DataFrame) -> DataFrame:
    first_seen = F.min("event_date").over(Window.partitionBy("source_ip", "event_type"))
    daily_counts = (
        events.groupBy("source_ip", "event_date", "event_type")
        .count()
        .repartition("source_ip")
        .withColumn(
            "new_type", F.when(F.col("event_date") == first_seen, F.col("event_type"))
        )
        .groupBy("source_ip", "event_date")
        .agg(
            F.sum("count").alias("event_count"), F.count("new_type").alias("new_types")
        )
    )
    source_window = Window.partitionBy("source_ip").orderBy("day")
    prior_week = source_window.rangeBetween(-7, -1)
    return daily_counts.withColumn("day", F.unix_date("event_date")).select(
        "source_ip",
        "event_date",
        "event_count",
        F.zeroifnull(F.sum("event_count").over(prior_week)).alias("prior_week_events"),
        F.count("*").over(prior_week).cast("int").alias("prior_week_days"),
        (F.col("day") - F.lag("day").over(source_window)).alias("days_since_active"),
        F.col("new_types").cast("int").alias("new_event_types"),
    )


def network_context(events: DataFrame, graph: Graph) -> DataFrame:
    """Add the asset, the most specific subnet and its firewalls for each ``destination_ip``."""
    assets = (
        graph.nodes("Asset", "address")
        .groupBy(F.col("address").alias("destination_ip"))
        .agg(F.min("key").alias("asset_key"))
    )
    firewalls = (
        graph.links("Subnet", "PROTECTED_BY", "Firewall")
        .groupBy(F.col("src").alias("key"))
        .agg(collect_sorted_set("dst").alias("firewalls"))
    )
    subnets = RangeLookup.of_blocks(
        graph.nodes("Subnet", "cidr").join(firewalls, "key", "left"),
        precedence=F.struct(F.col("ip_end") - F.col("ip_start"), "key"),
        value=F.struct("key", "firewalls"),
    )
    with_asset = events.join(prepare_lookup_side(assets), "destination_ip", "left")
    return subnets.attach(with_asset, "destination_ip", "subnet").select(
        *events.columns,
        "asset_key",
        F.col("subnet.key").alias("subnet"),
        array_or_empty(F.col("subnet.firewalls")).alias("firewalls"),
    )


def lookup_system_metrics(
    raw_events: DataFrame, snapshots: DataFrame, max_age: timedelta = READING_MAX_AGE
) -> DataFrame:
    """As-of join events targeting a monitored host to its latest snapshot within ``max_age``."""
    monitored_hosts = prepare_lookup_side(
        snapshots.selectExpr("host_ip AS destination_ip").distinct()
    )
    monitored_events = raw_events.filter(F.col("event_time").isNotNull()).join(
        monitored_hosts, "destination_ip", "left_semi"
    )
    events = deduplicate_events(monitored_events, "destination_ip", "event_time")
    return _with_latest_snapshot(events, snapshots, max_age).select(
        "event_id",
        "event_time",
        "latest.snapshot_id",
        "latest.host_name",
        "latest.taken_at",
        "latest.cpu_percent",
        "latest.memory_percent",
    )


def _with_latest_snapshot(
    events: DataFrame, snapshots: DataFrame, max_age: timedelta
) -> DataFrame:
    snapshot = F.struct(
        "taken_at", "snapshot_id", "host_name", "cpu_percent", "memory_percent"
    )
    readings = snapshots.filter(F.col("host_ip").isNotNull()).select(
        F.col("host_ip").alias("destination_ip"),
        F.col("taken_at").alias("event_time"),
        snapshot.alias("snapshot"),
    )
    # A struct gives events with a null destination a non-null key that matches no snapshot.
    combined = union_by_name(events, readings.distinct()).withColumn(
        "host", F.struct("destination_ip")
    )
    trailing_window = timeline.TrailingWindow(
        ["host"], "event_time", max_age, closed="end"
    )
    aggregates = {"latest": timeline.greatest(F.col("snapshot"))}
    return timeline.trailing_aggregates(
        combined, F.col("snapshot").isNull(), trailing_window, aggregates
    )


def gather_context(
    raw_events: DataFrame,
    graph: Graph,
    snapshots: DataFrame,
    reputation_list: DataFrame,
) -> DataFrame:
    """Enrich severe events with related events, history, topology, host metrics and reputation.

    Events are read and deduplicated once, and their columns are carried through every step.
    """
    event_cols = ("event_time", "source_ip", "destination_ip", "event_type")
    severe_flag = is_severe(F.col("severity")).alias("severe")
    events = scratch_table(
        deduplicate_events(
            filter_with_time_and_source(raw_events),
            *event_cols,
            "risk_score",
            severe_flag,
        )
    ).withColumn("event_date", F.to_date("event_time"))
    history = _daily_history(events).select(
        "source_ip", "event_date", "prior_week_events", "days_since_active"
    )
    return (
        _with_latest_snapshot(
            _with_related_events(events, HOUR), snapshots, READING_MAX_AGE
        )
        .transform(network_context, graph)
        .transform(enrich_reputation, reputation_list)
        .join(prepare_lookup_side(history), ["source_ip", "event_date"])
        .select(
            "event_id",
            *event_cols,
            "related_events",
            "related_severe",
            *history.columns[2:],
            "asset_key",
            "subnet",
            "firewalls",
            "latest.cpu_percent",
            "latest.memory_percent",
            "reputation",
            "categories",
        )
    )
