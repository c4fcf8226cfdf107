"""Burst detection: find sources that produce many events in a short window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.text import join_with_commas
from tripline.functions.times import iso_time, window_start
from tripline.functions.values import collect_sorted_set, collect_sorted_union
from tripline.operators import timeline
from tripline.operators.events import filter_with_time_and_source
from tripline.operators.messages import field, parse_messages
from tripline.operators.parsing import Fields

# A burst is more than BURST_THRESHOLD events from one source within BURST_WINDOW.
BURST_THRESHOLD = 10
BURST_WINDOW = timedelta(minutes=5)

# The fields of a security event on the honeypot topic.
SECURITY_EVENT_FIELDS = (
    "timestamp",
    "source_ip",
    "destination_ip",
    "event_type",
    "severity",
    "source_type",
    "raw_data",
)


def read_security_events(messages: DataFrame) -> DataFrame:
    """Parse honeypot messages, adding the security event's string fields and ``event_time``.

    Malformed messages and those without a valid timestamp get a ``reject_reason``.
    """
    parsed = parse_messages(messages, [topics.COWRIE], Fields(SECURITY_EVENT_FIELDS))
    timestamp_error = F.when(F.col("event_time").isNull(), "bad_timestamp")
    return (
        parsed.select(
            *messages.columns, "reject_reason", *map(field, SECURITY_EVENT_FIELDS)
        )
        .withColumn("event_time", iso_time(F.col("timestamp")))
        .withColumn("reject_reason", F.coalesce("reject_reason", timestamp_error))
    )


def aggregate_windows(events: DataFrame, window: timedelta = BURST_WINDOW) -> DataFrame:
    """Count events and collect distinct severities and types per source and tumbling window."""
    tumbling_window = F.window("event_time", f"{window.total_seconds():f} seconds")
    return (
        filter_with_time_and_source(events)
        .groupBy(tumbling_window, "source_ip")
        .agg(
            F.count("*").alias("event_count"),
            collect_sorted_set("severity").alias("severities"),
            collect_sorted_set("event_type").alias("event_types"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of events by source and window."""
    return tallies.groupBy("window_start", "window_end", "source_ip").agg(
        F.sum("event_count").alias("event_count"),
        collect_sorted_union("severities").alias("severities"),
        collect_sorted_union("event_types").alias("event_types"),
    )


def filter_bursts(tallies: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Return window aggregates with more than ``threshold`` events as burst notifications."""
    return tallies.filter(F.col("event_count") > threshold).select(
        "window_start",
        "window_end",
        "source_ip",
        "event_count",
        join_with_commas(F.col("severities")).alias("severity_levels"),
        join_with_commas(F.col("event_types")).alias("attack_types"),
    )


def correlate_bursts(
    events: DataFrame,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Find sources exceeding ``threshold`` events in a tumbling window (batch or streaming)."""
    return filter_bursts(aggregate_windows(events, window), threshold)


def find_sliding_peaks(
    events: DataFrame,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Compare each bursting source's sliding-window peak with its tumbling-window peak."""
    event_times = filter_with_time_and_source(events).select("source_ip", "event_time")
    trailing_window = timeline.TrailingWindow(
        ["source_ip"], "event_time", window, closed="end"
    )
    all_rows = F.lit(True)
    counts = timeline.trailing_aggregates(
        event_times, all_rows, trailing_window, {"load": timeline.count(all_rows)}
    )
    earliest_peak = F.min(F.struct((-F.col("load")).alias("negated"), "event_time"))
    return (
        counts.groupBy("source_ip", window_start("event_time", window))
        .agg(earliest_peak.alias("peak"), F.count("*").alias("events"))
        .groupBy("source_ip")
        .agg(
            (-F.min("peak")["negated"]).alias("peak_count"),
            F.min("peak")["event_time"].alias("peak_at"),
            F.max("events").alias("fixed_window_peak"),
        )
        .filter(F.col("peak_count") > threshold)
        .withColumn("missed", F.col("fixed_window_peak") <= threshold)
    )
