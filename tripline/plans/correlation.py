"""Burst correlation over stored events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripline.operators.bursts import (
    BURST_THRESHOLD,
    BURST_WINDOW,
    correlate_bursts,
    find_sliding_peaks,
)
from tripline.operators.events import deduplicate_events
from tripline.sources.inputs import read_table


def burst_backfill(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Find the sources with more than ``threshold`` stored events in a window."""
    raw_events = read_table(spark, data_dir, "raw_events")
    events = deduplicate_events(
        raw_events, "event_time", "source_ip", "severity", "event_type"
    )
    return correlate_bursts(events, window, threshold)


def sliding_burst_peaks(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Find each source's peak sliding window, detecting bursts split across tumbling windows."""
    events = deduplicate_events(
        read_table(spark, data_dir, "raw_events"), "event_time", "source_ip"
    )
    return find_sliding_peaks(events, window, threshold)
