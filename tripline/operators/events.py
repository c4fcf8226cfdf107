"""Shared deduplication and filtering for jobs that read stored events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.network import is_ipv4


def deduplicate_events(raw_events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event with ``event_id`` and the given columns.

    Retried inserts produce exact duplicates, so only the selected columns need to be shuffled.
    """
    return raw_events.select("event_id", *columns).distinct()


def filter_with_time_and_source(raw_events: DataFrame) -> DataFrame:
    """Keep events with non-null ``event_time`` and ``source_ip``; the IP is not validated."""
    return raw_events.filter(
        F.col("event_time").isNotNull() & F.col("source_ip").isNotNull()
    )


def filter_with_time_and_ipv4_source(raw_events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``event_time`` and a valid IPv4 ``source_ip``."""
    return filter_with_time_and_source(raw_events).filter(is_ipv4(F.col("source_ip")))
