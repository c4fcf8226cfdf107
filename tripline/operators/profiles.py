"""Per-source-IP profiles that can be merged incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.severity import highest_severity
from tripline.functions.values import collect_sorted_set, collect_sorted_union


def profile_sources(events: DataFrame) -> DataFrame:
    """Build one profile per source IP from deduplicated, timestamped events."""
    event_profiles = events.withColumns(
        {
            "first_seen": F.col("event_time"),
            "last_seen": F.col("event_time"),
            "event_count": F.lit(1),
            "last_event_id": F.col("event_id"),
            "last_event_type": F.col("event_type"),
            "max_risk": F.col("risk_score"),
        }
    )
    return _merge_profiles(event_profiles, collect_sorted_set("source_type"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profiles of the same source IP that were built from disjoint sets of events."""
    return _merge_profiles(profiles, collect_sorted_union("source_types"))


def _merge_profiles(profiles: DataFrame, source_types_agg: Column) -> DataFrame:
    latest_event = F.max(F.struct("last_seen", "last_event_id", "last_event_type"))
    return profiles.groupBy("source_ip").agg(
        F.min("first_seen").alias("first_seen"),
        latest_event["last_seen"].alias("last_seen"),
        F.sum("event_count").alias("event_count"),
        latest_event["last_event_id"].alias("last_event_id"),
        latest_event["last_event_type"].alias("last_event_type"),
        highest_severity(F.col("severity")).alias("severity"),
        F.max("max_risk").alias("max_risk"),
        source_types_agg.alias("source_types"),
    )
