"""Jobs that process documents from all SIEM vendors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import siem
from tripline.operators.siem import TRUSTED_CONFIDENCE
from tripline.sources.inputs import read_table


def flatten_siem_indicators(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] = ("ip", "domain"),
    min_confidence: float = TRUSTED_CONFIDENCE,
) -> DataFrame:
    """Flatten nested indicators, keeping those that pass both the type and confidence filters."""
    messages = read_table(spark, data_dir, "topic_messages")
    return (
        siem.explode_indicators(messages, types, min_confidence)
        .drop("appended_at")
        .distinct()
    )


def build_siem_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge documents from all vendors into one record per correlation ID."""
    return siem.merge_incidents(read_table(spark, data_dir, "topic_messages"))


def find_campaign_components(
    spark: SparkSession, data_dir: str, min_confidence: float = TRUSTED_CONFIDENCE
) -> DataFrame:
    """Find campaigns as connected components of incidents that share trusted indicators."""
    return siem.find_campaigns(
        read_table(spark, data_dir, "topic_messages"), min_confidence
    )


def find_indicator_sightings(
    spark: SparkSession, data_dir: str, min_confidence: float = TRUSTED_CONFIDENCE
) -> DataFrame:
    """Count sightings of IP indicators in all stored events, including before they were reported."""
    messages = read_table(spark, data_dir, "topic_messages")
    ip_indicators = siem.explode_indicators(messages, ["ip"], min_confidence)
    return siem.count_sightings(
        ip_indicators, read_table(spark, data_dir, "raw_events")
    )
