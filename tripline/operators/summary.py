"""Hourly event summaries that can be merged incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.times import month_of

SUMMARY_KEY = (
    "event_date",
    "event_hour",
    "source_type",
    "event_type",
    "severity",
    "source_ip",
    "destination_ip",
    "country",
)


def summarize_events(raw_events: DataFrame) -> DataFrame:
    """Count timestamped events per summary key.

    Risk is stored as a sum and a count to avoid averaging averages when summaries are merged.
    """
    return (
        raw_events.filter(F.col("event_time").isNotNull())
        .withColumns(
            {"event_date": F.to_date("event_time"), "event_hour": F.hour("event_time")}
        )
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.sum("risk_score").alias("risk_sum"),
            F.count("risk_score").alias("risk_count"),
        )
        .withColumn("month", month_of("event_date"))
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summary rows with the same key that were built from disjoint sets of events."""
    totals = [
        F.sum(name).alias(name) for name in ("event_count", "risk_sum", "risk_count")
    ]
    return summaries.groupBy(*SUMMARY_KEY, "month").agg(*totals)


def events_summary(summary: DataFrame) -> DataFrame:
    """Return the reporting view of the summary, with ``unique_sources`` and the mean ``risk_score``."""
    return summary.select(
        *SUMMARY_KEY,
        "event_count",
        F.col("source_ip").isNotNull().cast("bigint").alias("unique_sources"),
        F.try_divide("risk_sum", "risk_count").alias("risk_score"),
    )


def roll_up_summary(
    summary: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the summary by a subset of its keys, including any ``extra_aggs`` over its rows."""
    return summary.groupBy(*keys).agg(
        *extra_aggs,
        F.sum("event_count").alias("event_count"),
        F.try_divide(F.sum("risk_sum"), F.sum("risk_count")).alias("risk_score"),
    )
