"""Event statistics jobs: volume anomalies, distinct counts and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import statistics
from tripline.session import resolve_output_root
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.tables import KeyedTable


def detect_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a feed's volume is far above its baseline from the previous week."""
    return statistics.score_volume_anomalies(read_table(spark, data_dir, "raw_events"))


def estimate_unique_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources per day, feed and event type."""
    return statistics.estimate_unique_sources(read_table(spark, data_dir, "raw_events"))


def estimate_rolling_unique_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge events into stored daily sketches, and estimate weekly and all-time distinct sources.

    Estimates use only the sketches, so later runs need only the new events.
    """
    sketches = KeyedTable(
        spark, resolve_output_root(spark, output_dir), layouts.SOURCE_SKETCHES
    )
    raw_events = read_table(spark, data_dir, "raw_events")
    sketches.merge(statistics.sketch_sources(raw_events), statistics.merge_sketches)
    return statistics.estimate_rolling_sources(sketches.read())


def estimate_ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag percentiles per feed to help choose watermark delays."""
    return statistics.lag_percentiles(read_table(spark, data_dir, "raw_events"))


def estimate_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find sources that account for at least ``share`` of a day's rows, with estimated counts."""
    return statistics.find_heavy_hitters(
        read_table(spark, data_dir, "raw_events"), share, tolerance
    )
