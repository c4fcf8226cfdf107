"""Streaming jobs that incrementally update summaries and rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import points, summary
from tripline.sources import layouts
from tripline.sources.tables import Layout
from tripline.sources.time_series import recompute_rollup_groups
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions


def events_summary_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Merge incoming events into the hourly summary without rescanning earlier events.

    Rows are not deduplicated. Rows with a null ``event_time`` are quarantined.
    """
    job = StreamJob(spark, data_dir, options)
    summary_table = job.keyed_table(layouts.EVENTS_SUMMARY)
    quarantine = job.table(layouts.REJECTED_EVENTS)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        summary_table.merge(
            summary.summarize_events(batch), summary.merge_summaries, load_id
        )
        events_without_time = batch.filter(F.col("event_time").isNull())
        quarantine.append(
            events_without_time.withColumn("reject_reason", F.lit("no_event_time")),
            load_id,
        )

    job.add_stage("events_summary", job.source("raw_events"), write_batch)
    job.run()
    return summary.events_summary(summary_table.read())


def _maintain_rollup(
    job: StreamJob, rollup: points.Rollup, layout: Layout
) -> DataFrame:
    """Merge incoming writes into the points table and recompute the affected rollup groups."""
    points_table = job.keyed_table(layouts.POINTS)
    rollup_table = job.keyed_table(layout)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        points_table.merge(points.latest_points(batch), points.latest_points, load_id)
        recompute_rollup_groups(
            rollup, points_table, rollup_table, points_table.read_load(load_id), load_id
        )

    point_writes = rollup.select_writes(job.source("measurement_points"))
    job.add_stage(f"{rollup.measurement}_rollup", point_writes, write_batch)
    job.run()
    return rollup_table.read()


def hourly_event_rollup_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Downsample hot-tier event points into hourly means and maxima in the warm tier."""
    job = StreamJob(spark, data_dir, options)
    hourly_rollup = _maintain_rollup(
        job, points.HOURLY_EVENT_STATS, layouts.HOURLY_EVENTS
    )
    return hourly_rollup.withColumnRenamed("period_start", "hour_start")


def daily_threat_rollup_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Downsample hot-tier threat points into daily totals and mean risk in the warm tier."""
    job = StreamJob(spark, data_dir, options)
    daily_rollup = _maintain_rollup(
        job, points.DAILY_THREAT_TRENDS, layouts.DAILY_THREATS
    )
    return daily_rollup.select(
        F.to_date("period_start").alias("threat_date"), *daily_rollup.columns[1:]
    )
