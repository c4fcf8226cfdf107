"""Maintenance jobs for the summary and time-series tables: rebuilds, upserts and repairs."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import DAY
from tripline.operators import points
from tripline.operators.joins import null_safe_semi_join, union_by_name
from tripline.operators.summary import roll_up_summary, summarize_events
from tripline.plans import defaults
from tripline.session import materialize, resolve_output_root
from tripline.sources import layouts, time_series
from tripline.sources.inputs import read_table
from tripline.sources.tables import KeyedTable

# Window over which events are aggregated into one derived point.
POINT_PERIOD = timedelta(minutes=1)


def rebuild_events_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = defaults.CLOSING_MONTH,
    summarised_until: datetime = defaults.SUMMARISED_UNTIL,
) -> DataFrame:
    """Finalize ``month`` (``yyyy-MM``) by rebuilding its partition of the summary table.

    Other months are unchanged. This can run on the table written by ``events_summary_stream``,
    provided the stream has caught up and is stopped. A missing table is first initialized from
    events ingested before ``summarised_until``. Returns the stored summary by day and feed.
    """
    start = datetime.strptime(month, "%Y-%m").replace(tzinfo=timezone.utc)
    end = (start + 31 * DAY).replace(day=1)
    raw_events = read_table(spark, data_dir, "raw_events")
    summary = KeyedTable(
        spark, resolve_output_root(spark, output_dir), layouts.EVENTS_SUMMARY
    )
    if summary.is_new():
        summary.replace(
            summarize_events(raw_events.filter(F.col("ingested_at") < summarised_until))
        )
    month_events = raw_events.filter(
        (F.col("event_time") >= start) & (F.col("event_time") < end)
    )
    summary.replace(
        summarize_events(month_events),
        covers=lambda partition: partition["month"] == f"{start:%Y-%m}",
    )
    row_count = F.count("*").alias("summary_rows")
    return roll_up_summary(summary.read(), ["event_date", "source_type"], row_count)


def upsert_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = defaults.FIRST_LOAD_END,
) -> DataFrame:
    """Upsert time-series writes, in two batches, into a table keyed by timestamp and tags.

    The row with the highest write ID is kept, so batches are idempotent and order-independent.
    """
    writes = read_table(spark, data_dir, "measurement_points")
    table = KeyedTable(spark, resolve_output_root(spark, output_dir), layouts.POINTS)
    in_first_batch = F.col("written_at") < first_load_end
    for batch in (writes.filter(in_first_batch), writes.filter(~in_first_batch)):
        table.merge(points.latest_points(batch), points.latest_points)
    return table.read()


def derive_event_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: timedelta = POINT_PERIOD,
) -> DataFrame:
    """Derive event and threat points as rollup input for feeds without a collector.

    Points are stored as writes. To roll them up, use this job's output directory as the rollup
    job's data directory. A rerun writes only points whose values have increased or decreased.
    """
    event_points = points.points_from_events(
        read_table(spark, data_dir, "raw_events"), period
    )
    writes = time_series.write_derived_points(
        spark, resolve_output_root(spark, output_dir), event_points
    )
    latest = points.latest_points(writes).dropna(
        how="all", subset=list(points.POINT_FIELDS)
    )
    return latest.drop("tier", "collector", "write_id")


def rollup_retention_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.REPORT_TIME,
) -> DataFrame:
    """Load input and derived points, roll them up, and apply retention to points and rollups.

    Every step is idempotent, so an interrupted run can be retried. Returns the same result as
    ``expire_time_series``.
    """
    root = resolve_output_root(spark, output_dir)
    event_points = points.points_from_events(
        read_table(spark, data_dir, "raw_events"), POINT_PERIOD
    )
    derived_writes = time_series.write_derived_points(spark, root, event_points)
    writes = read_table(spark, data_dir, "measurement_points").unionByName(
        derived_writes
    )
    store = time_series.TimeSeriesStore(spark, root)
    store.load(writes)
    store.expire(as_of)
    return store.rollup_rows()


def expire_time_series(
    spark: SparkSession, store_dir: str, as_of: datetime = defaults.REPORT_TIME
) -> DataFrame:
    """Apply retention to all point tiers and both rollups in a rollup job's output directory.

    Returns each remaining rollup row with the count of its retained points.
    """
    store = time_series.TimeSeriesStore(spark, store_dir)
    store.expire(as_of)
    return store.rollup_rows()


def repair_stale_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair hourly rollups that missed late or corrected points, and report old and new values.

    Old values are computed as of each hour's close, regardless of later updates, and are also used
    to initialize a missing rollup table. Only groups with late-arriving writes are recomputed.
    """
    rollup = points.HOURLY_EVENT_STATS
    writes = rollup.with_period(
        rollup.select_writes(read_table(spark, data_dir, "measurement_points"))
    )
    is_late = points.is_late(rollup.period)
    table = KeyedTable(
        spark, resolve_output_root(spark, output_dir), layouts.HOURLY_EVENTS
    )
    if table.is_new():
        table.upsert(rollup.apply(points.latest_points(writes.filter(~is_late))))

    groups = materialize(writes.filter(is_late).groupBy(*rollup.key).count())
    affected_writes = materialize(null_safe_semi_join(writes, groups, rollup.key))
    old_stats = rollup.apply(points.latest_points(affected_writes.filter(~is_late)))
    repaired = rollup.apply(points.latest_points(affected_writes))
    table.upsert(
        repaired,
        replacing=null_safe_semi_join(table.read_near(groups), groups, rollup.key),
    )
    new_stats = null_safe_semi_join(table.read(), groups, rollup.key)

    stats = union_by_name(
        groups.toDF(*rollup.key, "late_writes"),
        old_stats.toDF(*rollup.key, "old_mean", "old_max"),
        new_stats.toDF(*rollup.key, "new_mean", "new_max"),
    )
    return (
        stats.groupBy(*rollup.key)
        .agg(
            *[
                F.max(name).alias(name)
                for name in stats.columns
                if name not in rollup.key
            ]
        )
        .withColumnRenamed("period_start", "hour_start")
    )
