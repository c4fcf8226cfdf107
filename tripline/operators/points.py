"""Time-series points: upserts, downsampling and retention."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.severity import threat_level
from tripline.functions.times import DAY, HOUR, window_start
from tripline.functions.values import map_lookup
from tripline.operators.events import deduplicate_events
from tripline.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)

HOT_TIER = "hot_data"
WARM_TIER = "warm_data"

# Collector tag for points derived from stored events.
EVENT_COLLECTOR = "raw_events"

# Retention period for each tier.
RETENTION = {
    HOT_TIER: timedelta(days=90),
    WARM_TIER: timedelta(days=365),
    "cold_data": timedelta(days=2555),
}

# Composite key of a point; writes with the same key are versions of the same point.
POINT_KEY = (
    "tier",
    "measurement",
    "point_time",
    "collector",
    "source_type",
    "severity",
    "threat_type",
    "threat_source",
)
POINT_FIELDS = ("event_count", "threat_count", "risk_score")

# Bits that Spark uses for the row number within a partition, and bits reserved for the partition ID.
_ROW_BITS, _TASK_BITS = 33, 20


def latest_points(writes: DataFrame) -> DataFrame:
    """Return one row per point with the fields of its highest ``write_id``, including nulls."""
    return writes.groupBy(*POINT_KEY).agg(
        F.max("write_id").alias("write_id"),
        *[F.max_by(name, "write_id").alias(name) for name in POINT_FIELDS],
    )


def points_from_events(raw_events: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate the two hot-tier measurements per ``period``: all events, and threats (medium and up)."""
    events = deduplicate_events(
        raw_events.filter(F.col("event_time").isNotNull()),
        window_start("event_time", period).alias("point_time"),
        "source_type",
        "event_type",
        "severity",
        "risk_score",
    )
    event_points = events.groupBy("point_time", "source_type", "severity").agg(
        F.lit("events").alias("measurement"), F.count("*").alias("event_count")
    )
    threat_points = (
        events.filter(threat_level(F.col("severity")) != "low")
        .withColumnsRenamed(
            {"event_type": "threat_type", "source_type": "threat_source"}
        )
        .groupBy("point_time", "threat_type", "threat_source")
        .agg(
            F.lit("threats").alias("measurement"),
            F.count("*").alias("threat_count"),
            F.avg("risk_score").alias("risk_score"),
        )
    )
    return union_by_name(event_points, threat_points).withColumns(
        {"tier": F.lit(HOT_TIER), "collector": F.lit(EVENT_COLLECTOR)}
    )


def build_correction_writes(
    desired: DataFrame, existing_writes: DataFrame, now: datetime
) -> DataFrame:
    """Build the writes that reconcile the stored points with the ``desired`` points.

    New write IDs exceed all existing ones. For timestamps present in ``desired``, obsolete points
    get a tombstone (a write with all fields null). Points at other timestamps are unchanged.
    """
    stored = latest_points(existing_writes).dropna(how="all", subset=list(POINT_FIELDS))
    upserts = null_safe_anti_join(desired, stored, (*POINT_KEY, *POINT_FIELDS))
    point_times = desired.select("point_time").distinct()
    obsolete = null_safe_anti_join(
        null_safe_semi_join(stored, point_times, ["point_time"]), desired, POINT_KEY
    )
    row_in_partition = F.monotonically_increasing_id() % 2**_ROW_BITS
    first_id = (existing_writes.agg(F.max("write_id")).first()[0] or 0) + 1
    write_id = (
        first_id + F.shiftleft(row_in_partition, _TASK_BITS) + F.spark_partition_id()
    )
    return union_by_name(upserts, obsolete.select(*POINT_KEY)).withColumns(
        {"write_id": write_id, "written_at": F.lit(now)}
    )


@dataclass(frozen=True)
class Rollup:
    """A downsampling rule for one hot-tier measurement.

    ``outputs`` maps each output column to its aggregate function and input field.
    """

    measurement: str
    period: timedelta
    tags: tuple[str, ...]
    outputs: dict[str, tuple[Callable[[str], Column], str]]

    @property
    def key(self) -> tuple[str, ...]:
        return ("period_start", *self.tags)

    def select_writes(self, writes: DataFrame) -> DataFrame:
        """Filter to the hot-tier writes for this rollup's measurement."""
        return writes.filter(
            (F.col("tier") == HOT_TIER) & (F.col("measurement") == self.measurement)
        )

    def with_period(self, points: DataFrame) -> DataFrame:
        """Add the ``period_start`` of each point."""
        return points.withColumn(
            "period_start", window_start("point_time", self.period)
        )

    def counted(self, points: DataFrame) -> DataFrame:
        """Keep points with at least one non-null input field and add their ``period_start``."""
        fields = sorted({field for _, field in self.outputs.values()})
        return self.with_period(points.dropna(how="all", subset=fields))

    def apply(self, points: DataFrame) -> DataFrame:
        """Aggregate by period and tags, skipping points whose input fields are all null."""
        return (
            self.counted(points)
            .groupBy(*self.key)
            .agg(
                *[
                    agg_func(field).alias(name)
                    for name, (agg_func, field) in self.outputs.items()
                ]
            )
        )


HOURLY_EVENT_STATS = Rollup(
    "events",
    HOUR,
    tags=("source_type", "severity"),
    outputs={
        "mean_events": (F.avg, "event_count"),
        "max_events": (F.max, "event_count"),
    },
)
DAILY_THREAT_TRENDS = Rollup(
    "threats",
    DAY,
    tags=("threat_type", "threat_source"),
    outputs={
        "total_threats": (F.try_sum, "threat_count"),
        "avg_risk": (F.avg, "risk_score"),
    },
)


def is_late(period: timedelta) -> Column:
    """Return whether a write arrived after the period containing its point had closed."""
    return F.col("written_at") >= window_start("point_time", period) + period


def retention_cutoffs(as_of: datetime) -> dict[str, datetime]:
    """Return the oldest timestamp that each tier retains."""
    return {tier: as_of - ttl for tier, ttl in RETENTION.items()}


def apply_retention(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Drop expired writes. Tiers without a retention period keep everything."""
    cutoff = map_lookup(F.col("tier"), retention_cutoffs(as_of))
    return writes.filter(cutoff.isNull() | (F.col("point_time") >= cutoff))
