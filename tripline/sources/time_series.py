"""Time-series storage for tiered points and the warm-tier rollups of hot-tier points."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.values import map_lookup
from tripline.operators import points
from tripline.operators.joins import null_safe_semi_join, union_by_name
from tripline.session import cached
from tripline.sources import layouts
from tripline.sources.tables import KeyedTable, Table


class TimeSeriesStore:
    """Manages the points table and both rollup tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._points = KeyedTable(spark, root, layouts.POINTS)
        # Maps each output measurement name to its rollup and table.
        self._rollups = {
            name: (rollup, KeyedTable(spark, root, layout))
            for name, rollup, layout in (
                ("hourly_events", points.HOURLY_EVENT_STATS, layouts.HOURLY_EVENTS),
                ("daily_threats", points.DAILY_THREAT_TRENDS, layouts.DAILY_THREATS),
            )
        }

    def load(self, writes_df: DataFrame) -> None:
        """Merge writes into the points table and refresh the rollups of hot-tier points."""
        self._points.merge(points.latest_points(writes_df), points.latest_points)
        for rollup, table in self._rollups.values():
            recompute_rollup_groups(rollup, self._points, table, writes_df)

    def expire(self, as_of: datetime) -> None:
        """Delete the points and rollup rows that are past their tier's retention period."""
        _expire_rows(self._points, as_of)
        for _, table in self._rollups.values():
            _expire_rows(table, as_of, points.WARM_TIER)

    def rollup_rows(self) -> DataFrame:
        """Return the union of both rollups with ``measurement`` and ``points_left`` columns."""
        hot_df = self._points.read(
            within=lambda partition: partition["tier"] == points.HOT_TIER
        )
        rollup_dfs, tags, outputs = [], [], []
        for name, (rollup, table) in self._rollups.items():
            group_key = F.struct(*rollup.key).alias("group")
            counts_df = (
                rollup.counted(rollup.select_writes(hot_df)).groupBy(group_key).count()
            )
            rollup_df = table.read().select(
                "*", group_key, F.lit(name).alias("measurement")
            )
            rollup_dfs.append(rollup_df.join(counts_df, "group", "left"))
            tags += rollup.tags
            outputs += rollup.outputs
        points_left = F.zeroifnull("count").alias("points_left")
        return union_by_name(*rollup_dfs).select(
            "measurement", "period_start", *tags, *outputs, points_left
        )


def write_derived_points(
    spark: SparkSession, root: str, desired_df: DataFrame
) -> DataFrame:
    """Append corrections so the derived points match ``desired_df``; return the full write log."""
    table = Table(spark, root, layouts.DERIVED_WRITES)
    with cached(desired_df):
        table.append(
            points.build_correction_writes(
                desired_df, table.read(), datetime.now(timezone.utc)
            )
        )
    return table.read()


def recompute_rollup_groups(
    rollup: points.Rollup,
    points_table: KeyedTable,
    rollup_table: KeyedTable,
    updates_df: DataFrame,
    load_id: int | None = None,
) -> None:
    """Recompute the rollup groups affected by ``updates_df`` from ``points_table``.

    Overwriting a point can lower a maximum or empty a group, so rollups cannot be updated
    additively. A new rollup table is backfilled from all stored points.
    """
    if rollup_table.is_new(load_id):
        rollup_table.upsert(
            rollup.apply(rollup.select_writes(points_table.read())), load_id
        )
        return
    relevant_df = rollup.with_period(rollup.select_writes(updates_df))
    with cached(relevant_df.select(*rollup.key).distinct()) as groups_df:
        midpoints_df = groups_df.select(
            (F.col("period_start") + rollup.period / 2).alias("point_time")
        )
        candidates_df = rollup.select_writes(
            points_table.read_near(midpoints_df, margin=rollup.period / 2)
        )
        points_df = null_safe_semi_join(
            rollup.with_period(candidates_df), groups_df, rollup.key
        )
        stale_df = null_safe_semi_join(
            rollup_table.read_near(groups_df, before=load_id), groups_df, rollup.key
        )
        rollup_table.upsert(rollup.apply(points_df), load_id, replacing=stale_df)


def _expire_rows(table: Table, as_of: datetime, tier: str | None = None) -> None:
    """Delete rows past their retention period from a table partitioned by month.

    Retention is determined by ``tier`` if given, otherwise by the table's ``tier`` column. Only
    months up to the cutoff are read, and they are rewritten only if they contain expired rows.
    """
    cutoffs = points.retention_cutoffs(as_of)

    def may_have_expired_rows(partition: Mapping[str, str]) -> bool:
        cutoff = cutoffs.get(tier or partition["tier"])
        return cutoff is not None and partition["month"] <= f"{cutoff:%Y-%m}"

    is_expired = F.col(table.layout.time) < map_lookup(
        F.lit(tier) if tier else F.col("tier"), cutoffs
    )
    candidates_df = table.read(within=may_have_expired_rows)
    if not candidates_df.filter(is_expired).isEmpty():
        table.replace(candidates_df.filter(~is_expired), covers=may_have_expired_rows)
    table.purge()
