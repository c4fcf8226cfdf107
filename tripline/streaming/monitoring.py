"""Streaming jobs that track alert episodes and host status transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import alerts, health
from tripline.operators.alerts import STANDARD_RULES, AlertRule
from tripline.operators.health import SERVICES, Service
from tripline.operators.joins import prepare_lookup_side, union_by_name
from tripline.sources import layouts
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions

_ALERT_SERIES_KEY = ["alert_name", "series"]


def alert_rules_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    rules: Sequence[AlertRule] = STANDARD_RULES,
) -> DataFrame:
    """Evaluate alert rules on incoming samples and maintain a history of alert episodes.

    Each series is re-evaluated from its earliest new sample, or from the start of the episode
    active at that time, so a late sample can extend, split or retract an episode. An active
    episode reports the evaluation tick at which it would resolve if no more samples arrived.
    """
    job = StreamJob(spark, data_dir, options)
    samples_table = job.table(layouts.MONITORED_SAMPLES)
    history_table = job.keyed_table(layouts.ALERT_HISTORY)
    max_span = max(rule.span for rule in rules)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        rule_samples = [
            alerts.watched_samples(batch, rule).withColumn(
                "alert_name", F.lit(rule.name)
            )
            for rule in rules
        ]
        samples_table.append(union_by_name(*rule_samples), load_id)
        changed_series = (
            samples_table.read_load(load_id)
            .groupBy(*_ALERT_SERIES_KEY)
            .agg(F.min("sampled_at").alias("since"))
        )
        stale_episodes = history_table.read_since(
            prepare_lookup_side(changed_series), before=load_id
        )
        candidate_starts = changed_series.union(
            stale_episodes.select(*_ALERT_SERIES_KEY, "active_at")
        )
        recompute_starts = prepare_lookup_side(
            candidate_starts.groupBy(*_ALERT_SERIES_KEY).agg(
                F.min("since").alias("since")
            )
        )
        required_samples = samples_table.read_since(recompute_starts, margin=max_span)
        episodes = union_by_name(
            *[_compute_alert_episodes(required_samples, rule) for rule in rules]
        )
        history_table.upsert(episodes, load_id, replacing=stale_episodes)

    job.add_stage("alert_rules", job.source("metric_samples"), write_batch)
    job.run()
    return history_table.read().drop("alert_severity", "summary")


def _compute_alert_episodes(stored_samples: DataFrame, rule: AlertRule) -> DataFrame:
    samples = (
        stored_samples.filter(F.col("alert_name") == rule.name)
        .groupBy("series", "since", "sampled_at")
        .agg(F.max("reading").alias("reading"))
    )
    values = alerts.compute_rule_values(samples, rule).filter("tick >= since")
    return alerts.build_alert_episodes(alerts.raise_alerts(values, rule))


def health_transitions_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    services: Sequence[Service] = SERVICES,
) -> DataFrame:
    """Stream host snapshots and record only changes in each host's overall status.

    A host's history is recomputed from its earliest new snapshot, so late snapshots are applied
    in event-time order.
    """
    job = StreamJob(spark, data_dir, options)
    status_table = job.table(layouts.HOST_STATUSES)
    history_table = job.keyed_table(layouts.HEALTH_HISTORY)
    latest_status_table = job.keyed_table(layouts.LATEST_STATUSES)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        new_statuses = status_table.append_new(batch, load_id)
        recompute_starts = prepare_lookup_side(
            new_statuses.groupBy("host_name").agg(F.min("taken_at").alias("since"))
        )
        stale_changes = history_table.read_since(recompute_starts, before=load_id)
        recent_statuses = status_table.read_since(recompute_starts)
        previous_statuses = _get_previous_status(
            recompute_starts, stale_changes, latest_status_table.read(before=load_id)
        )
        changes = health.find_status_changes(
            union_by_name(recent_statuses, previous_statuses)
        )
        history_table.upsert(
            changes.filter("changed_at >= since"), load_id, replacing=stale_changes
        )
        latest_status = F.max_by("overall_status", F.struct(*health.SNAPSHOT_ORDER))
        latest_status_table.upsert(
            recent_statuses.groupBy("host_name").agg(
                latest_status.alias("overall_status")
            ),
            load_id,
        )

    health_reports = health.with_host_health(
        health.with_service_health(job.source("host_snapshots"), services)
    )
    job.add_stage(
        "health_transitions",
        health_reports.select(status_table.schema.names),
        write_batch,
    )
    job.run()
    return history_table.read()


def _get_previous_status(
    recompute_starts: DataFrame, later_changes: DataFrame, latest_statuses: DataFrame
) -> DataFrame:
    """Return each host's status immediately before its ``since`` timestamp.

    Uses the next change's ``old_status``, or the latest status if there is no later change.
    """
    next_change = F.min(F.struct("changed_at", "snapshot_id", "old_status")).alias(
        "next"
    )
    return (
        recompute_starts.join(latest_statuses, "host_name")
        .join(later_changes.groupBy("host_name").agg(next_change), "host_name", "left")
        .selectExpr(
            "host_name",
            "since",
            "since - INTERVAL 1 MICROSECOND AS taken_at",
            "if(next IS NULL, overall_status, next.old_status) AS overall_status",
        )
        .filter("overall_status IS NOT NULL")
    )
