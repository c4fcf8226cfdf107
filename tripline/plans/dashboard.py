"""Jobs for dashboard panels, alert rules and their underlying counters."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import DAY, HOUR
from tripline.operators import alerts, counters, metrics
from tripline.operators.joins import union_by_name
from tripline.operators.metrics import EVENTS_TOTAL, UNIQUE_SOURCES, TickRange
from tripline.plans.defaults import DASHBOARD_TIME, EVENT_DASHBOARD_TIME
from tripline.session import materialize, resolve_output_root
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.tables import KeyedTable

# Per-source counters use a separate metric to avoid double-counting events in totals.
EVENTS_BY_SOURCE = "security_events_by_source"


def panel_event_volume(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DASHBOARD_TIME,
    duration: timedelta = DAY,
    span: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compute each series' events per second at every tick of the time range ending at ``now``."""
    metric_samples = read_table(spark, data_dir, "metric_samples").filter(
        metrics.matches_series(EVENTS_TOTAL)
    )
    ticks = TickRange(now, duration)
    num_tasks = metrics.estimate_task_count(metric_samples, span, ticks)
    return metrics.counter_rate(
        metrics.series_samples(metric_samples, tasks=num_tasks), span, ticks, num_tasks
    )


def panel_threat_levels(
    spark: SparkSession, data_dir: str, now: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Sum the event counters' current values by threat level."""
    return metrics.threat_level_distribution(
        read_table(spark, data_dir, "metric_samples"), now
    )


def panel_top_sources(
    spark: SparkSession, data_dir: str, now: datetime = DASHBOARD_TIME, top_n: int = 10
) -> DataFrame:
    """Return the source IPs with the highest event rate in the last hour."""
    metric_samples = read_table(spark, data_dir, "metric_samples")
    return metrics.top_source_ips(metric_samples, TickRange(now), top_n).drop("tick")


def top_sources_timeline(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DASHBOARD_TIME,
    duration: timedelta = DAY,
    top_n: int = 10,
) -> DataFrame:
    """Return the top source IPs at every tick of the time range ending at ``now``."""
    metric_samples = read_table(spark, data_dir, "metric_samples")
    return metrics.top_source_ips(metric_samples, TickRange(now, duration), top_n)


def counter_increase(
    spark: SparkSession, data_dir: str, span: timedelta = HOUR
) -> DataFrame:
    """Compute each counter's increase over the trailing ``span`` per tick, adjusted for resets."""
    metric_samples = read_table(spark, data_dir, "metric_samples")
    counter_samples = metric_samples.filter(
        F.col("metric").isin(EVENTS_TOTAL, UNIQUE_SOURCES)
    )
    num_tasks = metrics.estimate_task_count(counter_samples)
    return metrics.counter_increase(
        metrics.series_samples(counter_samples, tasks=num_tasks), span, tasks=num_tasks
    )


def instant_values(
    spark: SparkSession, data_dir: str, lookback: timedelta = metrics.LOOKBACK
) -> DataFrame:
    """Resample every series from irregular timestamps to the evaluation ticks."""
    metric_samples = read_table(spark, data_dir, "metric_samples")
    num_tasks = metrics.estimate_task_count(metric_samples)
    return metrics.instant_values(
        metrics.series_samples(metric_samples, tasks=num_tasks),
        lookback,
        tasks=num_tasks,
    )


def high_threat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a critical series exceeds ten events per second for two minutes."""
    return _evaluate_alert_rule(spark, data_dir, alerts.HIGH_THREAT_EVENTS)


def anomalous_ip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when new source IPs exceed 1,000 per hour for five minutes."""
    return _evaluate_alert_rule(spark, data_dir, alerts.ANOMALOUS_IP_ACTIVITY)


def _evaluate_alert_rule(
    spark: SparkSession, data_dir: str, rule: alerts.AlertRule
) -> DataFrame:
    metric_samples = read_table(spark, data_dir, "metric_samples")
    num_tasks = metrics.estimate_task_count(
        metric_samples.filter(metrics.matches_series(rule.metric, rule.labels))
    )
    rule_samples = alerts.watched_samples(metric_samples, rule)
    return alerts.raise_alerts(
        alerts.compute_rule_values(rule_samples, rule, num_tasks), rule
    )


def event_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DASHBOARD_TIME,
    duration: timedelta = DAY,
) -> DataFrame:
    """Compute cumulative event counts by severity and threat level, and upsert the samples."""
    raw_events = read_table(spark, data_dir, "raw_events")
    counts = materialize(
        counters.build_event_counters(raw_events, TickRange(now, duration))
    )
    samples = counters.counts_to_samples(
        counts, EVENTS_TOTAL, "events_total", ("severity", "threat_level")
    )
    KeyedTable(
        spark, resolve_output_root(spark, output_dir), layouts.DERIVED_SAMPLES
    ).merge(samples)
    return counts


def build_unique_source_counter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DASHBOARD_TIME,
    duration: timedelta = DAY,
) -> DataFrame:
    """Compute the cumulative count of distinct source IPs, and upsert the samples."""
    raw_events = read_table(spark, data_dir, "raw_events")
    counts = materialize(
        counters.unique_source_ips(raw_events, TickRange(now, duration))
    )
    samples = counters.counts_to_samples(counts, UNIQUE_SOURCES, "unique_source_ips")
    KeyedTable(
        spark, resolve_output_root(spark, output_dir), layouts.DERIVED_SAMPLES
    ).merge(samples)
    return counts


def event_dashboard_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = EVENT_DASHBOARD_TIME,
    top_n: int = 10,
) -> DataFrame:
    """Upsert counters derived from events, then compute all panels and both alert rules from them.

    Returns each ``panel``'s ``reading`` per ``label`` and ``tick``, with an ``alert_state`` for
    readings covered by an alert rule.
    """
    raw_events = read_table(spark, data_dir, "raw_events")
    day_range = TickRange(now, DAY)
    table = KeyedTable(
        spark, resolve_output_root(spark, output_dir), layouts.DERIVED_SAMPLES
    )
    table.merge(_build_counter_samples(raw_events, now))
    metric_samples = table.read_during([(day_range.first, day_range.last)])
    num_tasks = metrics.estimate_task_count(metric_samples)

    def select_samples(metric: str, *extra_cols: Column) -> DataFrame:
        return metrics.series_samples(
            metric_samples.filter(metrics.matches_series(metric)),
            *extra_cols,
            tasks=num_tasks,
        )

    def build_alert_panel(panel: str, rule: alerts.AlertRule) -> DataFrame:
        labelled_samples = select_samples(
            rule.metric, metrics.label("severity").alias("label")
        )
        values = materialize(
            alerts.compute_rule_values(labelled_samples, rule, num_tasks).filter(
                F.col("tick") <= now
            )
        )
        matching_values = values.filter(
            F.col("label").eqNullSafe(rule.labels.get("severity"))
        )
        alert_states = alerts.raise_alerts(matching_values, rule).select(
            "series", "tick", "alert_state"
        )
        return values.join(alert_states, ["series", "tick"], "left").selectExpr(
            f"'{panel}' AS panel",
            "label",
            "tick",
            "alert_value AS reading",
            "alert_state",
        )

    source_ip = F.when(
        metrics.label("blank").isNull(), metrics.label("source_ip")
    ).otherwise("")
    source_samples = select_samples(EVENTS_BY_SOURCE, source_ip.alias("source_ip"))
    return union_by_name(
        build_alert_panel("event_volume", alerts.HIGH_THREAT_EVENTS),
        build_alert_panel("new_sources", alerts.ANOMALOUS_IP_ACTIVITY),
        metrics.threat_level_distribution(metric_samples, now)
        .selectExpr(
            "'threat_levels' AS panel", "threat_level AS label", "total AS reading"
        )
        .withColumn("tick", F.lit(now)),
        metrics.rank_sources(
            source_samples, TickRange(now), top_n, HOUR, num_tasks
        ).selectExpr(
            "'top_sources' AS panel",
            "source_ip AS label",
            "tick",
            "events_per_second AS reading",
        ),
    )


def _build_counter_samples(raw_events: DataFrame, now: datetime) -> DataFrame:
    """Build a day of event and unique-source counter samples, and an hour of per-source samples.

    Empty labels are treated as absent, so the ``blank`` label distinguishes an empty source IP
    from a null one.
    """
    day_range = TickRange(now, DAY)
    event_counts = counters.build_event_counters(raw_events, day_range)
    unique_source_counts = counters.unique_source_ips(raw_events, day_range)
    counts_by_source = counters.build_source_counters(raw_events, TickRange(now, HOUR))
    counts_by_source = counts_by_source.withColumn(
        "blank", F.when(F.col("source_ip") == "", "true")
    )
    return union_by_name(
        counters.counts_to_samples(
            event_counts, EVENTS_TOTAL, "events_total", ("severity", "threat_level")
        ),
        counters.counts_to_samples(
            unique_source_counts, UNIQUE_SOURCES, "unique_source_ips"
        ),
        counters.counts_to_samples(
            counts_by_source, EVENTS_BY_SOURCE, "events_total", ("source_ip", "blank")
        ),
    )
