"""Alert rules that fire when a counter's increase stays above a threshold for a set duration."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import to_micros
from tripline.operators import metrics


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a series' increase over ``span`` exceeds ``threshold`` for ``hold``.

    If ``per_second`` is set, the increase is divided by the span to give a rate. ``unit`` is
    appended to the value in the alert description.
    """

    name: str
    metric: str
    span: timedelta
    threshold: float
    hold: timedelta
    severity: str
    summary: str
    unit: str
    per_second: bool = False
    labels: Mapping[str, str] = field(default_factory=dict)


# The two standard rules. Alert receivers depend on these exact strings.
HIGH_THREAT_EVENTS = AlertRule(
    name="HighThreatEvents",
    metric=metrics.EVENTS_TOTAL,
    labels={"severity": "critical"},
    span=timedelta(minutes=5),
    per_second=True,
    threshold=10,
    hold=timedelta(minutes=2),
    severity="critical",
    summary="High volume of critical security events",
    unit="critical events/sec (5m)",
)
ANOMALOUS_IP_ACTIVITY = AlertRule(
    name="AnomalousIPActivity",
    metric=metrics.UNIQUE_SOURCES,
    span=timedelta(hours=1),
    threshold=1000,
    hold=timedelta(minutes=5),
    severity="warning",
    summary="Unusual IP activity detected",
    unit="unique source IPs in the last hour",
)
STANDARD_RULES = (HIGH_THREAT_EVENTS, ANOMALOUS_IP_ACTIVITY)


def watched_samples(df: DataFrame, rule: AlertRule) -> DataFrame:
    """Return samples for the series that match the rule's metric and labels."""
    return metrics.series_samples(
        df.filter(metrics.matches_series(rule.metric, rule.labels))
    )


def compute_rule_values(
    samples: DataFrame, rule: AlertRule, tasks: int | None = None
) -> DataFrame:
    """Compute the rule's ``alert_value`` for each series and tick."""
    value = F.col("increase") / (rule.span.total_seconds() if rule.per_second else 1)
    increases = metrics.counter_increase(samples, rule.span, tasks=tasks)
    return increases.withColumn("alert_value", value)


def compute_alert_states(
    values: DataFrame, threshold: float, hold: timedelta
) -> DataFrame:
    """Return ticks whose ``alert_value`` exceeds the threshold, marked ``pending`` or ``firing``.

    ``active_at`` is the first tick in the series' run of consecutive breaches. Values are rounded
    to six decimals so that floating-point error cannot trigger an alert. Assumes at most one row
    per series and tick.
    """
    series_window = Window.partitionBy("series").orderBy("tick")
    is_consecutive = F.lag("tick").over(series_window) == F.col("tick") - metrics.STEP
    hold_elapsed = F.unix_micros("tick") - F.unix_micros("active_at") >= to_micros(hold)
    return (
        values.filter(F.round("alert_value", 6) > threshold)
        .withColumn("active_at", F.when(is_consecutive, None).otherwise(F.col("tick")))
        .withColumn("active_at", F.max("active_at").over(series_window))
        .withColumn("alert_state", F.when(hold_elapsed, "firing").otherwise("pending"))
    )


def raise_alerts(values: DataFrame, rule: AlertRule) -> DataFrame:
    """Emit an alert for each series and tick of ``compute_rule_values`` above the threshold."""
    description = F.format_string(
        "%.6f %s", F.round("alert_value", 6), F.lit(rule.unit)
    )
    return compute_alert_states(values, rule.threshold, rule.hold).select(
        "series",
        "tick",
        F.lit(rule.name).alias("alert_name"),
        F.lit(rule.severity).alias("alert_severity"),
        "alert_value",
        "alert_state",
        "active_at",
        F.lit(rule.summary).alias("summary"),
        description.alias("description"),
    )


def build_alert_episodes(alerts: DataFrame) -> DataFrame:
    """Aggregate consecutive alerts into episodes with firing time, resolution time and peak."""
    return alerts.groupBy(
        "alert_name", "series", "active_at", "alert_severity", "summary"
    ).agg(
        F.min(F.when(F.col("alert_state") == "firing", F.col("tick"))).alias(
            "fired_at"
        ),
        (F.max("tick") + metrics.STEP).alias("resolved_at"),
        F.max("alert_value").alias("peak_value"),
    )
