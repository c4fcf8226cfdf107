"""Tests for counter functions and alert rules."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_input_file,
    assert_same_rows,
    at,
    event,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripline.operators import alerts, metrics
from tripline.plans import dashboard
from tripline.session import settings
from tripline.sources import layouts
from tripline.sources.tables import Table
from tripline.streaming.job import StreamOptions
from tripline.streaming.monitoring import alert_rules_stream


def create_samples_df(spark, series):
    rows = [
        (name, at(t), float(v))
        for name, points in series.items()
        for t, v in points.items()
    ]
    return create_df(spark, "series string, sampled_at timestamp, reading double", rows)


def make_irregular_series():
    """Generate counters with resets, gaps, negative values and tick-aligned and unaligned times."""
    rng, series = random.Random(4), {}
    for name in "abcdef":
        second, reading, series[name] = -500, rng.choice([0, -5, 1000]), {}
        for _ in range(80):
            second += rng.choice([0.5, 4, 15, 15, 15, 16.5, 60, 400])
            reading = rng.choice([reading, reading + 9, reading + 30, reading + 30, 2])
            series[name][second] = reading
    return series


def reference_increase(points, tick, window_seconds):
    (first_at, first_value), (last_at, last_value) = points[0], points[-1]
    delta = (
        last_value
        - first_value
        + sum(a for (_, a), (_, b) in pairwise(points) if b < a)
    )
    span = last_at - first_at
    num_intervals = len(points) - 1
    start_extrapolation, end_extrapolation = (
        span / num_intervals / 2 if gap * num_intervals * 10 >= span * 11 else gap
        for gap in (first_at - (tick - window_seconds), tick - last_at)
    )
    if delta > 0 and first_value >= 0:
        start_extrapolation = min(start_extrapolation, span * first_value / delta)
    return delta * (span + start_extrapolation + end_extrapolation) / span


def iter_lookback_windows(series, window_seconds):
    for name, points in series.items():
        for tick in range(-600, 12_000, 15):
            yield name, tick, [
                (t, v) for t, v in points.items() if tick - window_seconds < t <= tick
            ]


@pytest.mark.parametrize("length", [10, 100, 300])
def test_increase_matches_reference_implementation(spark, length):
    series = make_irregular_series()
    expected = [
        {
            "series": name,
            "tick": at(tick),
            "sample_count": len(points),
            "increase": reference_increase(points, tick, length),
        }
        for name, tick, points in iter_lookback_windows(series, length)
        if len(points) >= 2
    ]
    result_df = metrics.counter_increase(
        create_samples_df(spark, series), timedelta(seconds=length)
    )
    assert_same_rows(result_df, expected)


def test_increase_matches_known_values(spark):
    series = {
        "from zero": {15: 0, 30: 30, 45: 60, 60: 90},
        "lone": {60: 1},
        "new": {45: 100, 60: 130},
        "reset": {15: 100, 30: 130, 45: 10, 60: 40},
        "steady": {15: 100, 30: 130, 45: 160, 60: 190},
    }
    lookback = timedelta(minutes=1)
    result_df = metrics.counter_increase(
        create_samples_df(spark, series), lookback, metrics.TickRange(at(60))
    )
    expected = {"from zero": 90, "new": 45, "reset": 280 / 3, "steady": 120}
    assert dict(
        collect_sorted_tuples(result_df, "series", "increase")
    ) == pytest.approx(expected)


def test_large_input_uses_more_partitions_than_session_setting(spark):
    input_df = spark.range(450_000).selectExpr(
        "'up' AS metric",
        "map('host', string(id % 1000)) AS label_set",
        "timestamp_seconds(id DIV 1000 * 15) AS sampled_at",
        "double(id DIV 1000 + 10) AS reading",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        samples_df = metrics.series_samples(input_df)
        increases_df = metrics.counter_increase(
            samples_df, timedelta(seconds=30)
        ).filter("increase = 2")
        for result_df, expected_count in (
            (samples_df, 450_000),
            (increases_df, 449_000),
        ):
            counts_df = result_df.groupBy(F.spark_partition_id()).count()
            rows_per_task = [count for _, count in counts_df.collect()]
            assert (
                sum(rows_per_task) == expected_count and max(rows_per_task) <= 200_000
            )


def test_instant_values_use_latest_sample_in_five_minute_lookback(spark):
    series = make_irregular_series()
    assert collect_sorted_tuples(
        metrics.instant_values(create_samples_df(spark, series))
    ) == [
        (name, at(tick), at(points[-1][0]), points[-1][1])
        for name, tick, points in iter_lookback_windows(series, 300)
        if points
    ]


def test_series_key_ignores_label_order_and_empty_labels(spark):
    label_sets = [
        [("a1", "y"), ("a", "x")],
        [("a", "x"), ("b", ""), ("c", None), ("a1", "y")],
        [],
    ]
    rows = [
        ("up", labels, at(0), at(0), float(i)) for i, labels in enumerate(label_sets)
    ]
    samples_df = metrics.series_samples(create_df(spark, "metric_samples", rows))
    assert collect_sorted_tuples(samples_df, "series", "reading") == [
        ("up{a=x,a1=y}", 1.0),
        ("up{}", 2.0),
    ]


def test_alert_fires_after_pending_period_and_resets_on_interruption(spark):
    values = {0: 11, 15: 11, 30: 11, 45: 10.0000001, 60: 11, 90: 11}
    rows = [("a", at(second), float(value)) for second, value in values.items()]
    values_df = create_df(
        spark, "series string, tick timestamp, alert_value double", rows
    )
    states_df = alerts.compute_alert_states(values_df, 10, timedelta(seconds=30))
    assert collect_sorted_tuples(states_df, "tick", "alert_state", "active_at") == [
        (at(0), "pending", at(0)),
        (at(15), "pending", at(0)),
        (at(30), "firing", at(0)),
        (at(60), "pending", at(60)),
        (at(90), "pending", at(90)),
    ]


def test_late_sample_retracts_alert_episode(spark, tmp_path):
    rule = replace(
        alerts.ANOMALOUS_IP_ACTIVITY, span=timedelta(seconds=30), threshold=50
    )
    options = StreamOptions(str(tmp_path / "out"))

    def ingest_and_collect_episodes(points):
        append_input_file(
            tmp_path,
            "metric_samples",
            [(rule.metric, [], at(t), at(t), v) for t, v in points],
        )
        history_df = alert_rules_stream(spark, str(tmp_path), options, [rule])
        return collect_sorted_tuples(
            history_df, "active_at", "fired_at", "resolved_at", "peak_value"
        )

    assert ingest_and_collect_episodes([(15, 100.0), (30, 200.0)]) == [
        (at(30), None, at(45), 200.0)
    ]
    assert ingest_and_collect_episodes([(15, 199.0), (30, float("nan"))]) == []


def test_derived_counters_include_full_history_and_populate_panels(spark, tmp_path):
    rows = [
        event(1, -9e6, "a"),
        event(2, 15, "b"),
        event(2, 15, "b"),
        event(3, 16, "a"),
    ]
    rows += [event(4, 9e6, "c", severity="HIGH"), event(5, None, "d", severity="low")]
    append_input_file(tmp_path, "raw_events", rows)
    args = (spark, str(tmp_path), str(tmp_path / "out"), at(30), timedelta(seconds=30))

    assert collect_sorted_tuples(dashboard.event_counters(*args)) == [
        ("high", at(15), "high", 0),
        ("high", at(30), "high", 0),
        ("unknown", at(15), "low", 1),
        ("unknown", at(30), "low", 3),
    ]
    assert collect_sorted_tuples(dashboard.build_unique_source_counter(*args)) == [
        (at(15), 1, 0),
        (at(30), 2, 1),
    ]
    dashboard.event_counters(*args)
    dashboard.build_unique_source_counter(*args)
    stored_df = Table(spark, str(tmp_path / "out"), layouts.DERIVED_SAMPLES).read()
    assert stored_df.count() == 6
    assert collect_sorted_tuples(
        metrics.threat_level_distribution(stored_df, at(30))
    ) == [("high", 0, 1), ("low", 3, 1)]


def test_panel_pushes_down_metric_and_time_filters(spark, sample_dir):
    plan = get_physical_plan(dashboard.panel_top_sources(spark, sample_dir))
    assert (
        "EqualTo(metric,security_events_total)" in plan
        and "GreaterThan(sampled_at," in plan
    )
    assert "WindowGroupLimit" in plan
