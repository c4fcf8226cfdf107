"""Tests for service health checks, outage detection and status transitions."""

import json

from tests.support import append_input_file, at, create_df, collect_sorted_tuples
from tripline.operators import health
from tripline.plans.fleet import publish_fleet_health_reports
from tripline.sources.topic_tables import TopicTable
from tripline.streaming.job import StreamOptions
from tripline.streaming.monitoring import health_transitions_stream

SERVICES = [health.Service("queue", 9092, "broker")]


def snapshot(snapshot_id, second=0, **overrides):
    healthy_defaults = {
        "snapshot_id": snapshot_id,
        "host_name": "web1",
        "taken_at": at(second),
        "received_at": at(second),
        "probes": [None, (9092, False), (9092, True)],
        "processes": [None, (None, None), ("java", [None, "broker.Main"])],
    }
    return healthy_defaults | overrides


def compute_host_health(spark, rows):
    return health.with_host_health(
        health.with_service_health(create_df(spark, "host_snapshots", rows), SERVICES)
    )


def test_overall_status_prioritizes_resource_usage_over_service_health(spark):
    rows = [
        snapshot(1, cpu_percent=90.0, memory_percent=90.0, disk_percent=100.0),
        snapshot(2, processes=[("Broker", ["bro", "ker"])]),
        snapshot(3, probes=[(9092, None), (None, True)], cpu_percent=90.1),
        snapshot(4, probes=None, processes=None),
        snapshot(5, memory_percent=91.0),
    ]
    columns = ("snapshot_id", "closed_ports", "missing_processes", "overall_status")
    assert collect_sorted_tuples(compute_host_health(spark, rows), *columns) == [
        (1, [], [], "healthy"),
        (2, [], ["queue"], "degraded"),
        (3, ["queue"], [], "critical"),
        (4, ["queue"], ["queue"], "degraded"),
        (5, [], [], "critical"),
    ]


def test_health_report_publishing_is_idempotent(spark, tmp_path):
    non_finite_snapshot = snapshot(
        1, cpu_percent=float("nan"), load_average=[0.5, float("inf")]
    )
    append_input_file(
        tmp_path, "host_snapshots", [non_finite_snapshot, non_finite_snapshot]
    )
    for _ in range(2):
        publish_fleet_health_reports(spark, str(tmp_path), str(tmp_path), SERVICES)
    [(body,)] = collect_sorted_tuples(
        TopicTable(spark, str(tmp_path), "enriched-events").read(), "msg_value"
    )
    report = json.loads(body)
    assert report["overall_status"] == "healthy" and report["system"][
        "load_average"
    ] == [0.5, None]
    assert report["services"]["queue"] == {
        "port_open": True,
        "process_running": True,
        "healthy": True,
    }


def test_outages_span_snapshot_gaps_and_can_remain_open(spark):
    probe_results = [
        (0, False),
        (90_000, False),
        (90_000.5, True),
        (90_016, False),
        (99_000, False),
    ]
    rows = [
        snapshot(n, second, probes=[(9092, is_up)])
        for n, (second, is_up) in enumerate(probe_results)
    ]
    assert collect_sorted_tuples(
        health.find_outages(compute_host_health(spark, rows * 2))
    ) == [
        (0, "queue", "web1", at(0), at(90_000.5), 2, 90_000.5),
        (3, "queue", "web1", at(90_016), None, 2, None),
    ]


def test_late_snapshot_backdates_status_transition(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    first_batch = [snapshot(1, 0), snapshot(2, 16), snapshot(4, 48, cpu_percent=99.0)]
    for batch in (first_batch, [snapshot(3, 32, cpu_percent=99.0)]):
        append_input_file(tmp_path, "host_snapshots", batch)
        transitions_df = health_transitions_stream(
            spark, str(tmp_path), options, SERVICES
        )
    assert collect_sorted_tuples(
        transitions_df, "snapshot_id", "old_status", "new_status"
    ) == [
        (1, None, "healthy"),
        (3, "healthy", "critical"),
    ]
