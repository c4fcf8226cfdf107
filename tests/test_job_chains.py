"""Integration tests for jobs that consume other jobs' output. All log lines are synthetic."""

import gzip
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_input_file,
    at,
    event,
    line,
    message,
    collect_sorted_tuples,
)
from tripline import topics
from tripline.plans import dashboard, rollups
from tripline.plans.correlation import burst_backfill
from tripline.plans.documents import search_indexes
from tripline.plans.fleet import publish_fleet_health_reports
from tripline.sources import layouts
from tripline.sources.tables import Table
from tripline.sources.topic_tables import TopicTable
from tripline.streaming import indexing
from tripline.streaming.ingest import honeypot_ingest_stream
from tripline.streaming.job import StreamOptions
from tripline.streaming.rollups import (
    daily_threat_rollup_stream,
    events_summary_stream,
    hourly_event_rollup_stream,
)
from tripline.streaming.triage import triage_agent_stream

SECONDS_PER_DAY = 86_400


def write_log_file(root, feed, name, *lines):
    partition_dir = root / f"feed={feed}" / "log_date=2025-01-05"
    partition_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{entry if isinstance(entry, str) else json.dumps(entry)}\n" for entry in lines
    )
    data = text.encode()
    (partition_dir / name).write_bytes(
        gzip.compress(data) if name.endswith(".gz") else data
    )
    return partition_dir / name


def test_log_lines_are_searchable_after_indexing(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "out")
    append_input_file(tmp_path, "geo_ranges", [(1, 9, "NL", "Delft", 52.0, 4.4)])
    dropper = {
        "timestamp": at(60).isoformat(),
        "src_ip": "0.0.0.5",
        "input": "wget x; chmod +x x",
    }

    def run_indexer():
        indexing.index_log_files(
            spark, str(log_dir), str(tmp_path), StreamOptions(output_dir)
        )

    write_log_file(
        log_dir,
        "cowrie",
        "cowrie.json",
        dropper,
        dropper,
        "{cut",
        {"src_ip": "999.1.1.1"},
    )
    run_indexer()
    lines = [
        {"timestamp": "soon", "raw_log": "wget"},
        {"timestamp": None, "source_port": 22.0},
    ]
    old_file = write_log_file(
        log_dir,
        "dionaea",
        "dionaea.json.9.gz",
        *lines,
        {"timestamp": at(5).isoformat()},
    )
    os.utime(old_file, (0, time.time() - 30 * SECONDS_PER_DAY))
    run_indexer()
    run_indexer()

    columns = ("index_name", "event_time", "latitude", "term_hits")
    assert (
        collect_sorted_tuples(
            search_indexes(spark, output_dir, "honeypot-*", ["WGET", "chmod"]), *columns
        )
        == [("honeypot-cowrie-2025.01", at(60), 52.0, 2)] * 2
    )
    assert collect_sorted_tuples(
        search_indexes(spark, output_dir, "*-dionaea-*"), "event_time", "raw_log"
    ) == [
        (at(0), "wget"),
        (at(5), None),
    ]
    assert collect_sorted_tuples(
        Table(spark, output_dir, layouts.REJECTED_LINES).read(), "line_text"
    ) == [("{cut",)]
    reject_reasons = collect_sorted_tuples(
        Table(spark, output_dir, layouts.REJECTED_MESSAGES).read(), "reject_reason"
    )
    assert reject_reasons == [("bad_source_ip",), ("bad_source_port",)]


def test_large_gzip_file_is_published_and_indexed_by_multiple_tasks(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "out")
    lines = [{"timestamp": at(0).isoformat(), "padding": "x" * 20_000}] * 2000
    write_log_file(log_dir, "dionaea", "dionaea.json.1.gz", *lines, "{cut")
    indexed_df = indexing.index_log_files(
        spark, str(log_dir), options=StreamOptions(output_dir)
    )

    for stored_df in (TopicTable(spark, output_dir, topics.DIONAEA).read(), indexed_df):
        rows_per_task = [
            count
            for _, count in stored_df.groupBy(F.input_file_name()).count().collect()
        ]
        assert sum(rows_per_task) == 2000 and max(rows_per_task) < 1000
    assert indexed_df.select("partition_no", "msg_offset").distinct().count() == 2000
    assert collect_sorted_tuples(
        Table(spark, output_dir, layouts.REJECTED_LINES).read(), "line_text"
    ) == [("{cut",)]


def test_highly_compressible_messages_are_indexed_by_multiple_tasks(spark, tmp_path):
    payload = {"padding": "x" * 20_000}
    output_dir = str(tmp_path / "out")
    append_input_file(
        tmp_path,
        "topic_messages",
        [message(n, topics.DIONAEA, payload) for n in range(2000)],
    )
    indexing.topic_indexer_stream(spark, str(tmp_path), StreamOptions(output_dir))

    indexed_df = Table(spark, output_dir, layouts.INDEXES).read()
    rows_per_task = [
        count for _, count in indexed_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 1000


def test_published_events_propagate_to_summary_and_backfill(spark, tmp_path):
    published_dir, unified_dir, summary_dir = (
        str(tmp_path / name) for name in ("a", "b", "c")
    )
    for line_ids in (range(6), range(6, 11)):
        append_input_file(
            tmp_path,
            "log_lines",
            [line(line_id, {"src_ip": "1.1.1.1"}) for line_id in line_ids],
        )
        honeypot_ingest_stream(spark, str(tmp_path), StreamOptions(published_dir))
        indexing.unified_event_load_stream(
            spark, published_dir, StreamOptions(unified_dir)
        )
        summary_df = events_summary_stream(
            spark, unified_dir, StreamOptions(summary_dir)
        )
    assert collect_sorted_tuples(summary_df, "source_type", "event_count") == [
        ("honeypot", 11)
    ]
    assert collect_sorted_tuples(
        burst_backfill(spark, unified_dir), "source_ip", "event_count"
    ) == [("1.1.1.1", 11)]


def test_event_ids_are_unique_and_deterministic(spark, tmp_path):
    positions = [("siem-splunk", 0, 1), ("siem-splunk", 1, 0), ("siem-qradar", 0, 1)]
    positions += [("siem-splunk", 0, 2**44), ("siem-splunk", -1, 2**63 - 1)]
    rows = [
        message(offset, topic, {}, partition_no=partition)
        for topic, partition, offset in positions
    ]
    runs = []
    for name, batch in (("a", rows), ("b", rows[::-1] * 2)):
        append_input_file(tmp_path / name, "topic_messages", batch)
        output_dir = str(tmp_path / name / "out")
        indexing.topic_summary_end_to_end(
            spark, str(tmp_path / name), StreamOptions(output_dir)
        )
        stored_df = Table(spark, output_dir, layouts.UNIFIED_EVENTS).read()
        runs.append(
            collect_sorted_tuples(
                stored_df, "event_id", "topic", "partition_no", "msg_offset"
            )
        )
    assert runs[0] == runs[1] and len({row[0] for row in runs[0]}) == len(positions)


def test_triage_agent_consumes_fleet_health_reports(spark, tmp_path):
    timestamps = {"taken_at": at(0), "received_at": at(1)}
    append_input_file(
        tmp_path,
        "host_snapshots",
        [{"snapshot_id": 7, "host_name": "web1", **timestamps}],
    )
    publish_fleet_health_reports(spark, str(tmp_path), str(tmp_path / "out"))
    verdicts_df = triage_agent_stream(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(verdicts_df, "topic", "threat_level") == [
        ("enriched-events", "low")
    ]


def test_derived_points_and_downward_corrections_propagate_to_both_rollups(
    spark, tmp_path
):
    derived_dir, hourly_dir, daily_dir = (
        str(tmp_path / name) for name in ("derived", "hourly", "daily")
    )
    scored_events = [
        event(event_id, 0, severity="medium", risk_score=30.0) for event_id in range(3)
    ]
    results = []
    for name, rows in (
        ("first", [*scored_events, event(3, 1)]),
        ("second", scored_events[:1]),
    ):
        append_input_file(tmp_path / name, "raw_events", rows)
        rollups.derive_event_points(spark, str(tmp_path / name), derived_dir)
        hours = hourly_event_rollup_stream(
            spark, derived_dir, StreamOptions(hourly_dir)
        )
        days = daily_threat_rollup_stream(spark, derived_dir, StreamOptions(daily_dir))
        results.append(
            (
                collect_sorted_tuples(hours, "severity", "max_events"),
                collect_sorted_tuples(days, "total_threats"),
            )
        )
    assert results == [([(None, 1), ("medium", 3)], [(3,)]), ([("medium", 1)], [(1,)])]

    for days, expected_remaining in ((89, [(1,)]), (91, [(0,)]), (366, [])):
        rows = rollups.expire_time_series(spark, hourly_dir, at(days * SECONDS_PER_DAY))
        assert collect_sorted_tuples(rows, "points_left") == expected_remaining


def test_dashboard_is_computed_from_stored_counters(spark, tmp_path):
    """Three sources emit at a constant rate for two hours; 1,001 new ones appear near the end."""
    source_specs = [("flood", "critical", 180), ("", "low", 2), (None, "low", 1)]
    rows = [
        (second, source, severity)
        for second in range(0, 7200, 15)
        for source, severity, events_per_tick in source_specs
        for _ in range(events_per_tick)
    ]
    rows += [(7000, f"new{i}", "info") for i in range(1001)]
    events = [
        event(n, second, source, severity=s)
        for n, (second, source, s) in enumerate(rows)
    ]
    append_input_file(tmp_path, "raw_events", events + events[:50])
    output_dir = tmp_path / "out"

    def run_dashboard():
        result_df = dashboard.event_dashboard_end_to_end(
            spark, str(tmp_path), str(output_dir), at(7200), 4
        )
        panel_values = {row[:3]: row[3:] for row in collect_sorted_tuples(result_df)}
        return (
            panel_values,
            spark.read.parquet(str(output_dir / "metric_samples")).count(),
        )

    panel_values, sample_count = run_dashboard()
    assert run_dashboard() == (panel_values, sample_count)
    latest_values = {
        key[:2]: row for key, row in panel_values.items() if key[2] == at(7200)
    }
    assert latest_values == {
        ("event_volume", "critical"): (pytest.approx(12), "firing"),
        ("event_volume", "low"): (pytest.approx(3 / 15), None),
        ("event_volume", "info"): (pytest.approx(1001 / 300), None),
        ("new_sources", None): (pytest.approx(1001 + 2), "pending"),
        ("threat_levels", "high"): (86_400, None),
        ("threat_levels", "low"): (1440 + 1001, None),
        ("top_sources", "flood"): (pytest.approx(12), None),
        ("top_sources", ""): (pytest.approx(2 / 15), None),
        ("top_sources", None): (pytest.approx(1 / 15), None),
        ("top_sources", "new0"): (pytest.approx(1 / 3600), None),
    }
    assert len(panel_values) == 4 * 5759 + 6
    threat_levels_df = dashboard.panel_threat_levels(spark, str(output_dir), at(7200))
    assert collect_sorted_tuples(threat_levels_df) == [
        ("high", 86_400, 1),
        ("low", 2441, 2),
    ]
