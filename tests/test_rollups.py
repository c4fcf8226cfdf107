"""Tests for the events summary, rollups, retention and compliance reports."""

from datetime import date, timedelta

from tests.support import append_input_file, at, event, create_df, collect_sorted_tuples
from tripline.functions.times import utc
from tripline.operators.compliance import assess_controls
from tripline.plans import governance, rollups
from tripline.plans.defaults import REPORT_TIME
from tripline.sources import layouts
from tripline.sources.tables import KeyedTable, Table
from tripline.streaming.job import StreamOptions
from tripline.streaming.rollups import events_summary_stream, hourly_event_rollup_stream

SECONDS_PER_DAY = 86_400


def write(write_id, second, event_count=1, written=None, tier="hot_data"):
    return {
        "write_id": write_id,
        "written_at": at(second if written is None else written),
        "tier": tier,
        "measurement": "events",
        "point_time": at(second),
        "event_count": event_count,
    }


def test_summary_computes_weighted_mean_across_batches(spark, tmp_path):
    append_input_file(
        tmp_path,
        "raw_events",
        [event(1, 0, risk_score=10.0), event(2, 0, risk_score=20.0)],
    )
    append_input_file(
        tmp_path,
        "raw_events",
        [event(3, 0, risk_score=60.0), event(4, 0), event(5, None)],
    )
    options = StreamOptions(str(tmp_path / "out"), files_per_batch=1)
    summary_df = events_summary_stream(spark, str(tmp_path), options)
    assert collect_sorted_tuples(
        summary_df, "event_count", "unique_sources", "risk_score"
    ) == [(4, 1, 30.0)]
    rejected_df = Table(spark, options.output_dir, layouts.REJECTED_EVENTS).read()
    assert collect_sorted_tuples(rejected_df, "event_id") == [(5,)]


def test_rebuild_includes_late_events_only_for_target_month(spark, tmp_path):
    december = -10 * SECONDS_PER_DAY
    january = -4 * SECONDS_PER_DAY
    on_time = {"ingested_at": utc(2025, 1, 1)}
    rows = [event(1, december, **on_time), event(2, january, **on_time)]
    rows += [
        event(3, december, ingested_at=at(0)),
        event(4, january, ingested_at=at(0)),
    ]
    append_input_file(tmp_path, "raw_events", rows)
    for _ in range(2):
        stored_df = rollups.rebuild_events_summary(
            spark, str(tmp_path), str(tmp_path), "2024-12"
        )
    assert collect_sorted_tuples(stored_df, "event_date", "event_count") == [
        (date(2024, 12, 26), 2),
        (date(2025, 1, 1), 1),
    ]


def test_summary_stream_resumes_after_table_rebuild(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    append_input_file(tmp_path, "raw_events", [event(1, 0)])
    events_summary_stream(spark, str(tmp_path), options)
    rollups.rebuild_events_summary(spark, str(tmp_path), options.output_dir, "2025-01")
    append_input_file(tmp_path, "raw_events", [event(2, 0)])
    assert collect_sorted_tuples(
        events_summary_stream(spark, str(tmp_path), options), "event_count"
    ) == [(2,)]


def test_upsert_can_lower_maximum_and_remove_hourly_row(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    first_batch = [write(2, 0, 9), write(3, 3599, 3), write(4, 3600, 5)]
    for batch in (
        first_batch,
        [write(5, 0, 1), write(1, 3599, 99), write(6, 3600, None)],
    ):
        append_input_file(tmp_path, "measurement_points", batch)
        hourly_df = hourly_event_rollup_stream(spark, str(tmp_path), options)
    assert collect_sorted_tuples(hourly_df) == [(at(0), None, None, 2.0, 3)]


def test_upsert_keeps_highest_write_id_regardless_of_load_order(spark, tmp_path):
    append_input_file(
        tmp_path,
        "measurement_points",
        [write(2, 0, None, written=-9 * SECONDS_PER_DAY), write(1, 0, 7)],
    )
    assert collect_sorted_tuples(
        rollups.upsert_points(spark, str(tmp_path)), "write_id", "event_count"
    ) == [(2, None)]


def test_rerun_with_late_events_corrects_derived_points(spark, tmp_path):
    first_event = event(1, 0, severity="high", risk_score=10.0)
    for batch in (
        [first_event],
        [first_event, event(2, 59, severity="high"), event(3, None)],
    ):
        append_input_file(tmp_path, "raw_events", batch)
        stored_df = rollups.derive_event_points(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_tuples(
        stored_df, "measurement", "event_count", "threat_count", "risk_score"
    ) == [
        ("events", 2, None, None),
        ("threats", None, 2, 10.0),
    ]


def test_repair_inserts_updates_and_deletes_rollup_rows(spark, tmp_path):
    rows = [write(1, 0, 1), write(2, 3600, 2), write(3, 10_800, 4)]
    rows += [
        write(4, 0, 5, written=3600),
        write(5, 3600, None, SECONDS_PER_DAY),
        write(6, 7200, 3, SECONDS_PER_DAY),
    ]
    append_input_file(tmp_path, "measurement_points", rows)
    for _ in range(2):
        report_df = rollups.repair_stale_rollups(spark, str(tmp_path), str(tmp_path))
        assert collect_sorted_tuples(report_df, "hour_start", "old_max", "new_max") == [
            (at(0), 1, 5),
            (at(3600), 2, None),
            (at(7200), None, 3),
        ]
        assert (
            spark.read.parquet(str(tmp_path / layouts.HOURLY_EVENTS.name)).count() == 6
        )
    stored_df = KeyedTable(spark, str(tmp_path), layouts.HOURLY_EVENTS).read()
    assert dict(collect_sorted_tuples(stored_df, "period_start", "max_events")) == {
        at(0): 5,
        at(7200): 3,
        at(10_800): 4,
    }


def test_retention_expires_partial_day_and_keeps_rows_at_cutoff(spark, tmp_path):
    cutoff = 3600 - 90 * SECONDS_PER_DAY
    rows = [
        write(n, second)
        for n, second in enumerate(
            [cutoff - SECONDS_PER_DAY, cutoff - 1, cutoff, SECONDS_PER_DAY]
        )
    ]
    append_input_file(
        tmp_path,
        "measurement_points",
        [*rows, write(9, cutoff - SECONDS_PER_DAY, tier="other/tier")],
    )
    for _ in range(2):
        report_df = governance.apply_retention_policy(
            spark, str(tmp_path), str(tmp_path / "out"), at(3600)
        )

    cutoff_date = at(cutoff).date()
    assert collect_sorted_tuples(report_df.drop("measurement")) == [
        ("hot_data", cutoff_date - timedelta(days=1), 0, 1, None),
        ("hot_data", cutoff_date, 1, 1, at(cutoff)),
        ("hot_data", at(SECONDS_PER_DAY).date(), 1, 0, at(SECONDS_PER_DAY)),
        (
            "other/tier",
            cutoff_date - timedelta(days=1),
            1,
            0,
            at(cutoff - SECONDS_PER_DAY),
        ),
    ]
    on_disk_df = spark.read.parquet(str(tmp_path / "out" / "tiered_writes"))
    assert collect_sorted_tuples(on_disk_df, "write_id") == [(2,), (3,), (9,)]


def test_later_retention_run_expires_stored_writes_and_logs_paths(
    spark, tmp_path, caplog
):
    append_input_file(
        tmp_path, "measurement_points", [write(1, 0), write(2, 2 * SECONDS_PER_DAY)]
    )
    for days in (0, 91):
        report_df = governance.apply_retention_policy(
            spark, str(tmp_path), str(tmp_path), at(days * SECONDS_PER_DAY)
        )
    assert collect_sorted_tuples(report_df, "point_date", "kept", "expired") == [
        (at(0).date(), 0, 1),
        (at(2 * SECONDS_PER_DAY).date(), 1, 0),
    ]
    assert collect_sorted_tuples(
        Table(spark, str(tmp_path), layouts.TIERED_WRITES).read(), "write_id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "tiered_writes")), "write_id"
    ) == [(1,), (2,)]
    assert "load=1/tier=hot_data/point_date=2025-01-05" in caplog.text


def test_retention_keeps_rollups_of_expired_points_and_is_idempotent(spark, tmp_path):
    cutoff = 1800 - 90 * SECONDS_PER_DAY
    output_dir = tmp_path / "out"
    rows = [
        write(1, cutoff - 1, 4),
        write(2, cutoff, 2),
        write(3, -366 * SECONDS_PER_DAY),
    ]
    rows += [
        write(4, -366 * SECONDS_PER_DAY, tier="warm_data"),
        write(5, -366 * SECONDS_PER_DAY, tier="cold_data"),
    ]
    append_input_file(tmp_path, "measurement_points", [*rows, write(6, 0, 7)])
    append_input_file(tmp_path, "raw_events", [event(1, 0)] * 2)
    for _ in range(2):
        retained_df = rollups.rollup_retention_end_to_end(
            spark, str(tmp_path), str(output_dir), at(1800)
        )
        assert collect_sorted_tuples(
            retained_df, "period_start", "mean_events", "max_events", "points_left"
        ) == [
            (at(-90 * SECONDS_PER_DAY), 3.0, 4, 1),
            (at(0), 4.0, 7, 2),
        ]
        stored_df = KeyedTable(spark, str(output_dir), layouts.POINTS).read()
        assert collect_sorted_tuples(stored_df, "tier", "event_count") == [
            ("cold_data", 1),
            ("hot_data", 1),
            ("hot_data", 2),
            ("hot_data", 7),
        ]
        on_disk_df = spark.read.parquet(str(output_dir / "points")).filter(
            "collector IS NULL"
        )
        assert set(collect_sorted_tuples(on_disk_df, "write_id")) == {(2,), (5,), (6,)}


def test_new_compliance_report_preserves_previous_months(spark, tmp_path):
    append_input_file(
        tmp_path,
        "raw_events",
        [event(1, 0), event(2, 40 * SECONDS_PER_DAY), event(3, 70 * SECONDS_PER_DAY)],
    )
    append_input_file(
        tmp_path, "measurement_points", [write(1, -50 * SECONDS_PER_DAY, written=0)]
    )
    append_input_file(tmp_path, "graph_nodes", [(1, at(0), "Asset", "a", None)])

    def run_report(*as_of):
        stored_df = governance.build_compliance_report(
            spark, str(tmp_path), str(tmp_path), utc(*as_of)
        )
        return collect_sorted_tuples(
            stored_df, "month", "control", "checked", "exceptions"
        )

    january_rows = run_report(2025, 2, 1)
    assert {row[0] for row in january_rows} == {"2025-01"}
    assert ("2025-01", "retention_respected", 1, 0) in january_rows
    for _ in range(2):
        all_rows = run_report(2025, 3, 1)
        assert (
            all_rows[: len(january_rows)] == january_rows
            and all_rows[-1][0] == "2025-02"
        )
        inventory_months = [
            row[0] for row in all_rows if row[1] == "asset_record_complete"
        ]
        assert inventory_months == ["2025-01", "2025-02"]


def test_each_control_counts_only_applicable_records(spark):
    events = [
        event(1, 0, severity="high", verdict=1, destination_ip="10.0.0.1"),
        event(
            2,
            0,
            "bad",
            severity="high",
            ingested_at=at(3601),
            destination_ip="10.0.0.2",
        ),
        event(3, None),
    ]
    props = [("hostname", "web1"), ("address", "10.0.0.1")]
    findings_df = assess_controls(
        create_df(spark, "raw_events", events * 2),
        create_df(
            spark, "measurement_points", [write(1, 0), write(2, 0, tier="other")]
        ),
        create_df(spark, "graph_nodes", [(1, at(0), "Asset", "a", props)]),
        as_of=at(SECONDS_PER_DAY),
    )
    assert collect_sorted_tuples(
        findings_df, "control", "checked", "exceptions", "passed"
    ) == [
        ("asset_record_complete", 1, 1, False),
        ("clock_integrity", 3, 1, False),
        ("inventory_coverage", 2, 1, False),
        ("retention_respected", 1, 0, True),
        ("severe_event_review", 2, 1, False),
        ("source_attribution", 3, 1, False),
        ("timely_logging", 2, 1, False),
    ]


def test_stored_compliance_reports_cover_every_event(spark, sample_dir):
    reports_df = governance.build_compliance_report(spark, sample_dir).filter(
        "control = 'clock_integrity'"
    )
    events_df = spark.read.parquet(f"{sample_dir}/raw_events.parquet")
    events_df = (
        events_df.filter(events_df.ingested_at < REPORT_TIME)
        .select("event_id")
        .distinct()
    )
    assert (
        sum(checked for (checked,) in collect_sorted_tuples(reports_df, "checked"))
        == events_df.count()
    )
