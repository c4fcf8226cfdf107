"""Tests for burst detection and correlation of honeypot events with later firewall connections."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    append_input_file,
    assert_same_rows,
    at,
    event,
    create_df,
    message,
    run_sql,
    collect_sorted_tuples,
)
from tripline.operators.bursts import correlate_bursts, find_sliding_peaks
from tripline.sources import layouts
from tripline.sources.tables import Table
from tripline.sql_definitions import build_job_sql
from tripline.streaming import correlation
from tripline.streaming.job import StreamJob, StreamOptions


def make_hit_message(offset, second, topic="honeypot-cowrie", **fields):
    body = {"timestamp": at(second).isoformat(), "source_ip": "a", **fields}
    return message(offset, topic, body, second)


def test_burst_requires_more_than_ten_events_per_window(spark):
    seconds_by_source = {
        "ten": [0] * 10,
        "split": [299] * 10 + [300],
        None: [0] * 11,
        "blank": [0] * 11,
    }
    rows = [
        event(0, second, source)
        for source, seconds in seconds_by_source.items()
        for second in seconds
    ]
    rows += [
        event(0, 1, "mixed", severity=severity)
        for severity in ["medium", "high", "", None] * 3
    ]
    assert collect_sorted_tuples(
        correlate_bursts(create_df(spark, "raw_events", rows))
    ) == [
        (at(0), at(300), "blank", 11, None, None),
        (at(0), at(300), "mixed", 12, ",high,medium", None),
    ]


def test_sliding_window_detects_burst_across_tumbling_window_boundary(spark):
    seconds_by_source = {"split": [299] * 6 + [301] * 5, "spread": [0] + [300] * 10}
    rows = [
        event(0, second, source)
        for source, seconds in seconds_by_source.items()
        for second in seconds
    ]
    assert collect_sorted_tuples(
        find_sliding_peaks(create_df(spark, "raw_events", rows))
    ) == [("split", 11, at(301), 6, True)]


def test_burst_counts_late_events_and_ignores_redeliveries(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    malformed = [
        message(8, "honeypot-cowrie", b"{"),
        make_hit_message(9, 0, timestamp="n/a"),
    ]
    append_input_file(
        tmp_path,
        "topic_messages",
        [
            make_hit_message(1, 0),
            make_hit_message(2, 1),
            make_hit_message(3, 9e6),
            *malformed,
        ],
    )
    append_input_file(
        tmp_path,
        "topic_messages",
        [make_hit_message(1, 0), make_hit_message(4, 2, severity="high"), *malformed],
    )
    options = StreamOptions(output_dir, files_per_batch=1)
    result_df = correlation.burst_correlation_stream(
        spark, str(tmp_path), options, threshold=1
    )

    assert collect_sorted_tuples(result_df) == [(at(0), at(300), "a", 3, "high", None)]
    quarantine_df = Table(spark, output_dir, layouts.REJECTED_MESSAGES).read()
    assert collect_sorted_tuples(quarantine_df, "reject_reason") == [
        ("bad_timestamp",),
        ("not_object",),
    ]


def test_closed_burst_is_published_once_and_clock_skew_does_not_close_windows(
    spark, tmp_path
):
    options = StreamOptions(str(tmp_path / "out"))

    def run_and_collect_counts(second, *new_messages):
        append_input_file(tmp_path, "topic_messages", new_messages)
        result_df = correlation.closed_bursts_stream(
            spark,
            str(tmp_path),
            options,
            threshold=1,
            wait=timedelta(minutes=1),
            now=at(second),
        )
        return collect_sorted_tuples(result_df, "window_start", "event_count")

    future_dated = {**make_hit_message(3, 9000), "appended_at": at(2)}
    assert (
        run_and_collect_counts(
            359,
            make_hit_message(1, 0),
            make_hit_message(2, 1),
            future_dated,
            message(9, "honeypot-cowrie", b"{"),
        )
        == []
    )
    assert run_and_collect_counts(
        360, make_hit_message(2, 1), make_hit_message(4, 2), make_hit_message(5, 361)
    ) == [(at(0), 3)]
    assert run_and_collect_counts(
        9999, make_hit_message(4, 2), make_hit_message(6, 3), make_hit_message(7, 9001)
    ) == [(at(0), 3), (at(9000), 2)]
    published_df = spark.read.parquet(
        f"{options.output_dir}/topics/processed-security-events"
    )
    assert published_df.count() == 2
    quarantine_df = Table(spark, options.output_dir, layouts.REJECTED_MESSAGES).read()
    assert collect_sorted_tuples(quarantine_df, "msg_offset", "reject_reason") == [
        (6, "burst_closed"),
        (9, "not_object"),
    ]


@pytest.mark.parametrize("files", [1, 4])
def test_backlog_yields_all_bursts_regardless_of_batching(
    spark, sample_dir, tmp_path, files
):
    sample_messages = pq.read_table(f"{sample_dir}/topic_messages.parquet")
    for file_index in range(files):
        append_input_file(
            tmp_path, "topic_messages", sample_messages[file_index::files]
        )
    options = StreamOptions(files_per_batch=1)
    closed_bursts_df = correlation.closed_bursts_stream(spark, str(tmp_path), options)
    assert_same_rows(
        closed_bursts_df,
        run_sql(build_job_sql()["burst_correlation_stream"], sample_dir),
    )


def test_live_job_closes_windows_on_timeout_and_when_late_events_exceed_threshold(
    spark, tmp_path
):
    job = StreamJob(spark, str(tmp_path), StreamOptions())
    correlator = correlation.ClosedWindowCorrelator(
        job, timedelta(minutes=5), threshold=1
    )
    batches = {
        300: [
            make_hit_message(1, 0),
            make_hit_message(2, 300),
            make_hit_message(3, 301),
        ],
        600: [],
        900: [make_hit_message(4, 1)],
    }
    published_windows = []
    for load_id, (second, batch) in enumerate(batches.items(), 1):
        correlator.write_batch(create_df(spark, "topic_messages", batch), load_id)
        correlator.close(at(second), load_id)
        published_windows.append(
            [
                start
                for (start,) in collect_sorted_tuples(
                    correlator.published(), "window_start"
                )
            ]
        )
    assert published_windows == [[], [at(300)], [at(0), at(300)]]


def test_late_honeypot_event_flags_allowed_connections_in_next_hour(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    attempts = [
        (-1, "allow"),
        (0, "Permit"),
        (3600, "ALLOW"),
        (3601, "allow"),
        (5, "deny"),
    ]
    connections = [
        make_hit_message(n, t, "firewall-fortinet", action=a)
        for n, (t, a) in enumerate(attempts)
    ]
    for batch in (connections, [make_hit_message(9, 0)]):
        append_input_file(tmp_path, "topic_messages", batch)
        result_df = correlation.honeypot_then_firewall_stream(
            spark, str(tmp_path), options
        )
    assert collect_sorted_tuples(
        result_df, "msg_offset", "honeypot_events", "last_honeypot_time"
    ) == [
        (1, 1, at(0)),
        (2, 1, at(0)),
    ]
