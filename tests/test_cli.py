"""Tests for the command-line interface."""

import json
from datetime import timedelta

import pytest

from tests.support import append_input_file, event, collect_sorted_tuples
from tripline import cli
from tripline.functions.times import utc


def parse(*arguments):
    return cli.build_parser(cli.find_jobs()).parse_args(arguments)


def test_parses_timestamps_durations_and_lists():
    args = parse(
        "panel_event_volume", "--data-dir=d", "--now=2025-02-01T03:00", "--length=6h"
    )
    assert (args.now, args.length) == (utc(2025, 2, 1, 3), timedelta(hours=6))
    assert parse("index_text_search", "--data-dir=d", "--terms", "a", "b").terms == [
        "a",
        "b",
    ]


def test_loads_rules_from_json_file(tmp_path):
    rule = {"name": "Busy", "metric": "up", "span": "2m", "threshold": 1, "hold": "30s"}
    metadata = {"severity": "warning", "summary": "Busy", "unit": "events"}
    (tmp_path / "rules.json").write_text(json.dumps([rule | metadata]))
    [parsed_rule] = parse(
        "alert_rules_stream", "--data-dir=d", f"--rules={tmp_path}/rules.json"
    ).rules
    assert (parsed_rule.name, parsed_rule.span, parsed_rule.hold) == (
        "Busy",
        timedelta(minutes=2),
        timedelta(seconds=30),
    )


@pytest.mark.parametrize("arguments", [[], ["--data-dir=d", "--window=soon"]])
def test_rejects_missing_and_malformed_options(arguments):
    with pytest.raises(SystemExit):
        parse("burst_backfill", *arguments)


def test_streaming_job_uses_configured_directories(spark, tmp_path):
    append_input_file(
        tmp_path, "raw_events", [event(1, 0), event(2, 60), event(3, 121)]
    )
    dir_args = [
        f"--{name}-dir={tmp_path / name}" for name in ("output", "checkpoint", "result")
    ]
    cli.main(["attack_chains_stream", f"--data-dir={tmp_path}", "--gap=1m", *dir_args])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "result")), "event_count"
    ) == [(2,)]
    assert (tmp_path / "output/source_runs").exists()
    assert (tmp_path / "checkpoint/attack_chains").exists()
