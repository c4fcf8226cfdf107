"""Tests for rule-based triage, model-based triage and the response action ledger."""

import json

from pyspark.sql import functions as F

from tests.support import (
    append_input_file,
    at,
    event,
    create_df,
    line,
    message,
    collect_sorted_tuples,
)
from tripline.operators import triage
from tripline.operators.model_triage import INSTRUCTION
from tripline.plans.triage import (
    triage_with_language_model,
    upsert_response_action_ledger,
    backfill_triage_training,
)
from tripline.sources import layouts
from tripline.sources.tables import Table
from tripline.sources.topic_tables import TopicTable
from tripline.streaming.job import StreamOptions
from tripline.streaming.triage import honeypot_alerts_end_to_end, triage_agent_stream

# Stub language model with hard-coded responses for testing.
STUB_MODEL_SOURCE = """
def load():
    def answer(prompt):
        if "outage" in prompt:
            raise TimeoutError
        if "chatty" in prompt:
            return "I would say it is high."
        if "overconfident" in prompt:
            return '{"threat_level": "high", "confidence": 7}'
        return '{"threat_level": "high", "confidence": 0.9}'
    return lambda prompts: [answer(prompt) for prompt in prompts]
"""


def make_enriched_messages(*docs):
    return [message(offset, "enriched-events", doc) for offset, doc in enumerate(docs)]


def run_triage(spark, rows, **options):
    events_df = triage.read_triage_events(
        create_df(spark, "topic_messages", rows), **options
    )
    return triage.flatten_verdict(
        triage.triage(events_df, F.col("msg_offset"), F.lit(at(0)))
    )


def test_rules_classify_by_severity_and_format_missing_values(spark):
    rows = make_enriched_messages(
        {"severity": "CRITICAL", "event_type": "scan", "source_ip": "10.0.0.1"},
        {"severity": "medium", "event_type": None},
        {},
    )
    columns = (
        "msg_offset",
        "threat_level",
        "confidence",
        "priority",
        "attack_category",
        "description",
    )
    assert collect_sorted_tuples(run_triage(spark, rows), *columns) == [
        (0, "high", 0.6, "high", "scan", "Investigate event scan from 10.0.0.1"),
        (1, "medium", 0.6, "medium", None, "Investigate event None from None"),
        (2, "low", 0.4, "medium", "unknown", "Investigate event None from None"),
    ]


def test_burst_notice_is_rated_by_max_severity_only_when_enabled(spark):
    notice = {"severity_levels": "high,low", "attack_types": "a,b"}
    rows = [message(0, "processed-security-events", notice)]
    columns = ("threat_level", "attack_category")
    assert collect_sorted_tuples(run_triage(spark, rows), *columns) == [
        ("low", "unknown")
    ]
    assert collect_sorted_tuples(
        run_triage(spark, rows, rate_bursts=True), *columns
    ) == [("high", "a,b")]


def test_agent_writes_alert_and_training_records(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    append_input_file(
        tmp_path,
        "topic_messages",
        make_enriched_messages({"severity": "high"}, {}, b"[]") * 2,
    )
    triage_agent_stream(
        spark,
        str(tmp_path),
        StreamOptions(output_dir),
        at(-864_000),
        min_level="medium",
    )

    [(alert,)] = collect_sorted_tuples(
        TopicTable(spark, output_dir, "alerts-critical").read(), "msg_value"
    )
    alert = json.loads(alert)
    assert list(alert) == ["ts", "threat_level", "analysis", "actions"]
    assert (
        alert["actions"][0]["created_at"]
        == alert["ts"]
        == "2024-12-26T00:00:00.000000Z"
    )
    assert collect_sorted_tuples(
        Table(spark, output_dir, layouts.MESSAGE_TRAINING).read(), "event", "index_name"
    ) == [
        ('{"severity": "high"}', "ml-training-2024-12"),
        ("{}", "ml-training-2024-12"),
    ]
    assert collect_sorted_tuples(
        Table(spark, output_dir, layouts.REJECTED_MESSAGES).read(), "msg_value"
    ) == [(b"[]",)]


def test_burst_updated_next_month_keeps_one_record_and_one_current_alert(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    failed_logins = [
        line(n, {"src_ip": "10.0.0.1", "eventid": "cowrie.login.failed"})
        for n in range(11)
    ]
    late_lines = [
        line(11, {"src_ip": "10.0.0.1", "eventid": "cowrie.login.success"}),
        line(12, "{"),
    ]
    for days, batch_rows in (
        (0, failed_logins),
        (1, [{**failed_logins[0], "line_id": 20}]),
        (40, late_lines),
    ):
        append_input_file(tmp_path, "log_lines", batch_rows)
        now = at(days * 86_400)
        bursts_df = honeypot_alerts_end_to_end(
            spark, str(tmp_path), StreamOptions(output_dir), now
        )

    assert collect_sorted_tuples(
        bursts_df, "event_count", "threat_level", "reputation"
    ) == [(13, "high", "suspicious")]
    [(alert,)] = collect_sorted_tuples(
        TopicTable(spark, output_dir, "alerts-critical").read(), "msg_value"
    )
    assert spark.read.parquet(f"{output_dir}/topics/alerts-critical").count() == 2
    assert json.loads(alert)["threat_level"] == "high"
    assert TopicTable(spark, output_dir, "honeypot-cowrie").read().count() == 13
    assert collect_sorted_tuples(
        Table(spark, output_dir, layouts.REJECTED_RECORDS).read(), "record_id"
    ) == [(12,)]


def test_backfill_overwrites_only_covered_months(spark, tmp_path):
    append_input_file(
        tmp_path / "first", "raw_events", [event(1, -864_000), event(2, 0), event(3, 0)]
    )
    append_input_file(
        tmp_path / "second", "raw_events", [event(2, 0, severity="high")] * 2
    )
    for run in ("first", "second"):
        result_df = backfill_triage_training(spark, str(tmp_path / run), str(tmp_path))
    assert collect_sorted_tuples(
        result_df, "event_id", "index_name", "threat_level"
    ) == [
        (1, "ml-training-2024-12", "low"),
        (2, "ml-training-2025-01", "high"),
    ]


def test_ledger_completes_automatic_responses_and_is_idempotent(spark, tmp_path):
    block_action = {
        "action": "block",
        "priority": 1,
        "description": None,
        "automated": False,
    }
    docs = [
        {
            "auto_response": True,
            "recommendations": [block_action, {**block_action, "automated": "true"}],
        },
        {"auto_response": "true", "recommendations": [block_action]},
        {"recommendations": block_action},
        {"recommendations": [block_action, {"action": "half"}]},
        {"recommendations": [None]},
    ]
    append_input_file(
        tmp_path,
        "topic_messages",
        [message(n, "response-actions", doc) for n, doc in enumerate(docs)],
    )
    for _ in range(2):
        ledger_df = upsert_response_action_ledger(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_tuples(
        ledger_df, "action_id", "priority", "automated", "status", "completed_at"
    ) == [
        ("action_response-actions/0/0_0", "1", False, "completed", at(0)),
        ("action_response-actions/0/0_1", "1", None, "completed", at(0)),
        ("action_response-actions/0/1_0", "1", False, "pending", None),
    ]
    rejected_df = Table(spark, str(tmp_path), layouts.REJECTED_MESSAGES).read()
    assert collect_sorted_tuples(rejected_df, "msg_offset") == [(3,), (4,)]


def test_falls_back_to_rules_when_model_fails(spark, tmp_path):
    (tmp_path / "scripted_model.py").write_text(STUB_MODEL_SOURCE)
    spark.sparkContext.addPyFile(str(tmp_path / "scripted_model.py"))
    event_types = ("scan", "outage", "chatty", "overconfident")
    docs = [
        {"event_type": event_type, "severity": "medium"} for event_type in event_types
    ]
    append_input_file(tmp_path, "topic_messages", make_enriched_messages(*docs))
    result_df = triage_with_language_model(spark, str(tmp_path), "scripted_model:load")
    assert collect_sorted_tuples(
        result_df.drop("topic", "partition_no", "rule_level", "prompt")
    ) == [
        (0, "high", 0.9, "model", None),
        (1, "medium", 0.6, "rules", "no_answer"),
        (2, "medium", 0.6, "rules", "invalid_answer"),
        (3, "medium", 0.6, "rules", "invalid_answer"),
    ]


def test_prompt_includes_full_event_and_missing_model_sets_fallback_reason(
    spark, tmp_path
):
    docs = [
        {"source_ip": "10.0.0.1", "severity": "high"},
        {"source_ip": "10.0.0.1", "details": {"command": "%s " + "x" * 40_000}},
        {"overall_status": "critical"},
    ]
    rows = [
        message(offset, "enriched-events", doc, offset)
        for offset, doc in enumerate(docs)
    ]
    append_input_file(tmp_path, "topic_messages", rows * 2)
    columns = ("msg_offset", "threat_level", "analysed_by", "fallback_reason", "prompt")
    actual = collect_sorted_tuples(
        triage_with_language_model(spark, str(tmp_path)), *columns
    )
    assert [row[1:4] for row in actual] == [
        (level, "rules", "no_model") for level in ("high", "low", "low")
    ]
    payloads = [json.loads(row[4].removeprefix(INSTRUCTION)) for row in actual]
    assert [payload["event"] for payload in payloads] == docs
    assert [payload["context"] for payload in payloads[1:]] == [
        {
            "source_reputation": "suspicious",
            "events_last_hour": 1,
            "severe_last_hour": 1,
        },
        None,
    ]
