"""Tests for document schema conformance, indexing and search. Malformed inputs are synthetic."""

import json
import re
from datetime import timedelta

import pytest

from tests.support import (
    append_input_file,
    at,
    create_df,
    line,
    message,
    get_physical_plan,
    records,
    collect_sorted_tuples,
)
from tripline.functions.times import utc
from tripline.operators import conform, delivery, indexing, siem
from tripline.operators.unify import unify_events
from tripline.plans.documents import index_text_search
from tripline.sources.indexes import read_index
from tripline.streaming.indexing import topic_indexer_stream
from tripline.streaming.job import StreamOptions


def messages(spark, topic, values):
    return create_df(
        spark, "topic_messages", [message(n, topic, v) for n, v in enumerate(values)]
    )


def test_conform_reports_first_invalid_field(spark):
    cases = [
        (
            {
                "source_ip": "::1",
                "source_port": "22",
                "severity": [1],
                "timestamp": None,
            },
            None,
        ),
        ({"geolocation": {"latitude": "-90", "longitude": 180.0}}, None),
        ({"source_port": "n/a", "timestamp": ""}, "timestamp"),
        ({"source_ip": "01.1.1.1"}, "source_ip"),
        ({"destination_ip": ["1.1.1.1"]}, "destination_ip"),
        ({"source_port": 22.0}, "source_port"),
        ({"destination_port": 2**31}, "destination_port"),
        ({"geolocation": {"latitude": 90.5, "longitude": 0}}, "geolocation"),
        ({"geolocation": {"latitude": 1}}, "geolocation"),
        ({"geolocation": "1,2"}, "geolocation"),
    ]
    conformed_df = conform.conform(
        messages(spark, "honeypot-tpot", [doc for doc, _ in cases]), conform.HONEYPOT
    )
    rows = records(conformed_df.orderBy("msg_offset"))
    assert [row["bad_field"] for row in rows] == [bad_field for _, bad_field in cases]
    assert (rows[0]["source_port"], rows[0]["severity"], rows[1]["latitude"]) == (
        22,
        None,
        -90.0,
    )


def test_siem_array_fields_accept_single_values_and_mixed_types(spark):
    ip_indicator = {"type": "ip", "value": "1.1.1.1", "confidence": "0.5"}
    docs = [
        {"assets_affected": "web1", "indicators": ip_indicator},
        {
            "assets_affected": ["b", 5, None, "b"],
            "indicators": [None, "x", ip_indicator],
        },
        {"assets_affected": 5, "indicators": [{"type": "ip"}, {"confidence": 1}]},
        {"assets_affected": 5.0, "indicators": [{"confidence": "n/a"}]},
        {},
    ]
    messages_df = messages(spark, "siem-splunk", docs)
    conformed_df = conform.conform(messages_df, conform.SIEM)
    assert collect_sorted_tuples(
        conformed_df.selectExpr(
            "msg_offset", "assets_affected", "size(indicators)", "bad_field"
        )
    ) == [
        (0, ["web1"], 1, None),
        (1, ["b", "b"], 1, None),
        (2, [], 2, None),
        (3, [], 1, "indicators"),
        (4, [], 0, None),
    ]
    indicators_df = siem.explode_indicators(messages_df, ["ip"], 0.5)
    assert collect_sorted_tuples(indicators_df, "msg_offset", "indicator_no") == [
        (0, 0),
        (1, 2),
    ]


def test_published_event_is_indexed_and_returned_as_latest(spark, tmp_path):
    # These are dummy test credentials.
    event = {
        "timestamp": "2025-01-05T03:00:00+02:00",
        "source_ip": "192.168.7.7",
        "password": "not-a-secret",
        "kafka_metadata": {"topic": "stale"},
    }
    input_messages = [
        *[message(1, "honeypot-cowrie", event, msg_key=b"")] * 2,
        message(2, "honeypot-cowrie", {"timestamp": "2025-01-05T04:00:00+05:00"}),
        message(3, "honeypot-cowrie", {"source_port": "ssh"}, msg_key=b"k"),
        message(4, "siem-qradar", {}),
        message(5, "siem-qradar", b"\xff{}", msg_key=b"\xff"),
        message(6, "enriched-events", {}),
    ]
    append_input_file(tmp_path, "topic_messages", input_messages)
    result_df = topic_indexer_stream(
        spark, str(tmp_path), StreamOptions(str(tmp_path / "out"))
    )

    assert collect_sorted_tuples(
        result_df, "msg_offset", "outcome", "index_name", "message_key"
    ) == [
        (1, "indexed", "honeypot-cowrie-2025.01", None),
        (2, "indexed", "honeypot-cowrie-2025.01", None),
        (3, "refused", None, "k"),
        (4, "indexed", "siem-qradar-2025.01", None),
        (5, "unreadable", None, None),
    ]
    indexed_df = read_index(spark, str(tmp_path / "out"), "*")
    [(document,)] = collect_sorted_tuples(
        indexed_df.filter("msg_offset = 1"), "document"
    )
    kafka_metadata = {
        "topic": "honeypot-cowrie",
        "partition": 0,
        "offset": 1,
        "key": None,
    }
    assert json.loads(document) == {**event, "kafka_metadata": kafka_metadata}

    latest_df = indexing.get_latest_documents(
        indexed_df, ["honeypot-*", "siem-*", "none"]
    )
    assert collect_sorted_tuples(
        latest_df, "index_pattern", "total_hits", "msg_offset", "event_time"
    ) == [
        ("honeypot-*", 2, 1, utc(2025, 1, 5, 1)),
        ("none", 0, None, None),
        ("siem-*", 1, None, None),
    ]
    siem_df = read_index(spark, str(tmp_path / "out"), "siem-*")
    assert collect_sorted_tuples(siem_df, "msg_offset") == [(4,)]
    assert re.search("PartitionFilters: .*siem-", get_physical_plan(siem_df))


def test_search_terms_match_whole_words_in_any_order(spark):
    texts = [
        "CHMOD x;wget_y wget",
        "wget2 chmod",
        r"\nwget chmod",
        "éwgeté chmod",
        None,
    ]
    docs_df = create_df(spark, "raw_log string", [(text,) for text in texts])
    assert collect_sorted_tuples(indexing.search_text(docs_df, ["wget", "Chmod"])) == [
        (texts[0], 3),
        (texts[3], 2),
    ]
    with pytest.raises(ValueError, match="words"):
        indexing.search_text(docs_df, ["rm -rf"])


def test_search_matches_json_escaped_words(spark, tmp_path):
    values = [
        rb'{"raw_log": "\u0077get CHMOD"}',
        b'{"raw_log": "wget", "x": "chmod"}',
        b"\xff",
    ]
    rows = [
        message(offset, "honeypot-tpot", value) for offset, value in enumerate(values)
    ]
    append_input_file(tmp_path, "topic_messages", rows)
    assert collect_sorted_tuples(
        index_text_search(spark, str(tmp_path)), "msg_offset", "term_hits"
    ) == [(0, 2)]


def test_unify_events_coalesces_source_fields(spark):
    base_doc = {"src_ip": "1.1.1.1"}
    docs = [
        {
            **base_doc,
            "event_type": None,
            "eventid": "Login",
            "action": "x",
            "severity": "",
        },
        {
            **base_doc,
            "source_ip": "::1",
            "severity": "HIGH",
            "geolocation": {"country": 7},
        },
    ]
    events_df = unify_events(messages(spark, "firewall-pfsense", docs))
    assert collect_sorted_tuples(
        events_df, "event_type", "source_ip", "severity", "country", "event_time"
    ) == [
        (None, None, "high", "7", at(0)),
        ("Login", "1.1.1.1", None, None, at(0)),
    ]


def test_detects_offset_gaps_within_and_between_blocks(spark):
    offsets = [3, 3, 4, 6, 7, 8, 21, 23]
    messages_df = create_df(
        spark, "topic_messages", [message(offset, "any", None) for offset in offsets]
    )
    assert collect_sorted_tuples(delivery.audit_offsets(messages_df, block_size=4)) == [
        ("any", 0, 8, 7, 3, 23, 3, 14, 12)
    ]


def test_reconciliation_keeps_normalized_copy_of_event(spark):
    raw_event = {"session": "s", "timestamp": "t", "eventid": "e"}
    duplicates = [
        raw_event,
        {**raw_event, "raw_log": "[]"},
        {"raw_log": json.dumps(raw_event)},
    ]
    messages_df = messages(
        spark, "honeypot-cowrie", [*duplicates, {**raw_event, "raw_log": "{}"}]
    )
    assert collect_sorted_tuples(delivery.reconcile_shipments(messages_df)) == [
        ("s", "t", "e", 1, 2, 0, 2)
    ]


def test_feed_gaps_must_exceed_threshold_and_may_be_open_ended(spark):
    day_seconds = 86_400
    lines = [
        line(n, None, second)
        for n, second in enumerate([0, day_seconds, 2 * day_seconds + 36])
    ]
    lines.append({**line(9, None, 4 * day_seconds + 36), "host_name": None})
    gaps_df = delivery.find_feed_gaps(
        create_df(spark, "log_lines", lines), timedelta(days=1)
    )
    assert collect_sorted_tuples(
        gaps_df, "silent_from", "resumed_at", "silent_hours"
    ) == [
        (at(day_seconds), at(2 * day_seconds + 36), 24.01),
        (at(2 * day_seconds + 36), None, 48.0),
    ]
