"""Tests for log parsing and ingestion. All lines, credentials and corrupt bytes are synthetic."""

import gzip
import json
import random
import re
import time
from datetime import date, timedelta

import pytest

from tests.support import (
    append_input_file,
    at,
    create_df,
    line,
    records,
    collect_sorted_tuples,
)
from tripline.functions.times import utc
from tripline.operators import firewall, honeypot, syslog
from tripline.operators.rejects import accepted
from tripline.plans.logs import report_ingest_rejects, backfill_rotated_logs
from tripline.sources import layouts
from tripline.sources.log_files import read_log_lines
from tripline.sources.tables import Table
from tripline.sources.topic_tables import TopicTable
from tripline.streaming import ingest
from tripline.streaming.indexing import firewall_index_end_to_end
from tripline.streaming.job import StreamOptions

HEADER = "Jan  5 01:02:03 PaloAlto-1 TRAFFIC: "
TRAFFIC = HEADER + "src=198.18.0.1 dst=10.0.0.5 sport=40000 dport=22 action=deny"


def make_payload_rows(payloads, transport="udp"):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return [(i, at(i), transport, data) for i, data in enumerate(encoded)]


def published(spark, root, topic):
    messages = records(
        TopicTable(spark, str(root), topic).read().orderBy("appended_at")
    )
    return [
        (message["msg_key"], json.loads(message["msg_value"])) for message in messages
    ]


def test_honeypot_defaults_apply_only_to_missing_fields(spark):
    payloads = [
        {"eventid": "cowrie.login.failed"},
        {"eventid": "COWRIE.LOGIN.SUCCESS", "dst_port": "22", "input": 5},
        {"eventid": "cowrie.command.input", "dst_port": None, "input": None},
        {"dst_port": 22.0, "input": ["ls"]},
        *("{broken", "[1]", " \t", None),
    ]
    lines_df = create_df(
        spark, "log_lines", [line(*entry) for entry in enumerate(payloads)]
    )
    events_df = honeypot.normalize_cowrie(lines_df)
    assert collect_sorted_tuples(
        accepted(events_df), "line_id", "severity", "destination_port", "command"
    ) == [
        (0, "medium", 2222, ""),
        (1, "high", 22, "5"),
        (2, "high", None, None),
        (3, "low", None, None),
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(events_df, "line_id", "reject_reason")[
            4:
        ]
    ]
    assert reasons == ["not_object", "not_object", "empty", "empty"]


def test_honeypot_ingest_publishes_and_quarantines_without_a_geo_table(spark, tmp_path):
    append_input_file(
        tmp_path, "log_lines", [line(1, " {} \n", second=0.25), line(2, "{broken")]
    )
    result_df = ingest.honeypot_ingest_stream(
        spark, str(tmp_path), StreamOptions(str(tmp_path / "out"))
    )

    assert collect_sorted_tuples(
        result_df, "line_id", "raw_log", "country", "latitude"
    ) == [(1, "{}", None, None)]
    [(key, body)] = published(spark, tmp_path / "out", "honeypot-cowrie")
    assert key == b"None_2025-01-05T00:00:00.250000"
    assert (
        body["source_ip"] is None and body["timestamp"] == "2025-01-05T00:00:00.250000Z"
    )
    quarantine_df = Table(spark, str(tmp_path / "out"), layouts.REJECTED_RECORDS).read()
    assert collect_sorted_tuples(quarantine_df, "reject_reason", "record") == [
        ("not_object", b"{broken")
    ]


def test_firewall_parser_assigns_severity_and_reject_reason(spark):
    cases = {
        TRAFFIC: ("198.18.0.1", 22, "deny", "medium", None),
        "<14>"
        + TRAFFIC.replace("deny", "Permit"): ("198.18.0.1", 22, "Permit", "low", None),
        TRAFFIC.replace("deny", "reset-both"): (
            "198.18.0.1",
            22,
            "reset",
            "info",
            None,
        ),
        TRAFFIC.replace(" dst", " nat_src=999.9.9.9 dst"): (
            "999.9.9.9",
            22,
            "deny",
            "medium",
            None,
        ),
        TRAFFIC.replace("=22", "=" + "9" * 20): (
            "198.18.0.1",
            None,
            "deny",
            "medium",
            None,
        ),
        TRAFFIC.encode().replace(b"Alto", b"\xffAlto"): (
            "198.18.0.1",
            22,
            "deny",
            "medium",
            None,
        ),
        TRAFFIC.replace("PaloAlto", "fw"): (None, None, None, "info", "other_vendor"),
        TRAFFIC.replace(" dport=22", ""): (None, None, None, "info", "no_match"),
        b"\xff \n": (None, None, None, "info", "empty"),
        None: (None, None, None, "info", "empty"),
    }
    events_df = firewall.parse_firewall_logs(
        create_df(spark, "syslog_payloads", make_payload_rows(cases))
    )
    columns = ("source_ip", "destination_port", "action", "severity", "reject_reason")
    assert [
        row[1:] for row in collect_sorted_tuples(events_df, "payload_id", *columns)
    ] == [*cases.values()]


def test_firewall_fields_match_python_regex_search(spark):
    rng = random.Random(2)
    field_templates = [
        "src=1.1.1.{} ",
        "dst=2.2.2.{} ",
        "sport={} ",
        "dport={} ",
        "action=a{} ",
    ]
    noise = [
        *field_templates,
        "\n",
        "x\n",
        "\r",
        "x",
        " ",
        "src=",
        "action=",
        HEADER,
        "action=x",
    ]
    noise += [
        " \n ",
        "😀",
        HEADER.replace("1 T", "1\nT"),
        "Feb 1 00:00:00 ",
        "Feb 1 00:00:00 d t:",
    ]

    def make_random_payload():
        parts = [HEADER, *field_templates]
        for _ in range(rng.randrange(16)):
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(noise))
        return "".join(
            part.format(rng.randrange(99)) for part in parts if rng.random() > 0.03
        )

    payloads = [firewall.VENDOR + make_random_payload() for _ in range(20_000)]
    events_df = accepted(
        firewall.parse_firewall_logs(
            create_df(spark, "syslog_payloads", make_payload_rows(payloads))
        )
    )
    fields_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            events_df, "payload_id", *firewall.TRAFFIC_FIELDS
        )
    }
    for i, payload in enumerate(payloads):
        match = re.search(firewall.TRAFFIC_PATTERN, payload)
        assert tuple(map(str, fields_by_id.get(i, ()))) == (
            match.groups() if match else ()
        ), payload


def test_firewall_parser_does_not_hang_on_repeated_fields(spark):
    repeated_fields = " src=1.1.1.1 dst=1.1.1.1 sport=1 dport=1" * 500
    payloads = [
        HEADER + repeated_fields,
        HEADER + repeated_fields + " x\naction=deny",
        TRAFFIC + repeated_fields,
    ]
    events_df = firewall.parse_firewall_logs(
        create_df(spark, "syslog_payloads", make_payload_rows(payloads))
    )
    assert collect_sorted_tuples(events_df, "payload_id", "source_ip") == [
        (0, None),
        (1, None),
        (2, "198.18.0.1"),
    ]


@pytest.mark.parametrize(
    "repeated",
    [
        "src=1.1.1.1 ",
        "dport=1 ",
        "src=1.1.1.1 dst=1.1.1.1 sport=1 dport=1 ",
        "src=1.1.1.1\ndst=1.1.1.1 sport=1\n",
        HEADER,
        HEADER + "src=1.1.1.1 dst=1.1.1.1 sport=1 dport=1 ",
        "a😀",
        " ",
        "1",
    ],
)
def test_max_size_adversarial_datagrams_parse_within_time_limit(spark, repeated):
    padding = repeated * ((65_507 - 2 * len(TRAFFIC)) // len(repeated.encode()))
    payloads = [
        f"{TRAFFIC} {padding}",
        f"{HEADER}{padding} x\n{TRAFFIC}",
        f"{TRAFFIC[:51]}{padding}x",
    ] * 10
    payloads_df = create_df(
        spark, "syslog_payloads", make_payload_rows(payloads)
    ).coalesce(1)
    start_time = time.monotonic()
    actual = collect_sorted_tuples(
        firewall.parse_firewall_logs(payloads_df), "payload_id", "source_ip"
    )
    assert (time.monotonic() - start_time) / len(payloads) < 0.5
    assert [source_ip for _, source_ip in actual] == [
        "198.18.0.1",
        "198.18.0.1",
        None,
    ] * 10


def test_syslog_headers_match_python_regex_with_varied_whitespace(spark):
    rng = random.Random(3)
    separators = [" ", " ", "\n", " \n ", "\t", "\r\n", ""]
    tokens = ["Jan", "5", "01:02:03", "fw1", "TRAFFIC:", "hello", "a:"]
    payloads = [
        "".join(token + rng.choice(separators) for token in tokens) + "b"
        for _ in range(2000)
    ]
    lines = [line(i, payload, feed="authlog") for i, payload in enumerate(payloads)]
    headers_df = syslog.parse_firewall_headers(
        create_df(spark, "syslog_payloads", make_payload_rows(payloads, "tcp"))
    )
    auth_logs_df = syslog.parse_auth_logs(create_df(spark, "log_lines", lines))
    for pattern, actual in (
        (
            syslog.FIREWALL_HEADER,
            collect_sorted_tuples(headers_df, "payload_id", "parsed.*"),
        ),
        (syslog.AUTH_LINE, collect_sorted_tuples(auth_logs_df, "line_id", "parsed.*")),
    ):
        matches = [re.match(pattern, payload) for payload in payloads]
        assert [row[1:] for row in actual] == [
            m.groups()[1:] if m else (None,) * 3 for m in matches
        ]
    assert set(
        collect_sorted_tuples(headers_df.filter("parsed IS NOT NULL"), "event_time")
    ) == {(at(3723),)}


def test_firewall_ingest_quarantines_only_malformed_palo_alto_payloads(spark, tmp_path):
    append_input_file(
        tmp_path,
        "syslog_payloads",
        make_payload_rows([TRAFFIC, "paloalto ?", "other", None]),
    )
    ingest.firewall_ingest_stream(
        spark, str(tmp_path), StreamOptions(str(tmp_path / "out"))
    )
    [(key, body)] = published(spark, tmp_path / "out", "firewall-paloalto")
    assert key is None and body["raw_log"] == TRAFFIC and body["source_port"] == 40000
    quarantine_df = Table(spark, str(tmp_path / "out"), layouts.REJECTED_RECORDS).read()
    assert collect_sorted_tuples(quarantine_df, "record_id", "reject_reason") == [
        (1, "no_match")
    ]


def test_indexing_rejects_invalid_ips_and_out_of_range_ports(spark, tmp_path):
    replacements = [
        ("=22", "=23"),
        ("=22", "=2147483648"),
        ("=40000", "=" + "9" * 20),
        ("=10.", "=999."),
    ]
    append_input_file(
        tmp_path,
        "syslog_payloads",
        make_payload_rows([TRAFFIC.replace(*pair) for pair in replacements]),
    )
    output_dir = str(tmp_path / "out")
    counts_df = firewall_index_end_to_end(
        spark, str(tmp_path), StreamOptions(output_dir)
    )
    assert collect_sorted_tuples(counts_df) == [
        ("firewall-paloalto-2025.01", "medium", 1, 3, at(0))
    ]
    assert collect_sorted_tuples(
        Table(spark, output_dir, layouts.REJECTED_MESSAGES).read(), "reject_reason"
    ) == [
        ("bad_destination_ip",),
        ("bad_destination_port",),
        ("bad_source_port",),
    ]


def test_log_shipper_routes_parsed_fields_and_archives_unparsed_text(spark, tmp_path):
    lines = [
        line(1, {"src_ip": "1.1.1.1", "source_type": "decoy"}, 1, "dionaea"),
        line(2, "cut {", 2, "dionaea"),
        line(3, "no header", 3, "authlog"),
        line(4, {"_SYSTEMD_UNIT": "cron.service"}, 4, "journal"),
        line(5, "{}", 5, "unknown feed"),
    ]
    append_input_file(tmp_path, "log_lines", lines)
    append_input_file(
        tmp_path, "syslog_payloads", make_payload_rows([HEADER + "hello\nworld"], "tcp")
    )
    output_dir = tmp_path / "out"
    result_df = ingest.log_shipper_stream(
        spark, str(tmp_path), StreamOptions(str(output_dir))
    )

    assert collect_sorted_tuples(result_df, "record_id", "parsed") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]
    (_, parsed), (_, truncated) = published(spark, output_dir, "honeypot-dionaea")
    assert parsed == {
        "src_ip": "1.1.1.1",
        "source_type": "decoy",
        "data_classification": "security",
    }
    assert truncated["log"] == "cut {"
    [(_, header)] = published(spark, output_dir, "firewall-paloalto")
    assert header["device"] == "PaloAlto-1" and header["message"] == "hello"
    [archive_file] = output_dir.glob("archive/load=*/tag=system.auth/*.json")
    assert "no header" in archive_file.read_text()


def test_reject_report_counts_outcomes_and_quarantines_each_record_once(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        "log_lines",
        [line(1, "{}"), line(2, "x"), line(3, "x"), line(4, None)],
    )
    append_input_file(tmp_path, "syslog_payloads", make_payload_rows([b"\xffother"]))
    for _ in range(2):
        report_df = report_ingest_rejects(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_tuples(
        report_df, "outcome", "records", "share", "first_id"
    ) == [
        ("accepted", 1, 0.25, 1),
        ("empty", 1, 0.25, 4),
        ("not_object", 2, 0.5, 2),
        ("other_vendor", 1, 1.0, 0),
    ]
    quarantine_df = Table(spark, str(tmp_path / "out"), layouts.REJECTED_RECORDS).read()
    assert collect_sorted_tuples(quarantine_df, "record") == [
        (None,),
        (b"x",),
        (b"x",),
        (b"\xffother",),
    ]


def test_backfill_reads_plain_and_gzipped_rotated_logs(spark, tmp_path):
    partition_dir = tmp_path / "feed=authlog" / "log_date=2025-01-05"
    partition_dir.mkdir(parents=True)
    (partition_dir / "auth.log").write_text(" é\t\n\n" + "x" * 70_000 + "\n", "utf-8")
    (partition_dir / "auth.log.2.gz").write_bytes(gzip.compress("é\n".encode()))
    (partition_dir / "notes.md").write_text("not a log\n")
    assert collect_sorted_tuples(backfill_rotated_logs(spark, str(tmp_path))) == [
        ("authlog", date(2025, 1, 5), "system.auth", 4, 1, 2, 70_004)
    ]


def test_rotated_files_can_be_read_as_a_stream(spark, tmp_path):
    assert read_log_lines(spark, str(tmp_path)).isEmpty()
    partition_dir = tmp_path / "feed=cowrie" / "log_date=2025-01-05"
    partition_dir.mkdir(parents=True)
    (partition_dir / "cowrie.json").write_text("{}\n")
    writer = read_log_lines(spark, str(tmp_path), streaming=True).writeStream
    writer.trigger(availableNow=True).start(
        format="memory", queryName="lines"
    ).awaitTermination()
    assert collect_sorted_tuples(spark.table("lines")) == [
        ("{}", "cowrie", date(2025, 1, 5))
    ]


def test_auth_records_with_invalid_timestamps_fall_back_to_received_time(spark):
    entry = {"_SYSTEMD_UNIT": "ssh.service", "_HOSTNAME": "web2", "MESSAGE": "hi"}
    lines = [
        line(1, " Dec 31 23:00:00 web1 sshd[42]: Failed password ", feed="authlog"),
        line(2, "Feb 30 23:00:00 web1 sudo:", feed="authlog"),
        line(3, {**entry, "__REALTIME_TIMESTAMP": "1000000"}, feed="journal"),
        line(4, {**entry, "__REALTIME_TIMESTAMP": "9" * 18}, feed="journal"),
    ]
    assert collect_sorted_tuples(
        syslog.read_auth_records(create_df(spark, "log_lines", lines)).drop("feed")
    ) == [
        (1, utc(2024, 12, 31, 23), "web1", "sshd[42]", "Failed password"),
        (2, at(0), "web1", "sudo", ""),
        (3, utc(1970, 1, 1, 0, 0, 1), "web2", None, "hi"),
        (4, at(0), "web2", None, "hi"),
    ]


def test_brute_force_lookback_window_includes_both_boundaries(spark):
    attempts = [
        (-601, "Failed", "old"),
        (-600, "Failed", "invalid user a"),
        (-5, "Failed", "a"),
    ]
    attempts += [
        (-5, "Failed", "a"),
        (0, "Failed", "A"),
        (0, "Accepted", "b"),
        (1, "Accepted", "b"),
    ]
    rows = [
        (
            line_id,
            at(second),
            "web1",
            f"{outcome} password for {user} from 1.1.1.1 port 1",
        )
        for line_id, (second, outcome, user) in enumerate(attempts)
    ]
    auth_df = create_df(
        spark, "line_id bigint, event_time timestamp, host string, message string", rows
    )
    brute_force_df = syslog.detect_brute_force_logins(
        syslog.extract_ssh_logins(auth_df), timedelta(minutes=10), 3
    )
    assert collect_sorted_tuples(brute_force_df) == [
        (5, at(0), "web1", "1.1.1.1", "b", 3, 2, at(-600))
    ]


def test_port_scan_is_detected_only_above_threshold(spark):
    targets_by_ip = {
        "ports": [(1, "a"), (2, "a"), (3, "a")],
        "neither": [(1, "a"), (2, "b"), (None, "b")],
    }
    rows = [
        (at(0), ip, *target, "DROP")
        for ip, targets in targets_by_ip.items()
        for target in targets
    ]
    schema = """event_time timestamp, source_ip string, destination_port bigint,
        destination_ip string, action string"""
    scans_df = firewall.detect_port_scans(
        create_df(spark, schema, rows), timedelta(minutes=5), 2
    )
    assert collect_sorted_tuples(scans_df) == [(at(0), "ports", 3, 3, 1, 3, "ports")]
