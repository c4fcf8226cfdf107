"""Check reports against hand-computed results. All data, including credentials, is synthetic."""

from datetime import timedelta
from math import sqrt

import pytest

from tests.support import (
    append_input_file,
    at,
    event,
    line,
    message,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripline.operators.health import Service
from tripline.plans import (
    dashboard,
    documents,
    enrichment,
    fleet,
    graph,
    honeypots,
    siem,
)
from tripline.plans.statistics import detect_volume_anomalies
from tripline.streaming.rollups import daily_threat_rollup_stream

HOUR, DAY = 3600, 86_400


def day(offset):
    return at(offset * DAY).date()


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            append_input_file(tmp_path, name, rows)
        return str(tmp_path)

    return write_tables


def make_graph_tables():
    nodes = [
        ("Honeypot", "pot", {"type": "ssh"}),
        ("Honeypot", "stray", {}),
        ("Subnet", "dmz", {"cidr": "10.0.0.0/24"}),
        ("Subnet", "open", {"cidr": "10.0.0.0/8"}),
        ("Firewall", "fw1", {"model": "m1"}),
        ("Firewall", "fw2", {}),
        (
            "Asset",
            "web",
            {"address": "10.0.0.1", "hostname": "web1", "criticality": "high"},
        ),
        ("Asset", "twin", {"address": "10.0.0.1", "hostname": "web1"}),
        ("Asset", "idle", {}),
        ("User", "root", {}),
        ("IP", "1.1.1.1", {}),
        ("Honeypot", "pot", {"type": "resubmitted"}),
    ]
    edges = [
        *["Honeypot pot DEPLOYED_IN Subnet dmz"] * 2,
        "Honeypot stray DEPLOYED_IN Subnet open",
        "Subnet dmz PROTECTED_BY Firewall fw1",
        "Subnet dmz PROTECTED_BY Firewall fw2",
        "Subnet open PROTECTED_BY Firewall unknown",
        "Firewall fw1 PROTECTED_BY Subnet open",
        "Asset web DEPLOYED_IN Subnet dmz",
        "Asset twin DEPLOYED_IN Subnet open",
        *["User root HAS_ACCESS Asset web"] * 2,
        "User unknown HAS_ACCESS Asset web",
    ]
    return {
        "graph_nodes": [
            (n, at(0), *node[:2], list(node[2].items())) for n, node in enumerate(nodes)
        ],
        "graph_edges": [(n, at(0), *edge.split()) for n, edge in enumerate(edges)],
    }


def snapshot(snapshot_id, second, **overrides):
    timestamps = {"taken_at": at(second), "received_at": at(second)}
    return (
        {"snapshot_id": snapshot_id, "host_name": "web1", "host_ip": "10.0.0.1"}
        | timestamps
        | overrides
    )


def make_counter_samples(metric, increment, seconds, start=0, **labels):
    """Generate samples of a counter that grows linearly from zero, scraped every 15 seconds."""
    ticks = enumerate(range(start, seconds + 1, 15))
    return [
        (metric, list(labels.items()), at(t), at(t), float(n * increment))
        for n, t in ticks
    ]


def test_attack_origins(spark, tables):
    ranges = [(1, 1, "NL", "Delft", 0.0, 0.0), (2, 2, "NL", "Breda", 0.0, 0.0)]
    events = [
        event(1, 0, "0.0.0.1", severity="HIGH"),
        event(2, 1, "0.0.0.2", severity=" high"),
    ]
    events += [
        event(3, 2, "9.9.9.9", country="NL"),
        event(4, 3, None),
        event(5, DAY, "0.0.0.1"),
    ]
    data_dir = tables(
        geo_ranges=ranges, raw_events=[*events, events[0], event(6, None)]
    )
    assert collect_sorted_tuples(enrichment.report_attack_origins(spark, data_dir)) == [
        (day(0), None, 2, 0, 1, 0.5, None),
        (day(0), "NL", 2, 1, 2, 0.5, "Breda"),
        (day(1), "NL", 1, 0, 1, 1.0, "Delft"),
    ]


def test_historical_context_looks_back_seven_calendar_days(spark, tables):
    days_and_types = [(0, "a"), (0, None), (7, "a"), (7, "A"), (7, "A"), (8, "b")]
    events = [
        event(n, days * DAY, event_type=event_type)
        for n, (days, event_type) in enumerate(days_and_types)
    ]
    result_df = enrichment.build_historical_context(
        spark, tables(raw_events=events * 2)
    )
    assert collect_sorted_tuples(result_df.drop("source_ip")) == [
        (day(0), 2, 0, 0, None, 1),
        (day(7), 3, 2, 1, 7, 1),
        (day(8), 1, 3, 1, 1, 1),
    ]


def test_triage_context_is_built_from_single_event_scan(spark, tables):
    events = [event(1, -2 * DAY), event(2, 0, severity="critical"), event(3, 1)]
    events.append(
        event(4, HOUR, severity="high", destination_ip="10.0.0.1", event_type="scan")
    )
    data_dir = tables(
        raw_events=events * 2,
        host_snapshots=[
            snapshot(n, HOUR - 1 + n, cpu_percent=10.0 * n) for n in range(3)
        ],
        cidr_reputation=[(1, "1.1.1.0/24", "malicious", ["botnet"], 0.9)],
        **make_graph_tables(),
    )
    result_df = enrichment.build_triage_context(spark, data_dir)
    assert "raw_events" not in get_physical_plan(result_df)
    assert collect_sorted_tuples(
        result_df.drop("event_time", "source_ip", "destination_ip", "memory_percent")
    ) == [
        (2, None, 0, 0, 1, 2, None, None, [], None, "malicious", ["botnet"]),
        (
            4,
            "scan",
            2,
            1,
            1,
            2,
            "twin",
            "dmz",
            ["fw1", "fw2"],
            10.0,
            "malicious",
            ["botnet"],
        ),
    ]


def test_traffic_by_rule(spark, tables):
    def make_doc(**fields):
        return {
            "timestamp": at(0).isoformat(),
            "firewall_vendor": "v",
            "rule_name": "r",
            **fields,
        }

    docs = [
        make_doc(action="DROP", source_ip="1.1.1.1", bytes_sent=5, threat_category=""),
        make_doc(action="allow", source_ip="1.1.1.1", bytes_sent="7"),
        make_doc(action="deny", source_ip="bad"),
        make_doc(timestamp=None),
        make_doc(rule_name=None, action="reset"),
    ]
    rows = [message(n, "firewall-pfsense", doc) for n, doc in enumerate(docs)]
    assert collect_sorted_tuples(
        documents.report_firewall_rule_traffic(spark, tables(topic_messages=rows * 2))
    ) == [
        (day(0), "v", None, 1, 0, 0, 0, None, None),
        (day(0), "v", "r", 2, 1, 1, 1, 12, None),
    ]


def test_node_lookup(spark, tables):
    data_dir = tables(
        raw_events=[event(1, 0, username="root"), event(2, 0, None, username="Root")],
        host_snapshots=[snapshot(1, 0)],
        technique_map=[("scan", "T1"), ("other", None)],
        **make_graph_tables(),
    )
    assert collect_sorted_tuples(graph.look_up_graph_nodes(spark, data_dir)) == [
        ("Asset", "web1", "twin", 7),
        ("Asset", "web1", "web", 6),
        ("Attack", "T1", None, None),
        ("IP", "1.1.1.1", "1.1.1.1", 10),
        ("User", "Root", None, None),
        ("User", "root", "root", 9),
    ]


def test_topology_and_exposure(spark, tables):
    destination = {"destination_ip": "10.0.0.1"}
    events = [
        event(1, 0, severity="High", **destination),
        event(2, None, None, **destination),
        event(3, 0),
    ]
    data_dir = tables(raw_events=events * 2, **make_graph_tables())
    assert collect_sorted_tuples(graph.resolve_honeypot_topology(spark, data_dir)) == [
        ("pot", "dmz", "fw1", "ssh", "10.0.0.0/24", "m1"),
        ("pot", "dmz", "fw2", "ssh", "10.0.0.0/24", None),
    ]
    assert collect_sorted_tuples(graph.report_asset_exposure(spark, data_dir)) == [
        ("idle", None, None, False, 0, 0, 0, 0),
        ("twin", "10.0.0.1", None, False, 0, 2, 1, 1),
        ("web", "10.0.0.1", "high", True, 1, 2, 1, 1),
    ]


def test_incidents_and_sightings(spark, tables):
    def make_indicator(value, confidence):
        return {"type": "ip", "value": value, "confidence": confidence}

    first = {"timestamp": at(5).isoformat(), "severity": "LOW", "confidence": 0.2}
    first |= {
        "siem_vendor": "b",
        "assets_affected": ["y", 3],
        "indicators": make_indicator("a", 0.5),
    }
    second = {
        "timestamp": "never",
        "severity": "High",
        "confidence": "0.7",
        "siem_vendor": "B",
    }
    second |= {
        "assets_affected": "x",
        "indicators": [
            make_indicator("a", 1),
            make_indicator("b", 0.49),
            make_indicator("c", 0.9),
        ],
    }
    docs = [{"correlation_id": "i", **first}, {"correlation_id": "i", **second}, {}]
    events = [
        event(1, 99, "a", destination_ip="a"),
        event(2, 100, "b", destination_ip="a"),
    ]
    data_dir = tables(
        topic_messages=[
            message(n, "siem-elastic", doc, 100 + n) for n, doc in enumerate(docs)
        ]
        * 2,
        raw_events=[*events, *events, event(3, None, "a")],
    )
    assert collect_sorted_tuples(siem.build_siem_incidents(spark, data_dir)) == [
        ("i", 2, at(5), at(5), "high", 0.7, ["B", "b"], ["x", "y"], 3)
    ]
    assert collect_sorted_tuples(siem.find_indicator_sightings(spark, data_dir)) == [
        ("a", at(100), 3, 2, 2, 1, at(99), at(100)),
        ("c", at(101), 0, 0, 0, 0, None, None),
    ]


def test_top_credentials_break_ties_by_name_and_limit_to_ten(spark, tables):
    def make_login(username, password, outcome="failed", **extra_fields):
        fields = {"username": username, "password": password, **extra_fields}
        return {"eventid": f"cowrie.login.{outcome}", **fields}

    logins = [
        make_login("z", "", src_ip="a"),
        make_login("z", "", "SUCCESS", src_ip="a"),
        make_login("A", None),
    ]
    logins += [make_login("u", letter) for letter in "jihgfedcba"] + [
        make_login("u", "j"),
        make_login("U", "z"),
    ]
    result_df = honeypots.report_top_credentials(
        spark, tables(log_lines=map(line, range(99), logins))
    )
    assert collect_sorted_tuples(result_df.drop("received_date")) == [
        (1, "z", "", 2, 1, 1),
        (2, "U", "z", 1, 0, 0),
        *((rank, "u", letter, 1, 0, 0) for rank, letter in enumerate("abcdefgh", 3)),
    ]


def test_anomaly_score_requires_nonzero_baseline_variance(spark, tables):
    hours = [*range(168), 168, 168, 168, 169, 169]
    events = [event(n, hour * HOUR, source_type="siem") for n, hour in enumerate(hours)]
    actual = collect_sorted_tuples(
        detect_volume_anomalies(spark, tables(raw_events=events * 2))
    )
    mean, stddev = 170 / 168, 2 * sqrt(167) / 168
    assert actual[0][2:] == (1, 0.0, 0.0, None, False)
    assert actual[168][2:] == (3, 1.0, 0.0, None, False)
    assert actual[169][2:] == pytest.approx(
        (2, mean, stddev, (2 - mean) / stddev, True)
    )


def test_availability(spark, tables):
    port = {"probes": [(1, True)]}
    process = {"processes": [("broker", None)]}
    rows = [
        snapshot(n, n, **state)
        for n, state in enumerate([port | process, port, port, {}])
    ]
    data_dir = tables(
        host_snapshots=[*rows, rows[0], snapshot(9, DAY, **port, **process)]
    )
    assert collect_sorted_tuples(
        fleet.report_service_availability(
            spark, data_dir, [Service("queue", 1, "broker")]
        )
    ) == [
        ("web1", day(0), "queue", 4, 1, 3, 1, 0.25),
        ("web1", day(1), "queue", 1, 0, 0, 1, 1.0),
    ]


def test_daily_threat_rollup_sums_counts_and_uses_unweighted_mean_risk(spark, tables):
    def make_point(write_id, second, count, risk, tier="hot_data"):
        timestamps = {"written_at": at(second), "point_time": at(second)}
        fields = {"threat_type": "t", "threat_count": count, "risk_score": risk}
        return {
            "write_id": write_id,
            "tier": tier,
            "measurement": "threats",
            **timestamps,
            **fields,
        }

    rows = [
        make_point(1, 0, 50, 99.0),
        make_point(2, 0, 9, 10.0),
        make_point(3, DAY - 1, 1, 30.0),
    ]
    rows += [
        make_point(4, DAY, None, 5.0),
        make_point(5, 2 * DAY, None, None),
        make_point(6, 0, 7, 7.0, "cold"),
    ]
    assert collect_sorted_tuples(
        daily_threat_rollup_stream(spark, tables(measurement_points=rows))
    ) == [
        (day(0), "t", None, 10, 20.0),
        (day(1), "t", None, None, 5.0),
    ]


def test_high_threat_alert_fires_only_when_rate_exceeds_ten_for_two_minutes(
    spark, tables
):
    def make_samples(increment, severity, sensor):
        return make_counter_samples(
            "security_events_total", increment, 450, severity=severity, sensor=sensor
        )

    rows = (
        make_samples(150, "critical", "a")
        + make_samples(151, "critical", "b")
        + make_samples(900, "high", "c")
    )
    alerts_df = dashboard.high_threat_alerts(spark, tables(metric_samples=rows))
    columns = ("series", "active_at", "tick", "alert_state")
    actual = collect_sorted_tuples(
        alerts_df.filter(alerts_df.tick <= at(450)), *columns
    )
    series = "security_events_total{sensor=b,severity=critical}"
    assert actual == [
        (series, at(300), at(tick), "pending" if tick < 420 else "firing")
        for tick in range(300, 451, 15)
    ]


def test_anomalous_ip_alert_fires_only_when_sources_exceed_1000_for_five_minutes(
    spark, tables
):
    rows = make_counter_samples("unique_source_ips", 1000 / 240, 3930, sensor="a")
    rows += make_counter_samples("unique_source_ips", 1001 / 240, 3930, sensor="b")
    alerts_df = dashboard.anomalous_ip_alerts(spark, tables(metric_samples=rows))
    actual = collect_sorted_tuples(
        alerts_df.filter(alerts_df.tick <= at(3930)), "series", "tick", "alert_state"
    )
    assert actual == [
        (
            "unique_source_ips{sensor=b}",
            at(tick),
            "pending" if tick < 3900 else "firing",
        )
        for tick in range(3600, 3931, 15)
    ]


def test_top_sources_sum_series_and_rank_nulls_last_on_ties(spark, tables):
    def make_samples(increment, **labels):
        return make_counter_samples(
            "security_events_total", increment, 15, start=-HOUR, **labels
        )

    rows = (
        make_samples(30)
        + make_samples(15, source_ip="z", sensor="a")
        + make_samples(15, source_ip="z")
    )
    rows += [
        row for source in "ihgfedcba" for row in make_samples(15, source_ip=source)
    ]
    data_dir = tables(metric_samples=rows)
    ranking = [("z", 2.0), (None, 2.0), *((source, 1.0) for source in "abcdefgh")]
    expected = [(rank, *entry) for rank, entry in enumerate(ranking, 1)]
    assert (
        collect_sorted_tuples(dashboard.panel_top_sources(spark, data_dir, at(15)))
        == expected
    )
    timeline_df = dashboard.top_sources_timeline(
        spark, data_dir, at(15), timedelta(seconds=30)
    )
    assert collect_sorted_tuples(timeline_df) == [
        (at(tick), *row) for tick in (0, 15) for row in expected
    ]
