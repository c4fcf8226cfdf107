"""Tests for attack chains, source profiles and triage context."""

import random
from collections import Counter
from itertools import combinations

from tests.support import (
    append_input_file,
    at,
    event,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripline.operators import chains, context
from tripline.plans.chains import attack_chains
from tripline.sources.inputs import read_table
from tripline.streaming.attackers import (
    attack_chains_stream,
    source_profile_upsert_stream,
)
from tripline.streaming.job import StreamOptions

CHAIN_EVENTS = [
    event(2, 0, event_type="login", severity="LOW", destination_ip="b"),
    event(1, 0, event_type="scan", severity="high ", destination_ip="a"),
    event(3, 1800),
    event(4, 3599, event_type="scan", destination_ip="a"),
]
UNCHAINED_EVENTS = [
    event(5, 5399.5, event_type="alone"),
    event(6, 0, "::1"),
    event(7, 1, "::1"),
]


def test_gap_equal_to_limit_does_not_split_chain(spark, tmp_path):
    append_input_file(tmp_path, "raw_events", (CHAIN_EVENTS + UNCHAINED_EVENTS) * 2)
    technique_rows = [
        ("scan", "T2"),
        ("scan", "T2"),
        ("login", "T1"),
        ("login", None),
        ("SCAN", "T3"),
    ]
    append_input_file(tmp_path, "technique_map", technique_rows)
    for _ in range(2):
        chains_df = attack_chains(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted_tuples(chains_df.drop("chain_id")) == [
        ("1.1.1.1", at(0), 4, ["scan", "login"], ["T1", "T2"], "low", 59, ["a", "b"])
    ]


def test_null_event_type_extends_chain_but_is_excluded_from_transitions(spark):
    transitions_df = chains.compute_step_transitions(
        create_df(spark, "raw_events", CHAIN_EVENTS + UNCHAINED_EVENTS),
        chains.CHAIN_GAP,
    )
    assert collect_sorted_tuples(transitions_df) == [
        ("login", "scan", 1, 1, 1.0, 3599.0),
        ("scan", "login", 1, 1, 1.0, 0.0),
    ]


def test_frequent_patterns_match_brute_force(spark):
    rng = random.Random(6)
    sequences = [rng.sample("abcdef", rng.randrange(6)) for _ in range(93)]
    sequences += [list("ghijklmnopq")] * 7
    support_counts = Counter(
        p for s in sequences for n in range(2, len(s) + 1) for p in combinations(s, n)
    )
    sequences_df = create_df(
        spark, "attack_sequence array<string>", [(sequence,) for sequence in sequences]
    )
    assert collect_sorted_tuples(
        chains.mine_frequent_patterns(sequences_df, 0.07, 2)
    ) == sorted(
        (">".join(steps), len(steps), n, n / 100)
        for steps, n in support_counts.items()
        if n >= 7
    )
    assert (
        collect_sorted_tuples(
            chains.mine_frequent_patterns(sequences_df.limit(1), 0.07, 2)
        )
        == []
    )


def test_late_event_merges_two_stored_chains(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    initial_events = [event(n, second) for n, second in enumerate([0, 1, 3601, 3602])]
    for batch in (initial_events, [event(9, 1801, severity="High"), initial_events[0]]):
        append_input_file(tmp_path, "raw_events", batch)
        chains_df = attack_chains_stream(spark, str(tmp_path), options)
    assert collect_sorted_tuples(chains_df) == [("1.1.1.1", at(0), at(3602), 5, "high")]


def test_out_of_order_event_does_not_overwrite_last_event_type(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    latest_events = [event(2, 9, event_type="tied", source_type="siem"), event(3, 9)]
    older_event = event(
        4, 0, event_type="old", source_type="firewall", risk_score=float("nan")
    )
    for batch in (latest_events, [older_event, *latest_events]):
        append_input_file(tmp_path, "raw_events", batch)
        profiles_df = source_profile_upsert_stream(spark, str(tmp_path), options)
    assert collect_sorted_tuples(profiles_df) == [
        ("1.1.1.1", at(0), at(9), 3, None, None, None, ["firewall", "siem"])
    ]


def test_related_events_include_lookback_start_and_exclude_equal_timestamps(spark):
    rows = [event(1, 0, severity="high", risk_score=5.0), event(2, 0), event(3, 3600)]
    rows.append(event(4, 3600, severity="CRITICAL"))
    related_df = context.related_events(create_df(spark, "raw_events", rows * 2))
    assert collect_sorted_tuples(related_df.drop("source_ip", "event_time")) == [
        (1, 0, 0, None, None),
        (4, 2, 1, 5.0, 2),
    ]


def test_metrics_lookup_uses_snapshots_under_five_minutes_old(spark):
    rows = [
        event(n, second, destination_ip="a")
        for n, second in enumerate([-1, 0, 299, 300])
    ]
    snapshots = [
        {"snapshot_id": 1, "host_ip": "a", "taken_at": at(0), "cpu_percent": 50.0},
        {"snapshot_id": 2, "host_ip": "a", "taken_at": at(0)},
        {"snapshot_id": 3, "taken_at": at(0)},
    ]
    events_df = create_df(spark, "raw_events", [*rows, event(9, 0)])
    result_df = context.lookup_system_metrics(
        events_df, create_df(spark, "host_snapshots", snapshots)
    )
    assert collect_sorted_tuples(result_df, "event_id", "snapshot_id") == [
        (0, None),
        (1, 2),
        (2, 2),
        (3, None),
    ]
    assert result_df.filter("cpu_percent IS NOT NULL").isEmpty()


def test_build_chains_scans_events_once(spark, sample_dir):
    input_dfs = [
        read_table(spark, sample_dir, name) for name in ("raw_events", "technique_map")
    ]
    plan = get_physical_plan(chains.build_chains(*input_dfs, chains.CHAIN_GAP))
    assert plan.count("raw_events.parquet") == 1 and "SortMergeJoin" not in plan
