"""Tests for entity graph loading, and for graph algorithms against reference results."""

import random

import numpy as np
import pytest

from tests.support import (
    append_input_file,
    at,
    crash_after_commit,
    event,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripline.operators import graph_algorithms
from tripline.operators.context import network_context
from tripline.operators.graph import Graph
from tripline.plans.graph import (
    compute_asset_centrality,
    upsert_entity_graph,
    load_graph_edges,
    load_nodes,
)
from tripline.session import scratch_table
from tripline.sources import layouts
from tripline.sources.tables import KeyedTable, Table

EDGES_SCHEMA = "src string, dst string"


def node(submission_id, label, key, **props):
    return submission_id, at(0), label, key, list(props.items())


def exact_page_rank(keys, edges):
    adjacency = np.zeros((len(keys), len(keys)))
    for src, dst in edges:
        adjacency[keys.index(dst), keys.index(src)] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(keys)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(keys, np.linalg.solve(coefficients, np.full(len(keys), 0.15 / len(keys))))
    )


def test_load_nodes_keeps_existing_nodes_and_records_conflicts(spark, tmp_path):
    nodes = Table(spark, str(tmp_path), layouts.GRAPH_NODES)
    conflicts = KeyedTable(spark, str(tmp_path), layouts.NODE_CONFLICTS)
    first_batch = [
        node(5, "IP", "a", x="1", y=None),
        node(6, "User", "u"),
        node(7, "IP", None),
    ]
    second_batch = [
        node(1, "IP", "a", y=None, x="1"),
        node(2, "IP", "a"),
        node(3, "User", "u"),
    ]
    for batch in (first_batch, second_batch, second_batch):
        load_nodes(nodes, conflicts, create_df(spark, "graph_nodes", batch))
    assert collect_sorted_tuples(nodes.read(), "submission_id") == [
        (3,),
        (5,),
        (6,),
        (7,),
    ]
    columns = ("submission_id", "kept_submission_id", "props_differ")
    assert collect_sorted_tuples(conflicts.read(), *columns) == [
        (1, 5, False),
        (2, 5, True),
    ]


def test_edge_load_deduplicates_and_quarantines_dangling_edges(spark, tmp_path):
    append_input_file(
        tmp_path,
        "graph_nodes",
        [node(1, "IP", "a"), node(2, "IP", "a"), node(3, "IP", None)],
    )
    endpoints = [("a", "a"), ("a", "a"), ("a", "A"), (None, "z")]
    edges = [
        (n, at(n), "IP", src, "KNOWS", "IP", dst)
        for n, (src, dst) in enumerate(endpoints)
    ]
    append_input_file(tmp_path, "graph_edges", edges)
    for _ in range(2):
        load_graph_edges(spark, str(tmp_path), str(tmp_path))
    stored_df = Table(spark, str(tmp_path), layouts.GRAPH_EDGES).read()
    assert collect_sorted_tuples(stored_df, "dst_key", "reports", "last_seen") == [
        ("a", 2, at(1))
    ]
    rejected_df = Table(spark, str(tmp_path), layouts.REJECTED_EDGES).read()
    assert collect_sorted_tuples(rejected_df, "dst_key", "outcome") == [
        ("A", "missing_target"),
        ("z", "missing_source"),
    ]


def test_graph_upsert_recovers_from_crash_without_double_counting(spark, tmp_path):
    old_event = event(
        1, -864_000, destination_ip="host", username="root", event_type="scan"
    )
    append_input_file(
        tmp_path,
        "raw_events",
        [old_event, old_event, event(2, 0, destination_ip="host", username="")],
    )
    append_input_file(
        tmp_path,
        "graph_nodes",
        [node(n, "Asset", k, address="host") for n, k in enumerate("ab")],
    )
    append_input_file(
        tmp_path, "technique_map", [("scan", "T1"), ("scan", "T1"), ("scan", None)]
    )
    crash = crash_after_commit(lambda path: path.endswith("event_nodes/load=2"))
    with crash, pytest.raises(RuntimeError, match="simulated crash"):
        upsert_entity_graph(spark, str(tmp_path), str(tmp_path))
    edges_df = upsert_entity_graph(spark, str(tmp_path), str(tmp_path))

    assert collect_sorted_tuples(edges_df, "rel", "dst_key", "event_count") == [
        ("TARGETED", "a", 2),
        ("TARGETED", "b", 2),
        ("TRIED", "root", 1),
        ("USED", "T1", 1),
    ]
    event_nodes_df = Table(spark, str(tmp_path), layouts.EVENT_NODES).read()
    asset_nodes = [("Asset", "a"), ("Asset", "b")]
    assert collect_sorted_tuples(event_nodes_df) == [
        *asset_nodes,
        ("Attack", "T1"),
        ("IP", "1.1.1.1"),
        ("User", "root"),
    ]


def test_most_specific_subnet_does_not_inherit_parent_firewalls(spark):
    nodes = [
        node(1, "Subnet", "wide", cidr="10.0.0.0/16"),
        node(2, "Subnet", "narrow", cidr="10.0.1.0/24"),
        node(3, "Subnet", "narrow", cidr="10.0.2.0/24"),
        node(4, "Firewall", "main"),
    ]
    edges = [
        (1, at(0), "Subnet", "wide", "PROTECTED_BY", "Firewall", key)
        for key in ("main", "gone")
    ]
    graph = Graph(
        create_df(spark, "graph_nodes", nodes),
        create_df(spark, "graph_edges", edges * 2),
    )
    events_df = create_df(
        spark, "destination_ip string", [("10.0.1.1",), ("10.0.2.1",), (None,)]
    )
    assert collect_sorted_tuples(
        network_context(events_df, graph), "subnet", "firewalls"
    ) == [
        (None, []),
        ("narrow", []),
        ("wide", ["main"]),
    ]


def test_shortest_hops_traverses_long_path_and_breaks_ties_by_smallest_origin(spark):
    path = [f"n{i}" for i in range(9)]
    edges = [
        ("b", "n0"),
        ("c", "n0"),
        ("a", "b"),
        ("n0", "n0"),
        ("n8", "a"),
        ("apart", "n3"),
    ]
    edges_df = create_df(spark, EDGES_SCHEMA, [*edges, *zip(path, path[1:])])
    hops_df = graph_algorithms.shortest_hops(
        create_df(spark, "key string", zip("abc")), edges_df
    )
    assert collect_sorted_tuples(hops_df) == [
        *[(key, 0, key) for key in "abc"],
        *[(key, hops, "b") for hops, key in enumerate(path, 1)],
    ]


def test_connected_components_on_shuffled_path_star_and_cycle(spark):
    keys = [f"k{i:03}" for i in range(90)]
    random.Random(8).shuffle(keys)
    path = keys[:50]
    star = keys[50:85]
    cycle = keys[85:]
    edges = [
        *zip(path, path[1:]),
        *[(key, star[0]) for key in star],
        *zip(cycle, cycle[1:] + cycle),
    ]
    components_df = graph_algorithms.connected_components(
        create_df(spark, EDGES_SCHEMA, edges * 2)
    )
    expected = [
        (key, min(component)) for component in (path, star, cycle) for key in component
    ]
    assert collect_sorted_tuples(components_df) == sorted(expected)


def test_page_rank_with_sharded_hub_sinks_and_isolated_nodes(spark):
    rng = random.Random(9)
    keys = [f"k{i:02}" for i in range(40)]
    edges = {tuple(rng.sample(keys[:30], 2)) for _ in range(120)}
    edges |= {("k00", key) for key in keys[1:35]}
    scores_df = graph_algorithms.page_rank(
        create_df(spark, "key string", zip(keys)),
        create_df(spark, EDGES_SCHEMA, edges),
        0.85,
        1e-3,
        links_per_shard=5,
    )
    assert dict(collect_sorted_tuples(scores_df, "key", "score")) == pytest.approx(
        exact_page_rank(keys, edges), 1e-3
    )


def test_page_rank_does_not_broadcast_edges_or_scores(spark, monkeypatch):
    plans = []

    def scratch_table_spy(df):
        plans.append(get_physical_plan(df))
        return scratch_table(df)

    monkeypatch.setattr(graph_algorithms, "scratch_table", scratch_table_spy)
    keys_df = create_df(spark, "key string", zip("abc"))
    scores_df = graph_algorithms.page_rank(
        keys_df, create_df(spark, EDGES_SCHEMA, zip("abc", "bca")), 0.85, 1e-3
    )
    assert dict(collect_sorted_tuples(scores_df, "key", "score")) == pytest.approx(
        dict.fromkeys("abc", 1 / 3)
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_centrality_ignores_self_loops_duplicates_and_dangling_edges(spark, tmp_path):
    append_input_file(
        tmp_path, "graph_nodes", [node(n, "Asset", key) for n, key in enumerate("abca")]
    )
    pairs = ["ab", "ab", "aa", "az"]
    edges = [
        (n, at(0), "Asset", a, "CONNECTS_TO", "Asset", b)
        for n, (a, b) in enumerate(pairs)
    ]
    append_input_file(tmp_path, "graph_edges", edges)
    scores = exact_page_rank(list("abc"), ["ab"])
    assert collect_sorted_tuples(compute_asset_centrality(spark, str(tmp_path))) == [
        (key, *degrees, pytest.approx(scores[key], 1e-3))
        for key, degrees in {"a": (0, 1), "b": (1, 0), "c": (0, 0)}.items()
    ]
