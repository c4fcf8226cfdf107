"""Jobs that load and query the entity graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import graph
from tripline.operators.events import filter_with_time_and_ipv4_source
from tripline.operators.graph import Graph
from tripline.operators.graph_algorithms import page_rank, shortest_hops
from tripline.operators.joins import null_safe_anti_join
from tripline.plans.defaults import FIRST_LOAD_END
from tripline.session import cached, resolve_output_root
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.tables import KeyedTable, Table


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from the node and edge input tables."""
    return Graph(
        read_table(spark, data_dir, "graph_nodes"),
        read_table(spark, data_dir, "graph_edges"),
    )


def load_nodes(nodes: Table, conflicts: KeyedTable, submissions: DataFrame) -> None:
    """Append a batch of submissions to the node table and quarantine conflicts.

    The load is idempotent and never modifies existing nodes.
    """
    existing = nodes.read()
    incoming = null_safe_anti_join(submissions, existing, ["submission_id"])
    with cached(graph.merge_nodes(existing, incoming)) as merge_results:
        nodes.append(merge_results.filter(F.col("outcome") == "created"))
        conflicts.upsert(merge_results.filter(F.col("outcome") == "conflict"))


def merge_graph_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge submitted nodes into the graph, enforcing unique IP addresses and asset IDs.

    Submissions are loaded in two batches, in ID order. Returns the outcome of each submission.
    """
    root = resolve_output_root(spark, output_dir)
    nodes = Table(spark, root, layouts.GRAPH_NODES)
    conflicts = KeyedTable(spark, root, layouts.NODE_CONFLICTS)
    submissions = read_table(spark, data_dir, "graph_nodes")
    split_id = int(submissions.agg(F.avg("submission_id")).first()[0] or 0)
    in_first_batch = F.col("submission_id") < split_id
    for batch in (
        submissions.filter(in_first_batch),
        submissions.filter(~in_first_batch),
    ):
        load_nodes(nodes, conflicts, batch)

    created = nodes.read().selectExpr(
        "*",
        "'created' AS outcome",
        "submission_id AS kept_submission_id",
        "false AS props_differ",
    )
    return created.unionByName(
        conflicts.read().withColumn("outcome", F.lit("conflict"))
    ).select(
        "submission_id", *graph.NODE_ID, "outcome", "kept_submission_id", "props_differ"
    )


def load_graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store edges, quarantining those that reference a missing node."""
    root = resolve_output_root(spark, output_dir)
    edges = Table(spark, root, layouts.GRAPH_EDGES)
    rejects = Table(spark, root, layouts.REJECTED_EDGES)
    with cached(graph.validate_edges(read_graph(spark, data_dir))) as validated:
        edges.replace(validated.filter(F.col("outcome") == "loaded"))
        rejects.replace(validated.filter(F.col("outcome") != "loaded"))
    return (
        edges.read().withColumn("outcome", F.lit("loaded")).unionByName(rejects.read())
    )


def look_up_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up graph nodes for the IP addresses, users, techniques and hosts in telemetry."""
    raw_events = read_table(spark, data_dir, "raw_events")
    keys_by_label = {
        "IP": raw_events.select("source_ip"),
        "User": raw_events.select("username"),
        "Attack": read_table(spark, data_dir, "technique_map").select("technique_id"),
        "Asset": read_table(spark, data_dir, "host_snapshots").select("host_name"),
    }
    return graph.lookup_nodes(read_table(spark, data_dir, "graph_nodes"), keys_by_label)


def resolve_honeypot_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each honeypot's subnet and the firewalls that protect it."""
    return graph.resolve_topology(read_graph(spark, data_dir))


def upsert_entity_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Upsert "targeted", "tried" and "used" relationships from events, in two loads.

    The node table receives both submitted nodes and nodes referenced only by events. Each load's
    new events are staged first, and each staged load is then merged exactly once. This makes loads
    idempotent and lets the next run complete an interrupted one.
    """
    root = resolve_output_root(spark, output_dir)
    staged = Table(spark, root, layouts.GRAPHED_EVENTS)
    nodes = Table(spark, root, layouts.EVENT_NODES)
    edges = KeyedTable(spark, root, layouts.EVENT_EDGES)
    submissions = read_table(spark, data_dir, "graph_nodes")
    submitted_nodes = submissions.select(*graph.NODE_ID).dropna()
    targets = graph.build_relation_targets(
        submissions, read_table(spark, data_dir, "technique_map")
    )

    events = filter_with_time_and_ipv4_source(read_table(spark, data_dir, "raw_events"))
    in_first_batch = F.col("ingested_at") < first_load_end
    for batch in (events.filter(in_first_batch), events.filter(~in_first_batch)):
        staged.append_new(batch)
    for load_id in sorted(set(staged.loads()) - set(edges.loads())):
        with cached(
            graph.build_event_relationships(staged.read_load(load_id), targets)
        ) as updates:
            nodes.append_new(
                submitted_nodes.union(graph.extract_endpoint_nodes(updates)), load_id
            )
            edges.merge(updates, graph.merge_relationships, load_id)
    return edges.read()


def report_asset_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attack volume, user access and protection status for each asset."""
    raw_events = read_table(spark, data_dir, "raw_events")
    return graph.measure_exposure(read_graph(spark, data_dir), raw_events)


def compute_lateral_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every asset reachable from a honeypot's subnet, with its minimum hop count."""
    network = read_graph(spark, data_dir)
    connections = network.links("Asset", "CONNECTS_TO", "Asset")
    reachable_assets = shortest_hops(graph.find_entry_assets(network), connections)
    return reachable_assets.toDF("asset_key", "hops", "entry_key")


def compute_asset_centrality(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Score assets by PageRank over their connections to prioritize hardening."""
    network = read_graph(spark, data_dir)
    connections = network.links("Asset", "CONNECTS_TO", "Asset").filter("src != dst")
    ranked = page_rank(network.nodes("Asset"), connections, damping, tolerance)
    return ranked.withColumnRenamed("key", "asset_key")
