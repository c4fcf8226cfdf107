"""Entity graph: node and edge loading, and non-iterative, join-based queries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.severity import is_severe
from tripline.functions.values import map_lookup
from tripline.operators.events import deduplicate_events
from tripline.operators.joins import prepare_lookup_side, union_by_name

# Node labels whose keys must be unique.
UNIQUE_LABELS = ("IP", "Asset")

# Relationship types derived from events, mapped to their destination node labels.
EVENT_RELATIONS = {"TARGETED": "Asset", "TRIED": "User", "USED": "Attack"}

NODE_ID = ["node_label", "node_key"]
EDGE_ID = ("src_label", "src_key", "rel", "dst_label", "dst_key")


@dataclass(frozen=True)
class Graph:
    """A deduplicated view of submitted nodes and reported edges, excluding dangling edges."""

    submissions: DataFrame
    reports: DataFrame

    def nodes(self, label: str, *props: str) -> DataFrame:
        """Return each ``key`` for a label, with the given properties from its first submission."""
        return get_first_submissions(self.submissions, label, *props).drop(
            "submission_id"
        )

    def links(self, src_label: str, rel: str, dst_label: str) -> DataFrame:
        """Return a relationship's distinct ``(src, dst)`` key pairs where both endpoints exist."""
        edge_filter = (
            (F.col("src_label") == src_label)
            & (F.col("rel") == rel)
            & (F.col("dst_label") == dst_label)
        )
        links = (
            self.reports.filter(edge_filter)
            .selectExpr("src_key AS src", "dst_key AS dst")
            .distinct()
        )
        for endpoint, label in (("src", src_label), ("dst", dst_label)):
            links = links.join(self.nodes(label).toDF(endpoint), endpoint, "left_semi")
        return links.select("src", "dst")


def get_first_submissions(submissions: DataFrame, label: str, *props: str) -> DataFrame:
    """Return each ``key`` for a label, with the ID and given properties of its first submission.

    Including the label in the grouping forces a separate shuffle for a later join on the key,
    which lets Spark split the skewed partition of a high-degree node.
    """
    first_props = [
        F.min_by(F.try_element_at("props", F.lit(name)), "submission_id").alias(name)
        for name in props
    ]
    return (
        submissions.filter(
            (F.col("node_label") == label) & F.col("node_key").isNotNull()
        )
        .groupBy("node_label", F.col("node_key").alias("key"))
        .agg(F.min("submission_id").alias("submission_id"), *first_props)
        .drop("node_label")
    )


def merge_nodes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming submission as ``created`` or ``conflict``.

    For labels with unique keys, a stored node takes precedence, then the first submission.
    """
    must_be_unique = (
        F.col("node_label").isin(*UNIQUE_LABELS) & F.col("node_key").isNotNull()
    )
    new_nodes = incoming.filter(must_be_unique).withColumn("is_new", F.lit(True))
    existing_nodes = stored.filter(must_be_unique).join(new_nodes, NODE_ID, "left_semi")
    candidates = new_nodes.unionByName(
        existing_nodes.withColumn("is_new", F.lit(False))
    )
    sorted_props = F.coalesce(F.sort_array(F.map_entries("props")), F.array())
    duplicate_keys = (
        candidates.groupBy(*NODE_ID)
        .agg(
            F.min(
                F.struct("is_new", "submission_id", sorted_props.alias("entries"))
            ).alias("winner"),
            F.count("*").alias("claims"),
        )
        .filter(F.col("claims") > 1)
    )
    retained_id = F.coalesce("winner.submission_id", "submission_id")
    is_conflict = retained_id != F.col("submission_id")
    return incoming.join(prepare_lookup_side(duplicate_keys), NODE_ID, "left").select(
        *incoming.columns,
        F.when(is_conflict, "conflict").otherwise("created").alias("outcome"),
        retained_id.alias("kept_submission_id"),
        (is_conflict & (sorted_props != F.col("winner.entries"))).alias("props_differ"),
    )


def validate_edges(graph: Graph) -> DataFrame:
    """Aggregate reports per distinct edge and check that both of its endpoints exist."""
    edges = graph.reports.groupBy(*EDGE_ID).agg(
        F.count("*").alias("reports"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    nodes = prepare_lookup_side(
        graph.submissions.select(*NODE_ID, F.lit(True).alias("found")).distinct()
    )
    joined = edges
    for endpoint in ("src", "dst"):
        join_keys = [f"{endpoint}_label", f"{endpoint}_key"]
        joined = joined.join(
            nodes.toDF(*join_keys, f"{endpoint}_found"), join_keys, "left"
        )
    outcome = (
        F.when(F.col("src_found").isNull(), "missing_source")
        .when(F.col("dst_found").isNull(), "missing_target")
        .otherwise("loaded")
    )
    return joined.select(*edges.columns, outcome.alias("outcome"))


def lookup_nodes(
    submissions: DataFrame, values_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up nodes by label, matching assets on hostname and all other labels on key.

    Each label maps to a single-column DataFrame of lookup values. An unmatched value yields one
    row with a null ``node_key`` and ``submission_id``.
    """

    def match_nodes(label: str, values: DataFrame) -> DataFrame:
        lookup_key = "hostname" if label == "Asset" else "key"
        nodes = get_first_submissions(submissions, label, "hostname").select(
            F.col(lookup_key).alias("lookup_value"),
            F.col("key").alias("node_key"),
            "submission_id",
        )
        distinct_values = values.toDF("lookup_value").dropna().distinct()
        matches = distinct_values.join(nodes, "lookup_value", "left")
        return matches.select(F.lit(label).alias("node_label"), "*")

    return union_by_name(
        *[match_nodes(label, values) for label, values in values_by_label.items()]
    )


def resolve_topology(graph: Graph) -> DataFrame:
    """Return every path from a honeypot through its subnet to a firewall that protects it."""
    deployed_in = graph.links("Honeypot", "DEPLOYED_IN", "Subnet").toDF(
        "honeypot", "subnet"
    )
    protected_by = graph.links("Subnet", "PROTECTED_BY", "Firewall").toDF(
        "subnet", "firewall"
    )
    return (
        deployed_in.join(protected_by, "subnet")
        .join(graph.nodes("Subnet", "cidr").toDF("subnet", "cidr"), "subnet")
        .join(
            graph.nodes("Honeypot", "type").toDF("honeypot", "honeypot_type"),
            "honeypot",
        )
        .join(
            graph.nodes("Firewall", "model").toDF("firewall", "firewall_model"),
            "firewall",
        )
        .select(
            "honeypot", "subnet", "firewall", "honeypot_type", "cidr", "firewall_model"
        )
    )


def find_entry_assets(graph: Graph) -> DataFrame:
    """Return the keys of assets that share a subnet with a honeypot."""
    subnets = graph.links("Honeypot", "DEPLOYED_IN", "Subnet").select("dst")
    asset_links = graph.links("Asset", "DEPLOYED_IN", "Subnet").join(
        subnets, "dst", "left_semi"
    )
    return asset_links.select(F.col("src").alias("key")).distinct()


def measure_exposure(graph: Graph, raw_events: DataFrame) -> DataFrame:
    """Compute each asset's firewall coverage, number of users with access and attack counts."""
    protected_subnets = graph.links("Subnet", "PROTECTED_BY", "Firewall").select(
        F.col("src").alias("dst")
    )
    protected_assets = (
        graph.links("Asset", "DEPLOYED_IN", "Subnet")
        .join(protected_subnets, "dst", "left_semi")
        .select(F.col("src").alias("key"), F.lit(True).alias("protected"))
        .distinct()
    )
    user_counts = (
        graph.links("User", "HAS_ACCESS", "Asset")
        .groupBy(F.col("dst").alias("key"))
        .agg(F.count("*").alias("users_with_access"))
    )
    events = deduplicate_events(
        raw_events.filter(F.col("destination_ip").isNotNull()),
        F.col("destination_ip").alias("address"),
        "source_ip",
        is_severe(F.col("severity")).alias("severe"),
    )
    attack_counts = events.groupBy("address").agg(
        F.count("*").alias("event_count"),
        F.count_if("severe").alias("severe_events"),
        F.count_distinct("source_ip").alias("sources"),
    )
    count_columns = ("users_with_access", "event_count", "severe_events", "sources")
    return (
        graph.nodes("Asset", "address", "criticality")
        .join(protected_assets, "key", "left")
        .join(user_counts, "key", "left")
        .join(prepare_lookup_side(attack_counts), "address", "left")
        .select(
            F.col("key").alias("asset_key"),
            "address",
            "criticality",
            F.col("protected").isNotNull().alias("protected"),
            *[F.zeroifnull(name).alias(name) for name in count_columns],
        )
    )


def build_relation_targets(
    submissions: DataFrame, technique_map: DataFrame
) -> DataFrame:
    """Map addresses to assets and event types to techniques for ``build_event_relationships``."""
    assets = get_first_submissions(submissions, "Asset", "address")
    targets = assets.selectExpr(
        "'TARGETED' AS rel", "address AS value", "key AS dst_key"
    ).union(technique_map.selectExpr("'USED'", "event_type", "technique_id"))
    return prepare_lookup_side(targets.dropna().distinct())


def build_event_relationships(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Build relationships from source IPs to assets, users and techniques, with event counts.

    Events are pre-aggregated by source and value before the join fans them out.
    """
    unpivot_expr = """stack(3, 'TARGETED', destination_ip, 'TRIED', nullif(username, ''),
        'USED', event_type) AS (rel, value)"""
    dst_key = F.when(F.col("rel") == "TRIED", F.col("value")).otherwise(
        F.col("dst_key")
    )
    return merge_relationships(
        events.selectExpr("source_ip", "event_time", unpivot_expr)
        .filter(F.col("value").isNotNull())
        .groupBy("source_ip", "rel", "value")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .join(targets, ["rel", "value"], "left")
        .withColumns(
            {"dst_key": dst_key, "dst_label": map_lookup(F.col("rel"), EVENT_RELATIONS)}
        )
        .filter(F.col("dst_key").isNotNull())
    )


def merge_relationships(relationships: DataFrame) -> DataFrame:
    """Merge partial aggregates of the same relationship computed from disjoint sets of events."""
    return relationships.groupBy("source_ip", "rel", "dst_key", "dst_label").agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def extract_endpoint_nodes(relationships: DataFrame) -> DataFrame:
    """Return the IP, user and technique endpoints of relationships, without deduplicating."""

    def build_node(label: Column, key: str) -> Column:
        return F.struct(label.alias("node_label"), F.col(key).alias("node_key"))

    nodes = F.array(
        build_node(F.lit("IP"), "source_ip"), build_node(F.col("dst_label"), "dst_key")
    )
    return relationships.select(F.inline(nodes)).filter(F.col("node_label") != "Asset")
