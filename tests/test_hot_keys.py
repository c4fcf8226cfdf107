"""Tests for data skew: a hot key with a third of all rows must be split across tasks."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_tuples
from tripline.functions.times import HOUR
from tripline.operators import chains, joins, timeline
from tripline.operators.graph import Graph
from tripline.session import settings

NUM_ROWS = 60_000
# Make Spark plan the small test dataset as it would a large one on a cluster.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def events(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "id AS event_id",
            "if(id % 3 = 0, 'hot', string(id % 1000)) AS source_ip",
            "timestamp_seconds(id * 10) AS event_time",
            "1 AS rank",
        )


def max_partition_share(df, *computed_cols):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), *computed_cols).toPandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


def test_trailing_aggregates_split_hot_key_across_partitions(events):
    window = timeline.TrailingWindow(["source_ip"], "event_time", HOUR)
    aggregates = {"latest": timeline.greatest(F.col("event_id"))}
    result_df = timeline.trailing_aggregates(events, F.lit(True), window, aggregates)
    assert max_partition_share(result_df, "latest") < 0.1


def test_with_previous_splits_hot_key_across_partitions(events):
    result_df = timeline.with_previous(events, ["source_ip"], ["event_time"], [])
    assert max_partition_share(result_df, "previous") < 0.1


def test_long_chain_is_split_across_partitions(events):
    assert (
        max_partition_share(
            chains.with_chain_start(events, chains.CHAIN_GAP), "started_at"
        )
        < 0.1
    )


def test_non_broadcast_lookup_join_splits_hot_key_across_partitions(events):
    counts_df = joins.prepare_lookup_side(
        events.groupBy("source_ip").count(), limit_bytes=0
    )
    assert max_partition_share(events.join(counts_df, "source_ip", "left"), "*") < 0.1


def test_sharded_join_handles_skew_on_both_sides(events):
    subset_df = events.where("event_id < 1500").select("source_ip", "event_id")
    joined_df = joins.sharded_join(
        subset_df, subset_df.toDF("source_ip", "other"), "source_ip", 5
    )
    assert max_partition_share(joined_df) < 0.15


def test_graph_links_use_skew_join_for_hub_node(events):
    nodes_df = events.selectExpr(
        "event_id AS submission_id", "'Asset' AS node_label", "source_ip AS node_key"
    )
    edges_df = events.selectExpr(
        "'Asset' AS src_label",
        "source_ip AS src_key",
        "'CONNECTS_TO' AS rel",
        "'Asset' AS dst_label",
        "string(event_id) AS dst_key",
    )
    links_df = Graph(nodes_df, edges_df).links("Asset", "CONNECTS_TO", "Asset")
    assert collect_sorted_tuples(links_df) and "skew=true" in get_physical_plan(
        links_df
    )
