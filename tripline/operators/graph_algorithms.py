"""Iterative graph algorithms over an edge list with ``src`` and ``dst`` columns.

Each runs until convergence rather than for a fixed number of passes. Every pass is checkpointed to
a scratch table in shared storage, which truncates lineage and limits recomputation after an
executor failure to one pass.
"""

from itertools import count
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.joins import union_by_name
from tripline.session import scratch_table

ITERATIONS_PER_PASS = 6
# Nodes above this out-degree have their links sharded across tasks to limit skew.
LINKS_PER_SHARD = 100_000

_MAX_LEVELS_APART = 8


def shortest_hops(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Run a breadth-first search, returning each reachable ``key`` and its distance in ``hops``.

    ``origin`` is the smallest start key at that distance.
    """
    links = scratch_table(links)
    levels = [
        scratch_table(start_nodes.selectExpr("key", "0 AS hops", "key AS origin"))
    ]
    for hops in count(1):
        frontier = levels[-1]
        visited = union_by_name(*levels)
        if frontier.isEmpty():
            return visited
        if len(levels) == _MAX_LEVELS_APART:
            levels = [scratch_table(visited)]
        neighbours = (
            links.join(frontier.withColumnRenamed("key", "src"), "src")
            .groupBy(F.col("dst").alias("key"))
            .agg(F.lit(hops).alias("hops"), F.min("origin").alias("origin"))
        )
        levels.append(scratch_table(neighbours.join(visited, "key", "left_anti")))


def page_rank(
    keys: DataFrame,
    links: DataFrame,
    damping: float,
    tolerance: float,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute ``in_links``, ``out_links`` and the PageRank ``score`` for each ``key``.

    Dangling nodes distribute their score evenly across all nodes. The relative error of every
    score is at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping must lie between 0 and 1")
    links = scratch_table(links)
    num_shards = F.floor(F.col("out_links") / links_per_shard) + 1
    nodes = scratch_table(
        _compute_degrees(keys, links).withColumn("shards", num_shards)
    )
    sharded_links = scratch_table(_build_sharded_links(links, nodes))

    scores = nodes.selectExpr("*", "1.0D AS score", "1.0D AS change")
    while True:
        num_nodes, total_score, dangling_score, max_change = scores.selectExpr(
            "count(*)", "sum(score)", "sum(if(out_links = 0, score, 0))", "max(change)"
        ).first()
        # This bounds the mean length of the paths contributing to any node's score. The remaining
        # error is at most the last pass's change times the passes needed for that many steps.
        path_bound = log(max(num_nodes, 1)) / -log(damping) + 1 / (1 - damping)
        if (
            num_nodes == 0
            or max_change * path_bound / ITERATIONS_PER_PASS <= tolerance / 2
        ):
            normalised_score = (
                F.col("score") / F.lit(total_score).cast("double")
            ).alias("score")
            return scores.select("key", "in_links", "out_links", normalised_score)
        base_score = (
            (1 - damping) * total_score + damping * dangling_score
        ) / num_nodes
        scores = scratch_table(
            _propagate_scores(scores, sharded_links, base_score, damping)
        )


def _compute_degrees(keys: DataFrame, links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "stack(2, src, 0, 1, dst, 1, 0) AS (key, arrives, leaves)"
    )
    return (
        endpoints.union(keys.selectExpr("key", "0", "0"))
        .groupBy("key")
        .agg(F.sum("arrives").alias("in_links"), F.sum("leaves").alias("out_links"))
    )


def _build_sharded_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each link's shard, its weight (1 / source out-degree) and its target's shard count."""
    nodes = nodes.hint("merge")
    return (
        links.join(nodes.withColumnRenamed("key", "src"), "src")
        .selectExpr(
            "src",
            "pmod(xxhash64(dst), shards) AS shard",
            "1 / out_links AS share",
            "dst",
        )
        .join(nodes.selectExpr("key AS dst", "shards"), "dst")
    )


def _propagate_scores(
    scores: DataFrame, sharded_links: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Run several PageRank iterations in a single plan that shuffles the links only once.

    Every node receives ``base_score`` in each iteration. Its magnitude only scales the solution,
    so it can stay fixed for a pass. Sort-merge join hints prevent broadcasts, which would collect
    the links or all scores on the driver in every pass or iteration.
    """
    base_scores = scores.select("key", "shards", F.lit(base_score).alias("score"))
    contribution = (F.col("score") * F.col("share") * damping).alias("score")
    current = scores
    for _ in range(ITERATIONS_PER_PASS):
        current = (
            current.selectExpr(
                "key AS src", "explode(sequence(0, shards - 1)) AS shard", "score"
            )
            .join(sharded_links.hint("merge"), ["src", "shard"])
            .select("dst", "shards", contribution)
            .union(base_scores)
            .groupBy("dst", "shards")
            .sum("score")
            .toDF("key", "shards", "score")
        )
    return (
        scores.selectExpr("key", "in_links", "out_links", "score AS before")
        .join(current.hint("merge"), "key")
        .withColumn("change", F.abs(1 - F.col("before") / F.col("score")))
        .drop("before")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``key`` with the smallest key in its ``component``, ignoring direction.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star centred on its smallest key.
    Path lengths halve in each pass. Edges always point from the larger key to the smaller one.
    """
    ordered_links = links.selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    edges = scratch_table(ordered_links.filter("high != low").distinct())
    while True:
        neighbourhoods = scratch_table(
            edges.selectExpr("stack(2, high, low, low, low) AS (key, candidate)")
            .groupBy("key")
            .agg(F.min("candidate").alias("component"), F.count("*").alias("degree"))
        )
        if neighbourhoods.filter("component < key AND degree > 1").isEmpty():
            return neighbourhoods.drop("degree")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = edges.join(neighbourhoods.withColumnRenamed("key", "low"), "low")
        large_star = scratch_table(
            large_star.selectExpr("high", "component AS low").distinct()
        )
        # Small-star: connect each node and its smaller neighbours to the smallest among them.
        min_neighbours = scratch_table(
            large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        )
        edges = scratch_table(
            large_star.join(min_neighbours, "high")
            .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
            .distinct()
        )
