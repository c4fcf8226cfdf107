"""Splits exact block quotas across shards using a tree of multivariate hypergeometric draws.

Based on Sanders et al., "Efficient Parallel Random Sampling" (2018). Uses only built-in SQL
functions, and each draw is deterministic given the seed and its position in the tree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.expressions import let

# The support is truncated to this many standard deviations, plus this many values, on each side of
# the mean. The remaining tail probability is far below double precision.
_SUPPORT_RADIUS = 12
_LEVELS_PER_SHUFFLE = 8


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each ``block`` in ``[0, blocks)`` of each ``source_no``.

    Shard sizes differ by at most one block. Each shard gets a contiguous range of each source's
    blocks, so blocks should be numbered in random order.
    """
    full_quota = _quota_struct(
        F.col("source_no"), F.lit(0).cast("long"), F.col("blocks")
    )
    nodes = quotas.filter("blocks > 0").agg(
        F.lit(0).alias("low"),
        F.lit(n_shards).alias("high"),
        F.sort_array(F.collect_list(full_quota)).alias("quotas"),
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).filter("low < high")
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "low"
            )
    blocks = nodes.selectExpr("low AS shard", "inline(quotas)").selectExpr(
        "source_no", "explode(sequence(first, first + blocks - 1)) AS block", "shard"
    )
    # Exploded from a single row, so Spark would underestimate its size and pick a broadcast join.
    return blocks.hint("merge")


def hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    Of the ``population`` items, ``successes`` count as a success. ``seed`` is a hash that determines
    the result. Uses the Gumbel-max trick: one pass over the support accumulates log probabilities
    from the ratios of consecutive terms, adds Gumbel noise and takes the argmax.
    """
    failures = population - successes
    rate = successes / F.greatest(population, F.lit(1))
    radius = _SUPPORT_RADIUS * (F.sqrt(draws * rate * (1 - rate)) + 1)
    low = F.greatest(F.lit(0), draws - failures, F.floor(draws * rate - radius))
    high = F.least(successes, draws, F.ceil(draws * rate + radius))

    def make_state(log_prob: Column, score: Column, value: Column) -> Column:
        best = F.struct(score.alias("score"), value.alias("value"))
        return F.struct(log_prob.alias("odds"), best.alias("best"))

    def update_state(acc: Column, value: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, value), 12) + 0.5) / 2**52
        numer = (successes - value).cast("double") * (draws - value)
        denom = (value + 1).cast("double") * (failures - draws + value + 1)
        updated = make_state(
            acc.odds + F.log(numer / denom), acc.odds - F.log(-F.log(uniform)), value
        )
        return let(
            updated,
            lambda state: state.withField("best", F.greatest(acc.best, state.best)),
        )

    initial = make_state(F.lit(0.0), F.lit(float("-inf")), low)
    return F.aggregate(F.sequence(low, high), initial, update_state).best.value


def _quota_struct(source_no: Column, first: Column, blocks: Column) -> Column:
    return F.struct(
        source_no.alias("source_no"), first.alias("first"), blocks.alias("blocks")
    )


def _split_node(seed: int) -> Column:
    """Split a node into two children, sampling the left child's blocks from each source in turn."""
    low = F.col("low")
    high = F.col("high")
    quotas = F.col("quotas")
    middle = F.shiftright(low + high, 1)
    n_blocks = F.aggregate(quotas.blocks, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("total"), draws.alias("wanted"), counts.alias("taken")
        )

    def draw(acc: Column, quota: Column) -> Column:
        draw_seed = F.xxhash64(F.lit(seed), low, high, quota.source_no)
        return let(
            hypergeometric(quota.blocks, acc.total, acc.wanted, draw_seed),
            lambda count: make_state(
                acc.total - quota.blocks,
                acc.wanted - count,
                F.concat(acc.taken, F.array(count)),
            ),
        )

    def make_node(start: Column, end: Column, child_quotas: Column) -> Column:
        child_quotas = F.filter(child_quotas, lambda quota: quota.blocks > 0)
        return F.struct(
            start.alias("low"), end.alias("high"), child_quotas.alias("quotas")
        )

    def make_left_quota(quota: Column, count: Column) -> Column:
        return _quota_struct(quota.source_no, quota.first, count)

    def make_right_quota(quota: Column, count: Column) -> Column:
        return _quota_struct(quota.source_no, quota.first + count, quota.blocks - count)

    n_left = F.call_function("div", n_blocks * (middle - low), high - low)
    return let(
        F.aggregate(
            quotas, make_state(n_blocks, n_left, F.array().cast("array<long>")), draw
        ).taken,
        lambda left_counts: F.array(
            make_node(low, middle, F.zip_with(quotas, left_counts, make_left_quota)),
            make_node(middle, high, F.zip_with(quotas, left_counts, make_right_quota)),
        ),
    )
