"""Mixes sources to target weights, with built-in SQL functions only.

Each source's documents are randomly permuted, once for every epoch that its target needs, and the
words up to the target are split into blocks. A binary tree over the output shards then splits
these block quotas: each node assigns its left child a multivariate hypergeometric sample of its
blocks. The shards get the same composition as under a global shuffle, but blocks are never sorted
globally, and document text is shuffled only after its shard is known.

All randomness comes from hashes of the rows and the seed, so reruns and retries are deterministic.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.corpus import (
    document_key,
    fetch_documents,
    text_or_empty,
    flatten_struct,
)
from tripline.llm.splitting_tree import split_quotas
from tripline.operators.joins import prepare_lookup_side
from tripline.session import scratch_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each tree node holds one quota per source, and the sources table is broadcast.
MAX_SOURCES = 100_000

_KEY_COLUMNS = ("source", "text")
_REPEATS_PER_ARRAY = 2**16


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and their shard assignments, without document text.

    ``documents`` has one row per input row: its ``key``, its ``repeat`` index among the key's
    ``repeats`` duplicates, its ``source`` and ``size``, the ``source_size`` and the source's
    ``target``. ``draws`` has one row per output row: ``key``, ``repeat``, ``repeats``, ``size``,
    ``epoch``, ``shard`` and ``lot``, the random sort key within the shard.
    """

    documents: DataFrame
    draws: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 4096,
    shard_words: int = 2**23,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, by ``weight`` per ``source``.

    Targets are capped at ``max_epochs`` times the source's size; the excess is redistributed to the
    other sources by weight. Documents are sampled whole, and their sample counts within a source
    differ by at most one. A source misses its target by at most half a document, and usually by a
    few words.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null or blank text has size 0 and is never sampled.
    Duplicate rows and rows with a null id each count as a document, and empty input gives an empty
    plan. Only ``doc_id``, ``source`` and ``text`` are read. Raises ``ValueError`` if there are more
    than ``MAX_SOURCES`` weighted sources.
    """
    doc_sizes = scratch_table(_compute_document_sizes(docs))
    sources = scratch_table(_source_totals(doc_sizes, weights))
    is_eligible = (F.col("weight") > 0) & (F.col("source_size") > 0)
    total_words, n_sources = sources.agg(
        F.sum("source_size"), F.count_if(is_eligible)
    ).first()
    if n_sources > MAX_SOURCES:
        raise ValueError(f"Cannot mix {n_sources} sources; the most is {MAX_SOURCES}")
    budget = share * (total_words or 0)
    targets = scratch_table(
        _capped_targets(sources.filter(is_eligible), budget, max_epochs)
    )

    stream = scratch_table(_build_permuted_streams(doc_sizes, targets, seed))
    quotas = targets.select(
        "source_no", F.ceil(F.col("target") / block_words).alias("blocks")
    )
    blocks = split_quotas(quotas, max(1, ceil(budget / shard_words)), seed)
    draws = (
        _select_up_to_target(stream)
        .withColumn("block", F.expr(f"start div {block_words}"))
        .join(blocks, ["source_no", "block"])
        .withColumn("lot", F.xxhash64("lot", "shard"))
        .select("key", "repeat", "repeats", "size", "epoch", "shard", "lot")
    )
    stats = sources.join(
        F.broadcast(targets.select("origin", "target")), "origin", "left"
    )
    stats = stats.select(
        "origin", "source_size", F.coalesce("target", F.lit(0.0)).alias("target")
    )
    documents = doc_sizes.join(prepare_lookup_side(stats), "origin").select(
        "*", "origin.source"
    )
    return MixPlan(documents.drop("origin"), scratch_table(draws))


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the planned rows of ``docs`` in order, with ``epoch``, ``shard`` and ``position``.

    Existing columns with those names are replaced. Rows with the same id, source and text are
    treated as duplicates, and an arbitrary one represents them all.
    """
    sort_cols = ("lot", "key", "repeat", "epoch")
    sampled = fetch_documents(docs, document_key(*_KEY_COLUMNS), plan.draws)
    # The window alone would suffice, but Spark prunes it if the caller drops the position column.
    shuffled = sampled.repartition("shard").sortWithinPartitions("shard", *sort_cols)
    position = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_cols)) - 1
    with_position = shuffled.withColumn("position", position)
    return flatten_struct(with_position, "document", "epoch", "shard", "position")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute each row's key and word count, numbering duplicates by count to avoid a sort."""
    size = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    last_repeat = F.col("repeats") - 1
    chunk_starts = F.sequence(F.lit(0), last_repeat, F.lit(_REPEATS_PER_ARRAY))
    repeat_ids = F.sequence(
        "first", F.least(F.col("first") + _REPEATS_PER_ARRAY - 1, last_repeat)
    )
    return (
        docs.select(
            document_key(*_KEY_COLUMNS).alias("key"),
            _null_safe_source_key(),
            size.alias("size"),
        )
        .groupBy("key", "origin", "size")
        .agg(F.count("*").alias("repeats"))
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("repeat", F.explode(repeat_ids))
        .drop("first")
    )


def _source_totals(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.select(
        _null_safe_source_key(), F.col("weight").cast("double")
    )
    return (
        doc_sizes.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            F.count("size").alias("n_docs"),
            F.nanvl(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
    )


def _capped_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: each target is ``min(cap, level * weight)``.

    With sources sorted by cap per weight, assuming that only a given prefix is capped never
    overestimates the level, and one prefix is exact. The level is thus the maximum over prefixes.
    """
    cap = F.col("source_size") * max_epochs
    order = Window.orderBy(cap / F.col("weight"), "origin")
    capped = F.coalesce(
        F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    uncapped_weight = F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.max("level").over(Window.partitionBy())
    return (
        sources.withColumn("level", (budget - capped) / uncapped_weight)
        .withColumn("target", F.least(cap, level * F.col("weight")))
        .withColumn("source_no", F.row_number().over(Window.orderBy("origin")))
    )


def _build_permuted_streams(
    doc_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Permute each source's documents per epoch and add their cumulative word offset, ``start``.

    Each epoch is hash-partitioned into independently sorted slices, and only the slice totals are
    accumulated per source. Both windows hold only about the square root of a source's document
    count per partition.
    """
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    slice_keys = ["source_no", "epoch", "slice"]
    sliced = (
        doc_sizes.filter("size > 0")
        .join(F.broadcast(targets.filter("target > 0")), "origin")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("lot", F.xxhash64(F.lit(seed), "key", "repeat", "epoch"))
        .withColumn("slice", F.pmod("lot", F.ceil(F.sqrt("n_docs"))))
        .select(*slice_keys, "lot", "key", "repeat", "repeats", "size", "target")
    )
    by_source = Window.partitionBy("source_no").orderBy("epoch", "slice")
    by_slice = Window.partitionBy(*slice_keys).orderBy("lot", "key", "repeat")
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("size").alias("words"))
        .select(
            *slice_keys,
            (F.sum("words").over(by_source) - F.col("words")).alias("offset"),
        )
    )
    return (
        sliced.withColumn("start", F.sum("size").over(by_slice) - F.col("size"))
        .join(offsets, slice_keys)
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("slice", "offset")
    )


def _select_up_to_target(stream: DataFrame) -> DataFrame:
    """Select the documents that end within the target, plus a few later ones to fill the gap.

    Only the first remaining document of each size is a candidate. This bounds the collected list:
    a source has at most ``sqrt(2 * words)`` distinct sizes, regardless of its document count.
    """
    start = F.col("start")
    size = F.col("size")
    target = F.col("target")
    within_target = start + size <= target
    overflow = stream.filter(~within_target)
    cutoffs = overflow.filter(start <= target).select(
        "source_no", start.alias("filled")
    )
    row = F.struct(*stream.columns).withField("start", F.col("filled"))
    fillers = (
        overflow.join(F.broadcast(cutoffs), "source_no")
        .withColumn("gap", target - F.col("filled"))
        .filter(size < 2 * F.col("gap"))
        .groupBy("source_no", "gap", "size")
        .agg(F.min_by(row, "start").alias("row"))
        .groupBy("source_no", "gap")
        .agg(F.collect_list("row").alias("rows"))
        .withColumn(
            "sizes",
            F.explode(
                F.array(_approximate_subset_sum(F.col("rows.size"), F.col("gap")))
            ),
        )
        .select(
            F.inline(
                F.filter("rows", lambda doc: F.array_contains("sizes", doc["size"]))
            )
        )
    )
    return stream.filter(within_target).unionByName(fillers)


def _approximate_subset_sum(sizes: Column, gap: Column) -> Column:
    """Pick distinct sizes whose sum is at least as close to ``gap`` as any single size.

    Sizes are added greedily in descending order if they fit. The closest candidate is returned.
    """

    def make_subset(error: Column, selected: Column) -> Column:
        return F.struct(error.alias("miss"), selected.alias("taken"))

    def make_state(greedy: Column, best: Column) -> Column:
        return F.struct(greedy.alias("fitting"), best.alias("best"))

    def merge(acc: Column, size: Column) -> Column:
        greedy = acc.fitting
        candidate = make_subset(
            F.abs(greedy.miss - size), F.array_append(greedy.taken, size)
        )
        return make_state(
            F.when(size <= greedy.miss, candidate).otherwise(greedy),
            F.least(acc.best, candidate),
        )

    empty = make_subset(gap, F.array().cast("array<long>"))
    return F.aggregate(
        F.sort_array(sizes, asc=False), make_state(empty, empty), merge
    ).best.taken
