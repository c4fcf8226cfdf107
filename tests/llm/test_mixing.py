"""Tests for source mixing and the splitting tree that assigns blocks to shards."""

import random
from collections import Counter
from itertools import product
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.llm.support import has_python_operator, with_conflicting_columns, write_table
from tests.support import create_df, records, collect_sorted_tuples
from tripline.llm.mixing import apply_mix, plan_mix
from tripline.llm.queries import cycling_weights, source_mix
from tripline.llm.splitting_tree import hypergeometric, split_quotas

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
QUOTAS_SCHEMA = "source_no int, blocks long"
SMALL_MIX_OPTIONS = {"block_words": 50, "shard_words": 2000}


def make_corpus():
    """Build a skewed corpus with hot, tiny, zero-word and null sources, duplicates and null ids."""
    rng = random.Random(1)
    sources = ["hot"] * 500 + ["B"] * 150 + ["é"] * 120 + [None] * 100 + ["a"] * 3
    rows = [
        (doc_id, source, "w\t" * rng.randint(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, "blank", " "),
        (901, "B", None),
        (902, "hot", "x\u00a0y " * 3000),
    ]
    return rows + edge_cases + [rows[510]] * 2 + [(None, "B", "no id")] * 2


def compute_expected_targets(sizes, weights):
    targets, budget, uncapped = {}, sum(sizes.values()), set(sizes)
    while True:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets
        targets |= {source: 3 * sizes[source] for source in over_cap}
        budget, uncapped = (
            budget - sum(targets[source] for source in over_cap),
            uncapped - over_cap,
        )


def test_sampled_sizes_approximate_capped_targets(spark, tmp_path):
    data_dir = write_table(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, make_corpus())),
        tmp_path,
        "documents",
    )
    rows = records(source_mix(spark, data_dir))
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, _, text in make_corpus()
    )
    weights = {"B": 1, "a": 2, "blank": 3, "hot": 1, "é": 2, None: 3}
    rows_by_source = {
        source: [row for row in rows if row["source"] == source] for source in weights
    }
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_expected_targets(sizes, weights)
    assert targets["a"] == 3 * sizes["a"] and targets["hot"] < sizes["hot"]
    for source, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        abs_error = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert abs_error <= max(row["size"] for row in source_rows) / 2
        sample_counts = {
            row["taken"] / row["size"] for row in source_rows if row["size"]
        } or {0}
        assert (
            sample_counts <= {0, 1, 2, 3}
            and max(sample_counts) - min(sample_counts) <= 1
        )


def test_short_documents_fill_budget_when_long_document_does_not_fit(spark):
    sizes = [*range(1, 61), 100_000]
    sources = "abcdefgh"
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(product(sources, sizes))
    ]
    weights_df = create_df(
        spark, "source string, weight int", [(source, 1) for source in sources]
    )
    plan = plan_mix(
        create_df(spark, DOCUMENTS_SCHEMA, rows), weights_df, share=1500 / sum(sizes)
    )
    sampled_docs = collect_sorted_tuples(plan.draws, "key.doc_id", "size")
    assert len(set(sampled_docs)) == len(sampled_docs)
    for source in sources:
        sampled_words = sum(
            size for doc_id, size in sampled_docs if rows[doc_id][1] == source
        )
        assert sampled_words == pytest.approx(1500, abs=15)


def test_mix_is_shuffled_into_balanced_shards_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [row for row in make_corpus() if row[0] != 902]
        )
    )

    def run_mix(df, **options):
        plan = plan_mix(df, cycling_weights(df), **SMALL_MIX_OPTIONS, **options)
        mixed_df = apply_mix(df, plan)
        assert sorted(mixed_df.columns) == sorted(
            df.columns
        ) and not has_python_operator(mixed_df)
        rows = collect_sorted_tuples(
            mixed_df, "shard", "position", "doc_id", "source", "text"
        )
        assert len(rows) == plan.draws.count()
        return rows

    mixed_rows = run_mix(docs)
    assert mixed_rows == run_mix(docs.repartition(5)) != run_mix(docs, seed=7)
    words_per_shard = Counter()
    rows_per_shard = Counter()
    for shard, position, _, _, text in mixed_rows:
        assert position == rows_per_shard[shard]
        rows_per_shard[shard] += 1
        words_per_shard[shard] += len(text.split())
    assert len(words_per_shard) > 5 and max(words_per_shard.values()) < 1.2 * min(
        words_per_shard.values()
    )
    assert (
        sum(a[3] != b[3] for a, b in zip(mixed_rows, mixed_rows[1:]))
        > len(mixed_rows) / 2
    )


def test_excludes_sources_without_positive_weight(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, source, "one two") for doc_id, source in enumerate("abcde")],
    )
    weight_rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 0.0),
        ("c", None),
        ("d", float("nan")),
        ("z", 5.0),
    ]
    plan = plan_mix(docs, create_df(spark, "source string, weight double", weight_rows))
    assert collect_sorted_tuples(apply_mix(docs, plan), "doc_id", "epoch") == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]
    assert collect_sorted_tuples(
        plan.documents.filter("target > 0"), "source", "target"
    ) == [("a", 6.0)]


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    plan = plan_mix(docs, cycling_weights(docs))
    assert (plan.documents.count(), apply_mix(docs, plan).count()) == (len(rows), 0)


@pytest.mark.parametrize("n_shards", [1, 7, 300])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, n_shards):
    quotas = {1: 900, 2: 1, 3: 0, 4: 350}
    assignments = collect_sorted_tuples(
        split_quotas(create_df(spark, QUOTAS_SCHEMA, quotas.items()), n_shards, seed=1)
    )
    assert [row[:2] for row in assignments] == [
        (s, b) for s, n in quotas.items() for b in range(n)
    ]
    shard_sizes = Counter(shard for _, _, shard in assignments)
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def draws(spark, n_successes, population_size, n_draws, n_samples):
    params = (
        F.lit(count).cast("long") for count in (n_successes, population_size, n_draws)
    )
    samples_df = spark.range(n_samples).select(
        hypergeometric(*params, F.xxhash64("id"))
    )
    return [value for (value,) in samples_df.collect()]


@pytest.mark.parametrize(
    "marked, total, drawn", [(7, 20, 12), (18, 20, 5), (0, 9, 4), (5, 5, 5)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, drawn):
    observed_counts = Counter(draws(spark, marked, total, drawn, 20_000))
    for value in range(drawn + 1):
        probability = (
            comb(marked, value)
            * comb(total - marked, drawn - value)
            / comb(total, drawn)
        )
        assert observed_counts[value] / 20_000 == pytest.approx(
            probability, abs=0.012 if probability else 0
        )


def test_hypergeometric_sampling_scales_to_billions_of_blocks(spark):
    samples = draws(spark, 10**6, 10**10, 5 * 10**9, 60)
    stddev = (sum((value - 500_000) ** 2 for value in samples) / len(samples)) ** 0.5
    assert stddev == pytest.approx(500, rel=0.3)
