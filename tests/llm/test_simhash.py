"""Tests for SimHash fingerprinting and near-duplicate linking against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    min_label_by_component,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import create_df, collect_sorted_tuples
from tripline.llm.queries import text_duplicates
from tripline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_texts,
)

DOCUMENTS_SCHEMA = "doc_id long, text string"


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(values, radius):
    index_pairs = combinations(range(len(values)), 2)
    return [
        (a, b) for a, b in index_pairs if (values[a] ^ values[b]).bit_count() <= radius
    ]


def make_corpus():
    base_text = generate_text(1, 400)
    texts = [generate_text(seed) for seed in range(40)] + [
        f"{base_text} {generate_text(n, n)}" for n in range(40)
    ]
    texts += [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "ONE",
        "É a\u00a0b\x1c",
        "é a b",
        "a b c d",
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[5]),
        (None, "alone"),
        (7, "same id"),
    ]


def test_long_text_is_fingerprinted_without_truncation():
    text = generate_text(1, 70_000) + " " + "X" * 600_000 + " end"
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    ids, texts = zip(*make_corpus())
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = min_label_by_component(ids, find_pairs_within_radius(fingerprints, 3))
    data_dir = write_table(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, make_corpus())),
        tmp_path,
        "documents",
    )
    actual = collect_sorted_tuples(text_duplicates(spark, data_dir))
    assert Counter(actual) == Counter(
        zip(ids, (f"{simhash:016x}" for simhash in fingerprints), groups)
    )
    assert (
        len({simhash for simhash, group in zip(fingerprints, groups) if group == 40})
        > 5
    )


@pytest.mark.parametrize(
    "radius, cell_variants", [(0, 99), (1, 99), (3, 2**21), (3, 900), (4, 9000)]
)
def test_connected_components_match_brute_force_within_hamming_radius(
    spark, radius, cell_variants
):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted(set(values))
    index_by_node = {
        int(value): i
        for i, value in enumerate(np.array(values, np.uint64).view(np.int64))
    }
    nodes_df = create_df(spark, "node long", [(value,) for value in index_by_node])
    edges = collect_sorted_tuples(link_fingerprints(nodes_df, radius, cell_variants))
    index_pairs = [(index_by_node[src], index_by_node[dst]) for src, dst in edges]
    assert min_label_by_component(values, index_pairs) == min_label_by_component(
        values, find_pairs_within_radius(values, radius)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    ids, texts = zip(*make_corpus())
    pairs = find_pairs_within_radius([reference_fingerprint(text) for text in texts], 3)
    first_indices = set(min_label_by_component(range(len(ids)), pairs))
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_corpus())
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        make_corpus()[i] for i in first_indices
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert (
        find_near_duplicate_texts(docs_df).count()
        == drop_near_duplicates(docs_df).count()
        == 0
    )
