"""Tests for the license scan against a pure-Python reference and on well-known notices."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_ordered,
    generate_text,
    has_python_operator,
    create_documents_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import create_df, get_physical_plan, records, collect_sorted_tuples
from tripline.llm.license_rules import FAMILY_PHRASES, RULES, Rule
from tripline.llm.license_scan import WORD_PATTERN, find_licenses
from tripline.llm.queries import document_licenses

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC-BY-NC-SA; text: cc by 4.0": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public\n * License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "the GNU General Public License as published by\n# the Free Software Foundation, either version"
    " 3 of the License, or\n# (at your option) any later version.": [
        "gpl-3.0-or-later"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Apache nach Hause; submit licenses by Friday.": [],
}


def tokenize(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_detections(words, rules):
    """Match every rule without prefiltering and flag matches suppressed by another match."""
    padded_text = f" {' '.join(words)} "
    matches = [
        (
            padded_text.count(" ", 0, match.start()),
            padded_text.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text)
    ]

    def subsumes(a, b):
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    def overlaps_with_higher_priority(a, b):
        return a[0] < b[1] and b[0] < a[1] and a[2] < b[2]

    outermost = [
        match
        for match in matches
        if not any(subsumes(other, match) for other in matches)
    ]
    unsuppressed = [
        match
        for match in outermost
        if not any(overlaps_with_higher_priority(other, match) for other in outermost)
    ]
    return sorted((*match, match not in unsuppressed) for match in matches)


def detections(spark, texts, rules=RULES):
    detections_per_doc = collect_ordered(
        find_licenses(create_documents_df(spark, texts), rules), "detections"
    )
    return [
        [(d["start"], d["end"], d["rule"], d["suppressed"]) for d in row]
        for row in detections_per_doc
    ]


def test_known_notices_get_most_specific_label(spark):
    result_df = find_licenses(create_documents_df(spark, NOTICES))
    assert dict(zip(NOTICES, collect_ordered(result_df, "licenses"))) == NOTICES
    assert [score > 0 for score in collect_ordered(result_df, "score")] == list(
        map(bool, NOTICES.values())
    )


def test_rule_prefilters_have_no_false_negatives(spark):
    texts = {"MIT or Apache-2.0 or MIT"}
    for pattern in (rule.pattern for rule in RULES if "(?" not in rule.pattern):

        @settings(max_examples=4, database=None, derandomize=True)
        @given(
            st.from_regex(
                pattern.replace(r"\S+", "word").replace(".", " "), fullmatch=True
            )
        )
        def collect_examples(text):
            texts.add(text)

        collect_examples()
    actual = detections(spark, sorted(texts))
    assert actual == [
        brute_force_detections(tokenize(text), RULES) for text in sorted(texts)
    ]
    assert {rule for row in actual for _, _, rule, _ in row} == set(range(len(RULES)))
    assert len(RULES) >= 250


def test_overlap_resolution_matches_brute_force(spark):
    patterns = ["a b", "b c", "c a b c", "b", "a b", "(a )+c", "c (b )+a", "b b c c"]
    rules = [Rule(pattern, (pattern[-1],), pattern, 1.0) for pattern in patterns]
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 120))) for _ in range(150)]
    assert detections(spark, texts, rules) == [
        brute_force_detections(text.split(), rules) for text in texts
    ]


def test_counts_family_phrases_at_any_position(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *FAMILY_PHRASES.values(),
        "CC-BY-NC",
        "MİT License",
        "cc",
        "BY",
        "é",
        "😀",
        "x1",
    ]
    fragments += [" ", " ", "\n", "_", ", ", "\0", "\u00a0"]
    texts = [None, "", *("".join(rng.choices(fragments, k=80)) for _ in range(200))]
    texts += ["MIT license, " * 20_000, generate_text(1, 200_000) + " apache license"]
    data_dir = write_table(
        with_conflicting_columns(create_documents_df(spark, texts)),
        tmp_path,
        "documents",
    )
    for row in records(document_licenses(spark, data_dir)):
        words = tokenize(texts[row["doc_id"]])
        labels_by_offset = {
            offset: label
            for label, phrase in FAMILY_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_offset))
        assert row["first_word"] == min(labels_by_offset, default=None)
        assert row["last_word"] == max(labels_by_offset, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


def test_scan_preserves_rows_without_shuffle_or_python_udfs(spark):
    docs = create_df(
        spark, "doc_id long, text string", [(None, "WTFPL")] * 2 + [(1, None)]
    )
    assert collect_sorted_tuples(
        find_licenses(with_conflicting_columns(docs)),
        "doc_id",
        "n_words",
        "licenses",
        "score",
    ) == [
        (None, 1, ["wtfpl"], 0.8),
        (None, 1, ["wtfpl"], 0.8),
        (1, 0, [], 0.0),
    ]
    assert find_licenses(docs.limit(0)).count() == 0
    scanned_df = find_licenses(spark.range(1).selectExpr("string(id) AS text"))
    assert not has_python_operator(scanned_df) and "Exchange" not in get_physical_plan(
        scanned_df
    )
