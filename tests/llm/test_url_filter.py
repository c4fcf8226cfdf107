"""Tests for URL rules and host reputation, using synthetic sites."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_ordered, with_conflicting_columns, write_table
from tests.support import create_df, records, collect_sorted_tuples
from tripline.llm.queries import page_verdicts
from tripline.llm.url_filter import (
    UrlRule,
    beta_lower_bound,
    filter_urls,
    compute_host_reputation,
)

PAGES_SCHEMA = "page_id long, url string"
OUTCOMES_SCHEMA = "url string, bad boolean"


def make_outcomes(host, bad_count, good_count):
    return [(f"https://{host}/", True)] * bad_count + [
        (f"https://{host}/", False)
    ] * good_count


def test_verdict_uses_longest_matching_rule_and_falls_back_to_labels(spark, tmp_path):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/a://b": ("É.com", "/de/a://b", "com/de/", "block"),
        "://com/fr/\n": ("com", "/fr/\n", "com/fr/", "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    for doc_id in range(100, 140):
        host, verdict = ("spam.net", "block") if doc_id < 120 else ("fine.net", "allow")
        expected[f"http://{host}/{doc_id}.html?page=2"] = (
            host,
            f"/{doc_id}.html",
            None,
            verdict,
        )
    labels = [
        (n, None if n % 2 else int(n >= 120), int(n < 120)) for n in range(100, 140)
    ]
    write_table(
        create_df(spark, "doc_id long, quality int, toxic int", labels * 2),
        tmp_path,
        "labels",
    )
    data_dir = write_table(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, enumerate(expected))),
        tmp_path,
        "pages",
    )
    actual = collect_sorted_tuples(
        page_verdicts(spark, data_dir), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_verdict_uses_host_history_and_falls_back_to_sibling_hosts(spark):
    outcomes = make_outcomes("slip.good3.com", 1, 0)
    outcomes += make_outcomes("giant.com", 20_000, 0) + [
        (None, True),
        ("https://good1.com/", None),
    ]
    for i in range(12):
        outcomes += make_outcomes(f"h{i}.farm.com", 17 + i % 4, 3 - i % 4)
        for subdomain in ("www", "blog", "shop"):
            outcomes += make_outcomes(f"{subdomain}.good{i}.com", i % 3, 20)
    expected = {
        "https://user@H1.farm.com.:8080/": "block",
        "https://unseen.farm.com/": "block",
        "https://unseen.farm.com/pardoned": "allow",
        "https://slip.good3.com/": "allow",
        "https://giant.com/": "block",
        "https://unseen.com/": "allow",
        "https://" + "long." * 50_000 + "net/": "allow",
    }
    pages_df = create_df(spark, PAGES_SCHEMA, enumerate(expected))
    rules = [
        UrlRule("allow", "farm.com", "/pardon"),
        UrlRule("block", "farm.com", "/pardon"),
    ]
    verdicts_df = filter_urls(
        pages_df, create_df(spark, OUTCOMES_SCHEMA, outcomes), rules
    )
    assert collect_ordered(verdicts_df, "verdict", "page_id") == list(expected.values())
    assert all(
        0 <= row["lower_bound"] <= row["bad_rate"] < 1 for row in records(verdicts_df)
    )

    updated_outcomes_df = create_df(
        spark, OUTCOMES_SCHEMA, outcomes + make_outcomes("unseen.farm.com", 0, 80)
    )
    assert collect_ordered(
        filter_urls(pages_df, updated_outcomes_df), "verdict", "page_id"
    )[:2] == ["block", "allow"]


def test_prior_is_recovered_and_shrinkage_reduces_error(spark):
    rng = random.Random(1)
    true_rates = {f"h{i}.site.com": rng.betavariate(4, 16) for i in range(1500)}
    outcomes = [
        (f"x://{h}", rng.random() < p) for h, p in true_rates.items() for _ in range(10)
    ]
    hosts = records(
        compute_host_reputation(create_df(spark, OUTCOMES_SCHEMA, outcomes))
    )
    assert hosts[0]["alpha"] + hosts[0]["beta"] - 10 == pytest.approx(20, rel=0.25)
    shrunk_squared_error = sum(
        (host["bad_rate"] - true_rates[host["site"]]) ** 2 for host in hosts
    )
    raw_squared_error = sum(
        (host["bad"] / host["pages"] - true_rates[host["site"]]) ** 2 for host in hosts
    )
    assert shrunk_squared_error < raw_squared_error / 2
    coverage = np.mean(
        [host["lower_bound"] <= true_rates[host["site"]] for host in hosts]
    )
    assert coverage == pytest.approx(0.95, abs=0.025)


def test_domain_is_public_suffix_plus_one_label(spark):
    expected = [
        ("10.0.0.1", "10.0.0.1", ""),
        ("[::1]", "[::1]", ""),
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("a.someone.github.io", "someone.github.io", "github.io"),
        ("localhost", "localhost", "localhost"),
        ("www.taco.de", "taco.de", "de"),
    ]
    outcomes_df = create_df(
        spark, OUTCOMES_SCHEMA, [(f"http://{row[0]}:80/", None) for row in expected]
    )
    assert (
        collect_sorted_tuples(
            compute_host_reputation(outcomes_df), "site", "domain", "suffix"
        )
        == expected
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [(a, b) for a in (1e-9, 0.3, 1.0, 4.0, 900.0) for b in (1.0, 6.0, 2000.0)]
    shapes_df = create_df(spark, "a double, b double", shapes)
    for a, b, bound in collect_sorted_tuples(
        shapes_df, "a", "b", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    ):
        quantile = np.quantile(np.random.default_rng(1).beta(a, b, 200_000), 0.05)
        assert bound == pytest.approx(quantile, abs=0.01)


def test_pages_are_allowed_when_outcomes_are_empty(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [(None, "http://a.com/")] * 2)
    )
    empty_outcomes_df = create_df(spark, OUTCOMES_SCHEMA, [])
    verdicts_df = filter_urls(pages_df, empty_outcomes_df)
    assert (
        collect_sorted_tuples(verdicts_df, "host", "verdict", "site")
        == [("a.com", "allow", "extra")] * 2
    )
    assert filter_urls(pages_df.limit(0), empty_outcomes_df).count() == 0
