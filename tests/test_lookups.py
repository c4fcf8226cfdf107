"""Tests for IP address lookups and join helpers."""

import random
import re
from datetime import timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    evaluate,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripline.operators import enrichment, joins
from tripline.operators.ranges import RangeLookup


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_range_lookup_resolves_overlaps_with_either_join_strategy(spark, limit, join):
    rng = random.Random(5)
    starts = rng.sample(range(60_000), 80)
    ranges = [
        (rank, start, start + rng.choice([-1, 0, 9, 300, 5000]))
        for rank, start in enumerate(starts)
    ]
    ip_ints = [
        abs(bound + offset)
        for _, *bounds in ranges
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    ranges_df = create_df(spark, "rank int, ip_start bigint, ip_end bigint", ranges)
    addresses_df = create_df(
        spark, "number int, ip string", [(n, str(IPv4Address(n))) for n in ip_ints]
    )

    result_df = RangeLookup(ranges_df, F.col("rank"), F.col("rank"), limit).attach(
        addresses_df, "ip", "found"
    )

    assert join in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert collect_sorted_tuples(result_df, "number", "found") == [
        (
            ip_int,
            min(
                (rank for rank, low, high in ranges if low <= ip_int <= high),
                default=None,
            ),
        )
        for ip_int in sorted(ip_ints)
    ]


def test_range_lookup_handles_many_ranges_in_one_block(spark):
    rng = random.Random(6)
    starts = [rng.randrange(4000, 8100) for _ in range(30_000)]
    ranges = [
        (rank, start, start + rng.randrange(1 + rank // 200))
        for rank, start in enumerate(starts)
    ]
    ranges.append((len(ranges), 3000, 9000))
    expected = dict.fromkeys(range(2990, 9010))
    for rank, low, high in reversed(ranges):
        expected |= dict.fromkeys(range(low, high + 1), rank)
    ranges_df = create_df(spark, "rank int, ip_start bigint, ip_end bigint", ranges)
    addresses_df = create_df(
        spark, "number int, ip string", [(n, str(IPv4Address(n))) for n in expected]
    )

    result_df = RangeLookup(ranges_df, F.col("rank"), F.col("rank")).attach(
        addresses_df, "ip", "found"
    )

    assert collect_sorted_tuples(result_df, "number", "found") == list(expected.items())


def test_geo_lookup_uses_matching_range_with_highest_start(spark):
    ranges = [(-5, 999, "Wide", "Far", 1.0, 2.0), (10, 19, None, None, None, None)]
    events_df = create_df(
        spark, "source_ip string", [("0.0.0.19",), ("0.0.0.20",), ("::1",), (None,)]
    )
    enriched_df = enrichment.enrich_geo(
        events_df, enrichment.build_geo_lookup(create_df(spark, "geo_ranges", ranges))
    )
    assert collect_sorted_tuples(enriched_df, "source_ip", "geolocation.*") == [
        (None, None, None, None, None),
        ("0.0.0.19", None, None, 0.0, 0.0),
        ("0.0.0.20", "Wide", "Far", 1.0, 2.0),
        ("::1", None, None, None, None),
    ]


def test_reputation_uses_first_matching_cidr_not_longest_prefix(spark):
    cidr_blocks = [
        (1, "10.1.1.1/16", "malicious", ["malformed"], 1.0),
        (2, "10.1.0.0/16", None, None, None),
        (3, "10.1.1.0/24", "trusted", ["office"], 0.9),
    ]
    events_df = create_df(spark, "source_ip string", [("10.1.1.1",), ("10.2.0.0",)])
    assert collect_sorted_tuples(
        enrichment.enrich_reputation(
            events_df, create_df(spark, "cidr_reputation", cidr_blocks)
        )
    ) == [
        ("10.1.1.1", 2, None, [], None),
        ("10.2.0.0", None, "unknown", [], 0.0),
    ]


def test_builtin_reputation_flags_two_private_cidr_blocks(spark):
    matching_ips = ["10.0.0.0", "10.255.255.255", "192.168.0.0", "192.168.255.255"]
    unmatched_ips = [
        "11.0.0.0",
        "192.169.0.0",
        "172.16.0.1",
        "::1",
        "010.0.0.1",
        "10.0.0.256",
        "",
        None,
    ]
    reputations = evaluate(
        spark,
        "string",
        matching_ips + unmatched_ips,
        enrichment.builtin_reputation(F.col("value")),
    )
    assert [tuple(reputation.values()) for reputation in reputations] == (
        [("suspicious", ["internal"], 0.7)] * len(matching_ips)
        + [("unknown", [], 0.0)] * len(unmatched_ips)
    )


def test_sharded_join_matches_regular_join(spark):
    df = create_df(
        spark,
        "key string, id int",
        [(key, n) for n, key in enumerate("a" * 20 + "bbc")],
    )
    left_df = df.toDF("key", "one")
    right_df = df.toDF("key", "other")
    assert collect_sorted_tuples(
        joins.sharded_join(left_df, right_df, "key", 3)
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))


def test_null_safe_joins_match_null_keys(spark):
    left_df = create_df(spark, "key string", [("a",), ("b",), (None,)])
    right_df = left_df.filter("key IS NULL OR key = 'a'")
    assert collect_sorted_tuples(
        joins.null_safe_semi_join(left_df, right_df, ["key"])
    ) == [(None,), ("a",)]
    assert collect_sorted_tuples(
        joins.null_safe_anti_join(left_df, right_df, ["key"])
    ) == [("b",)]


def test_outlier_timestamp_does_not_widen_time_filter_to_full_history(spark):
    def create_days_df(*day_offsets):
        return create_df(
            spark, "time timestamp", [(at(offset * 86_400),) for offset in day_offsets]
        )

    def collect_in_range(reference_df, margin=timedelta(0)):
        ranges = joins.compute_time_ranges(reference_df, "time", margin)
        assert len(ranges) <= 32
        return set(
            collect_sorted_tuples(
                joins.filter_by_time_ranges(create_days_df(*range(100)), "time", ranges)
            )
        )

    assert collect_in_range(create_days_df(-20_000, 90), timedelta(days=1)) == set(
        collect_sorted_tuples(create_days_df(89, 90, 91))
    )
    matched_days = collect_in_range(create_days_df(-20_000, *range(10, 91, 2)))
    assert (
        set(collect_sorted_tuples(create_days_df(*range(10, 91, 2))))
        <= matched_days
        <= set(collect_sorted_tuples(create_days_df(*range(10, 91))))
    )
    assert not collect_in_range(create_days_df())


def test_deduplication_shuffles_full_rows_only_for_duplicate_keys(spark):
    df = spark.range(2000).selectExpr(
        "id % 1990 AS key", "sha1(string(id % 1990)) AS payload"
    )
    deduplicated_df = joins.deduplicate_by_keys(df, ["key"])
    assert sorted(row.key for row in deduplicated_df.collect()) == list(range(1990))
    unique_rows_plan = (
        get_physical_plan(deduplicated_df)
        .partition("Union")[2]
        .partition("HashAggregate")[0]
    )
    assert "LeftAnti" in unique_rows_plan and not re.search(
        r"\bExchange", unique_rows_plan
    )
