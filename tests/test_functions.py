"""Tests for column functions, using Python's standard library as a reference where possible."""

import ipaddress
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate
from tripline.functions import json_fields, network, severity, text, times
from tripline.functions.times import utc
from tripline.functions.values import finite

few_large_examples = settings(
    max_examples=3, deadline=None, database=None, derandomize=True
)


def parse_or_none(parse, value):
    try:
        return parse(value)
    except ValueError:
        return None


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_decode_lossy_drops_only_invalid_bytes(spark, rng):
    # Synthetic text with deliberately invalid UTF-8 sequences.
    fragments = [b"a", b"%", b"r", b"p", "é".encode(), "\ufffd".encode(), "😀".encode()]
    fragments += [
        b"\xff",
        b"\x80",
        b"\xc3",
        b"\xef\xbf",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
        b"\xc0\xaf",
    ]
    data = [b"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(500)]
    decoded = evaluate(spark, "binary", data, text.decode_lossy(F.col("value")))
    assert decoded == [value.decode("utf-8", "ignore") for value in data]


def test_trim_whitespace_strips_only_spaces_tabs_and_line_endings(spark):
    values = [" \t\r\na b\n", "\u00a0a\x0b", None]
    assert evaluate(spark, "string", values, text.trim_whitespace(F.col("value"))) == [
        "a b",
        *values[1:],
    ]


def test_matches_wildcard_treats_only_asterisk_as_special(spark):
    names = ["a_b%-1", "aXb%-1", "a_bXY-1", "xa_b%-1"]
    matches = evaluate(
        spark, "string", names, text.matches_wildcard(F.col("value"), "a_b%-*")
    )
    assert matches == [True, False, False, False]


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_ip_parsing_matches_python_ipaddress(spark, rng):
    octets = ["0", "1", "01", "99", "255", "256", "", " 1", "٣", "1\n"]
    groups = ["", "", "0", "db8", "FFFF", "FFFF", "1", "2", "12345", "g", "1.2.3.4"]
    candidates = [
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 5]))) for _ in range(1500)
    ]
    candidates += [
        ":".join(rng.choices(groups, k=rng.randrange(2, 10))) for _ in range(3000)
    ]
    value = F.col("value")
    checks = F.struct(network.is_ip_address(value), network.ipv4_to_number(value))
    for candidate, result in zip(
        candidates, evaluate(spark, "string", candidates, checks)
    ):
        address = parse_or_none(ipaddress.ip_address, candidate)
        number = int(address) if address and address.version == 4 else None
        assert tuple(result.values()) == (address is not None, number), candidate


def test_cidr_range_requires_prefix_and_zero_host_bits(spark):
    valid = ["0.0.0.0/0", "10.0.0.0/8", "192.168.1.64/26", "255.255.255.255/32"]
    invalid = [
        "10.0.0.1/8",
        "10.0.0.0/33",
        "10.0.0.0",
        "10.0.0.0/",
        "::/0",
        "x/99999",
        "",
        None,
    ]
    ranges = evaluate(
        spark, "string", valid + invalid, network.cidr_range(F.col("value"))
    )
    networks = map(ipaddress.ip_network, valid)
    assert ranges[:4] == [
        {"ip_start": int(net[0]), "ip_end": int(net[-1])} for net in networks
    ]
    assert ranges[4:] == [None] * len(invalid)


def test_iso_time_parses_only_complete_valid_timestamps(spark):
    cases = {
        "2025-01-05T01:02:03": utc(2025, 1, 5, 1, 2, 3),
        "2025-01-05T01:02:03.5Z": utc(2025, 1, 5, 1, 2, 3, 500_000),
        "2025-01-01T01:00:00+05:30": utc(2024, 12, 31, 19, 30),
        "2024-02-29T00:00:00-01:00": utc(2024, 2, 29, 1),
        "2025-02-29T00:00:00": None,
        "2025-01-05T24:00:00": None,
        "2025-01-05T01:02:60": None,
        "2025-01-05 01:02:03": None,
        "2025-01-05T01:02:03.1234567": None,
        "2025-01-05T01:02:03\n": None,
        "0000-01-01T00:00:00": None,
        "now": None,
    }
    assert evaluate(spark, "string", cases, times.iso_time(F.col("value"))) == [
        *cases.values()
    ]


@pytest.mark.parametrize(
    ("received_at", "cases"),
    [
        (
            utc(2025, 1, 2),
            {
                "Jan  1 01:02:03": utc(2025, 1, 1, 1, 2, 3),
                "Dec\t31  23:59:59": utc(2024, 12, 31, 23, 59, 59),
                "Feb 29 00:00:00": utc(2024, 2, 29),
                "Feb 30 00:00:00": None,
                "Jan 1 24:00:00": None,
                "Jan 1 00:00:60": None,
                "Xyz 1 00:00:00": None,
            },
        ),
        (utc(2024, 12, 31, 23), {"Jan 01 00:30:00": utc(2025, 1, 1, 0, 30)}),
    ],
)
def test_parse_syslog_timestamp_infers_nearest_year(spark, received_at, cases):
    timestamp_col = times.parse_syslog_timestamp(F.col("value"), F.lit(received_at))
    assert evaluate(spark, "string", cases, timestamp_col) == [*cases.values()]


def test_window_start_is_epoch_aligned_before_and_after_1970(spark):
    timestamps = [utc(1969, 12, 31, 23, 59, 59), utc(2025, 1, 1, 0, 5)]
    starts = evaluate(
        spark,
        "timestamp",
        timestamps,
        times.window_start("value", timedelta(minutes=5)),
    )
    assert starts == [utc(1969, 12, 31, 23, 55), utc(2025, 1, 1, 0, 5)]


def test_numeric_parsers_enforce_json_grammar_and_type_range(spark):
    cases = {
        "22": (22, 22, 22.0),
        "-0": (0, 0, 0.0),
        "2147483648": (None, 2**31, 2.0**31),
        "22.0": (None, None, 22.0),
        "1e3": (None, None, 1000.0),
        **dict.fromkeys(
            ["1e999", "007", "+1", " 1", "1d", "NaN", "", None], (None, None, None)
        ),
    }
    parsers = (json_fields.as_int, json_fields.as_long, json_fields.as_number)
    parsed = evaluate(
        spark, "string", cases, F.struct(*[parse(F.col("value")) for parse in parsers])
    )
    assert [tuple(result.values()) for result in parsed] == [*cases.values()]


def test_severity_matching_is_case_insensitive_and_does_not_trim(spark):
    values = ["CRITICAL", "high", "Medium", "info", "high ", "", None]
    levels = evaluate(spark, "string", values, severity.threat_level(F.col("value")))
    assert levels == ["high", "high", "medium", "low", "low", "low", "low"]
    name_col = severity.severity_name(severity.severity_rank(F.col("value")))
    assert evaluate(spark, "string", values, name_col) == [
        *map(str.lower, values[:4]),
        None,
        None,
        None,
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    numbers = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, "double", numbers, finite(F.col("value"))) == [
        1.5,
        *[None] * 4,
    ]
