"""Firewall logs: syslog parsing, severity classification, port scans and traffic by rule."""

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.text import decode_lossy, trim_whitespace
from tripline.functions.times import window_start
from tripline.operators.parsing import with_groups

# Case-insensitive marker that identifies the supported vendor's messages.
VENDOR = "paloalto"

# Firewall actions that block or allow a connection, matched case-insensitively.
BLOCKING_ACTIONS = ("deny", "drop", "block")
ALLOWING_ACTIONS = ("allow", "permit")

# Regex for the vendor's traffic log line, and the field names of its capture groups.
TRAFFIC_PATTERN = (
    r"\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2}\s+(\S+)\s+(\w+):\s*"
    r".*src=(\d+\.\d+\.\d+\.\d+)\s+.*dst=(\d+\.\d+\.\d+\.\d+)\s+"
    r".*sport=(\d+)\s+.*dport=(\d+)\s+.*action=(\w+)"
)
TRAFFIC_FIELDS = (
    "device",
    "log_type",
    "source_ip",
    "destination_ip",
    "source_port",
    "destination_port",
    "action",
)


def read_syslog_payloads(payloads: DataFrame, transport: str) -> DataFrame:
    """Filter payloads by transport and decode them into ``raw_log``, dropping invalid bytes."""
    filtered = payloads.filter(F.col("transport") == transport)
    return filtered.withColumn("raw_log", decode_lossy(F.col("payload")))


def contains_vendor_marker(text: Column, marker: str = VENDOR) -> Column:
    """Return whether the text contains the vendor marker, ignoring case."""
    return F.lower(text).contains(marker.lower())


def is_blocked(action: Column) -> Column:
    """Return whether the action blocked the connection."""
    return F.lower(action).isin(*BLOCKING_ACTIONS)


def is_allowed(action: Column) -> Column:
    """Return whether the action allowed the connection."""
    return F.lower(action).isin(*ALLOWING_ACTIONS)


def firewall_severity(action: Column) -> Column:
    """Map an action to a severity: ``medium`` if blocked, ``low`` if allowed, else ``info``."""
    return (
        F.when(is_blocked(action), "medium")
        .when(is_allowed(action), "low")
        .otherwise("info")
    )


def _to_linear_time_pattern(pattern: str) -> str:
    """Rewrite the traffic regex to capture the same groups as a plain search, in linear time.

    The original backtracks catastrophically over every combination of repeated fields, which can
    take days for one malicious datagram (ReDoS). It captures the last occurrence of each field
    after which the remaining pattern matches, so it is enough to scan from a field to its next
    occurrence and to try the header once per line.
    """
    header, *fields = pattern.split(".*")
    bare_header, *bare_fields = (re.sub("[()]", "", part) for part in (header, *fields))
    blank = r"[^\S\n]"
    # Build suffix patterns from the last field backwards: each matches a field and, lazily, all
    # remaining fields. If a field ends its line, matching may continue on the next line.
    suffixes = [bare_fields[-1]]
    for field in reversed(bare_fields[:-1]):
        gap = rf"{blank}*+\n\s*+.*?|{blank}++(?:(?!{field}).)*?"
        suffixes.insert(0, rf"(?>{field.removesuffix(r'\s+')})(?:{gap}){suffixes[0]}")
    # A header has five tokens, so one starting at least five from the line's end cannot span lines.
    rest_of_line = rf"(?={bare_header})(?:\S++{blank}++(?=(?:\S++{blank}++){{4}}\S))++"
    skip_prefix = (
        rf"(?:(?!(?>{bare_header}).*?{suffixes[0]})(?:{rest_of_line}|(?s:.)))*+"
    )
    captures = "".join(
        f".*(?={suffix})(?>{field})" for field, suffix in zip(fields, suffixes)
    )
    return f"{skip_prefix}(?>{header}){captures}"


def parse_firewall_logs(payloads: DataFrame) -> DataFrame:
    """Parse each UDP payload into event fields and a severity, or set a ``reject_reason``.

    The reason is ``empty``, ``other_vendor`` or ``no_match``. Addresses are not validated here.
    If ``src=`` occurs more than once in a line (including ``nat_src=``), the last one is used.
    """
    text, groups = F.col("raw_log"), F.col("found")
    vendor_text = F.when(contains_vendor_marker(text), text)
    reject_reason = (
        F.when(groups.isNotNull(), None)
        .when(contains_vendor_marker(text), "no_match")
        .when(trim_whitespace(text) != "", "other_vendor")
        .otherwise("empty")
    )
    columns = {
        "event_time": F.col("received_at"),
        "firewall_vendor": F.lit(VENDOR),
        **{name: groups[name] for name in TRAFFIC_FIELDS},
        "source_port": groups["source_port"].try_cast("bigint"),
        "destination_port": groups["destination_port"].try_cast("bigint"),
        "severity": firewall_severity(groups["action"]),
        "reject_reason": reject_reason,
    }
    return (
        read_syslog_payloads(payloads, "udp")
        .transform(
            with_groups,
            "found",
            vendor_text,
            _to_linear_time_pattern(TRAFFIC_PATTERN),
            TRAFFIC_FIELDS,
        )
        .withColumns(columns)
        .drop("found")
    )


def detect_port_scans(
    events: DataFrame, window: timedelta, threshold: int
) -> DataFrame:
    """Find windows in which a source contacted more than ``threshold`` distinct ports or hosts."""
    port_scan = F.col("ports") > threshold
    host_scan = F.col("targets") > threshold
    scan_kind = (
        F.when(port_scan & host_scan, "both")
        .when(port_scan, "ports")
        .otherwise("targets")
    )
    return (
        events.groupBy(
            window_start("event_time", window).alias("window_start"), "source_ip"
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("destination_port").alias("ports"),
            F.count_distinct("destination_ip").alias("targets"),
            F.count_if(is_blocked(F.col("action"))).alias("blocked"),
        )
        .filter(port_scan | host_scan)
        .withColumn("scan_kind", scan_kind)
    )


def summarize_traffic_by_rule(conformed_events: DataFrame) -> DataFrame:
    """Aggregate daily connections, blocks, threats, sources and bytes per vendor and rule."""
    return (
        conformed_events.filter(
            F.col("bad_field").isNull() & F.col("event_time").isNotNull()
        )
        .drop(
            "destination_ip", "source_port", "destination_port", "protocol", "bad_field"
        )
        .distinct()
        .groupBy(
            F.to_date("event_time").alias("event_date"), "firewall_vendor", "rule_name"
        )
        .agg(
            F.count("*").alias("connections"),
            F.count_if(is_blocked(F.col("action"))).alias("blocked"),
            F.count("threat_category").alias("threats"),
            F.count_distinct("source_ip").alias("sources"),
            F.try_sum("bytes_sent").alias("bytes_sent"),
            F.try_sum("bytes_received").alias("bytes_received"),
        )
    )
