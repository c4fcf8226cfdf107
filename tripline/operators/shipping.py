"""Tag, classify and route records from all log feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import as_text, to_json, with_fields
from tripline.functions.times import iso_time
from tripline.functions.values import map_lookup
from tripline.operators.honeypot import parse_json_logs
from tripline.operators.joins import union_by_name
from tripline.operators.messages import field
from tripline.operators.parsing import Fields
from tripline.operators.syslog import read_auth_feed, parse_firewall_headers

# Routing tags for the log feeds and firewall syslog, and the destination topic for each routed tag.
FEED_TAGS = {
    "cowrie": "honeypot.cowrie",
    "dionaea": "honeypot.dionaea",
    "authlog": "system.auth",
    "journal": "system.auth",
}
FIREWALL_TAG = "firewall.paloalto"
ROUTES = {
    "honeypot.cowrie": topics.COWRIE,
    "honeypot.dionaea": topics.DIONAEA,
    FIREWALL_TAG: topics.PALOALTO,
}

_SOURCE_TAGS = ("source_type", "data_classification")


def add_source_tags(records: DataFrame) -> DataFrame:
    """Classify honeypot and firewall records by tag, preserving existing non-null values."""
    tag_prefix = F.substring_index("tag", ".", 1)
    is_security_source = tag_prefix.isin("honeypot", "firewall")
    defaults = (
        F.when(is_security_source, tag_prefix),
        F.when(is_security_source, "security"),
    )
    return records.withColumns(
        {
            name: F.coalesce(name, default) if name in records.columns else default
            for name, default in zip(_SOURCE_TAGS, defaults)
        }
    )


def route_by_tag(records: DataFrame, routes: Mapping[str, str] = ROUTES) -> DataFrame:
    """Add the destination ``topic`` for each record's tag; null for archive-only tags."""
    return records.withColumn("topic", map_lookup(F.col("tag"), routes))


def ship_records(log_lines: DataFrame, payloads: DataFrame) -> DataFrame:
    """Convert taggable log lines and TCP payloads to routed records, serialized as JSON in ``record``.

    Unparseable records are still shipped, with their raw text in the ``log`` field.
    """
    tagged_lines = log_lines.filter(F.col("line_text").isNotNull()).withColumns(
        {
            "origin": F.lit("log_lines"),
            "record_id": F.col("line_id"),
            "tag": map_lookup(F.col("feed"), FEED_TAGS),
            "raw_log": F.col("line_text"),
        }
    )
    tagged_payloads = payloads.filter(F.col("payload").isNotNull()).withColumns(
        {
            "origin": F.lit("syslog_payloads"),
            "record_id": F.col("payload_id"),
            "tag": F.lit(FIREWALL_TAG),
        }
    )
    return route_by_tag(
        union_by_name(
            _build_honeypot_records(tagged_lines),
            _build_syslog_records(read_auth_feed(tagged_lines)),
            _build_syslog_records(parse_firewall_headers(tagged_payloads)),
        )
    )


def _build_honeypot_records(lines: DataFrame) -> DataFrame:
    feeds = [feed for feed, tag in FEED_TAGS.items() if tag.startswith("honeypot.")]
    fields = Fields(texts=["timestamp"], variants=_SOURCE_TAGS)
    records = parse_json_logs(lines.filter(F.col("feed").isin(feeds)), fields).select(
        "*",
        F.coalesce(iso_time(field("timestamp")), "received_at").alias("event_time"),
        *[as_text(field(name)).alias(name) for name in _SOURCE_TAGS],
    )
    body = with_fields(F.col("line_text"), F.col("doc"), _SOURCE_TAGS)
    return _to_shipped_records(records, F.col("doc").isNotNull(), body)


def _build_syslog_records(records: DataFrame) -> DataFrame:
    body = to_json(F.col("event_time").alias("timestamp"), "parsed.*", *_SOURCE_TAGS)
    return _to_shipped_records(records, F.col("parsed").isNotNull(), body)


def _to_shipped_records(
    records: DataFrame, is_parsed: Column, body: Column
) -> DataFrame:
    fallback_body = to_json(
        F.col("event_time").alias("timestamp"),
        F.col("raw_log").alias("log"),
        *_SOURCE_TAGS,
    )
    return add_source_tags(records).select(
        "origin",
        "record_id",
        "received_at",
        "tag",
        is_parsed.alias("parsed"),
        "event_time",
        *_SOURCE_TAGS,
        F.when(is_parsed, body).otherwise(fallback_body).alias("record"),
    )


def tag_file_lines(lines: DataFrame) -> DataFrame:
    """Trim the lines read from log files and tag them by feed."""
    return lines.withColumns(
        {
            "line_text": F.btrim("line_text", F.lit(" \t")),
            "tag": map_lookup(F.col("feed"), FEED_TAGS),
        }
    )


def count_file_lines(lines: DataFrame) -> DataFrame:
    """Compute total, blank and distinct line counts and total bytes per feed and day."""
    return lines.groupBy("feed", "log_date", "tag").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("line_text") == "").alias("blank_lines"),
        F.count_distinct(F.nullif("line_text", F.lit(""))).alias("distinct_lines"),
        F.sum(F.octet_length("line_text")).alias("total_bytes"),
    )
