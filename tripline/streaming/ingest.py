"""Streaming jobs that parse raw log lines and syslog payloads and publish them as events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline import topics
from tripline.functions.json_fields import to_json
from tripline.operators.enrichment import enrich_geo, build_geo_lookup
from tripline.operators.firewall import parse_firewall_logs
from tripline.operators.honeypot import (
    FEED,
    SERVICE_FEED,
    filter_cowrie_lines,
    normalize_cowrie,
    to_timestamped_documents,
    with_message_key,
)
from tripline.operators.joins import union_by_name
from tripline.operators.messages import to_messages
from tripline.operators.partitioning import repartition_by_size
from tripline.operators.ranges import RangeLookup
from tripline.operators.rejects import split_rejects, with_outcome
from tripline.operators.shipping import ROUTES, ship_records
from tripline.session import cached
from tripline.sources import layouts
from tripline.sources.inputs import read_optional_table
from tripline.sources.topic_tables import TopicTable, parse_published_records
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions

# Schemas of the published events.
HONEYPOT_EVENT_SCHEMA = """line_id bigint, timestamp timestamp, honeypot_type string, source_ip string,
    source_port int, destination_port int, username string, password string, command string,
    session_id string, event_type string, severity string, raw_log string,
    geolocation struct<country string, city string, latitude double, longitude double>"""
FIREWALL_EVENT_SCHEMA = """payload_id bigint, timestamp timestamp, firewall_vendor string, device string,
    log_type string, source_ip string, destination_ip string, source_port bigint,
    destination_port bigint, action string, severity string, raw_log string"""


def _build_honeypot_events(
    lines: DataFrame, geo_lookup: RangeLookup, trust_clock=False
) -> DataFrame:
    return (
        normalize_cowrie(lines, trust_clock)
        .transform(enrich_geo, geo_lookup)
        .transform(with_message_key)
        .withColumnRenamed("event_time", "timestamp")
    )


def add_honeypot_stage(job: StreamJob, geo_ranges: DataFrame) -> TopicTable:
    """Add a stage that publishes Cowrie honeypot events and return its output topic."""
    topic = job.topic(topics.COWRIE)
    quarantine = job.table(layouts.REJECTED_RECORDS)
    geo_lookup = build_geo_lookup(geo_ranges)
    body = to_json(*StructType.fromDDL(HONEYPOT_EVENT_SCHEMA).names)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        lines = repartition_by_size(batch, "line_text", ("received_at", "line_id"))
        with split_rejects(_build_honeypot_events(lines, geo_lookup), "line_text") as (
            valid,
            rejects,
        ):
            topic.append(
                to_messages(valid, body, "received_at", F.col("message_key")), load_id
            )
            quarantine.append(
                with_outcome(rejects, "honeypot", "line_id", "line_text"), load_id
            )

    job.add_stage(
        "honeypot_ingest", filter_cowrie_lines(job.source("log_lines")), write_batch
    )
    return topic


def honeypot_ingest_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Publish Cowrie log lines as normalised events enriched with severity and geolocation.

    Lines that are not JSON objects are quarantined. The optional geo table is read at job startup;
    without it, events have no geolocation.
    """
    job = StreamJob(spark, data_dir, options)
    topic = add_honeypot_stage(job, read_optional_table(spark, data_dir, "geo_ranges"))
    job.run()
    events = parse_published_records(topic.read(), HONEYPOT_EVENT_SCHEMA)
    detail_columns = events.drop(
        "line_id", "message_key", "timestamp", "geolocation"
    ).columns
    return events.select(
        "line_id",
        "message_key",
        F.col("timestamp").alias("event_time"),
        *detail_columns,
        "geolocation.*"
    )


def add_log_file_stage(
    job: StreamJob, lines: DataFrame, geo_ranges: DataFrame
) -> list[TopicTable]:
    """Add a stage that publishes ``read_log_lines`` output and return both honeypot topics.

    Log files do not record when a line was received, so ``received_at`` is set to the start of the
    log date. Documents use the line's own timestamp whenever it can be parsed.
    """
    topics_by_feed = {
        FEED: job.topic(topics.COWRIE),
        SERVICE_FEED: job.topic(topics.DIONAEA),
    }
    quarantine = job.table(layouts.REJECTED_LINES)
    geo_lookup = build_geo_lookup(geo_ranges)
    body = to_json(
        *(
            name
            for name in StructType.fromDDL(HONEYPOT_EVENT_SCHEMA).names
            if name != "line_id"
        )
    )
    output_columns = [*quarantine.schema.names, "received_at", "document"]

    def prepare_feed_lines(batch: DataFrame, feed: str) -> DataFrame:
        # File read order is deterministic, so a retried task assigns each line the same row ID.
        row_id = F.monotonically_increasing_id()
        feed_lines = batch.filter(F.col("feed") == feed).withColumn("place", row_id)
        repartitioned = repartition_by_size(
            feed_lines, "line_text", ("log_date", "place")
        ).drop("place")
        return repartitioned.withColumn(
            "received_at", F.col("log_date").cast("timestamp")
        )

    def write_batch(batch: DataFrame, load_id: int) -> None:
        events = _build_honeypot_events(
            prepare_feed_lines(batch, FEED), geo_lookup, trust_clock=True
        )
        cowrie_docs = events.withColumn("document", body).select(
            *output_columns, "message_key"
        )
        dionaea_docs = to_timestamped_documents(
            prepare_feed_lines(batch, SERVICE_FEED)
        ).select(output_columns)
        with split_rejects(union_by_name(cowrie_docs, dionaea_docs), "line_text") as (
            valid,
            rejects,
        ):
            for feed, topic in topics_by_feed.items():
                feed_docs = valid.filter(F.col("feed") == feed)
                key = F.col("message_key")
                topic.append(
                    to_messages(feed_docs, F.col("document"), "received_at", key),
                    load_id,
                )
            quarantine.append(rejects, load_id)

    job.add_stage("log_files", lines, write_batch)
    return list(topics_by_feed.values())


def add_firewall_stage(job: StreamJob) -> TopicTable:
    """Add a stage that publishes firewall events and return its output topic."""
    topic = job.topic(topics.PALOALTO)
    quarantine = job.table(layouts.REJECTED_RECORDS)
    body = to_json(*StructType.fromDDL(FIREWALL_EVENT_SCHEMA).names)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        payloads = repartition_by_size(batch, "payload", ("received_at", "payload_id"))
        events = parse_firewall_logs(payloads).withColumnRenamed(
            "event_time", "timestamp"
        )
        with split_rejects(events, "payload") as (valid, rejects):
            parse_failures = rejects.filter(F.col("reject_reason") == "no_match")
            topic.append(to_messages(valid, body, "received_at"), load_id)
            quarantine.append(
                with_outcome(parse_failures, "firewall", "payload_id", "payload"),
                load_id,
            )

    job.add_stage("firewall_ingest", job.source("syslog_payloads"), write_batch)
    return topic


def firewall_ingest_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Publish firewall syslog datagrams as events with a severity level.

    Palo Alto datagrams that fail to parse are quarantined. Those from other senders are ignored.
    """
    job = StreamJob(spark, data_dir, options)
    topic = add_firewall_stage(job)
    job.run()
    events = parse_published_records(topic.read(), FIREWALL_EVENT_SCHEMA)
    return events.drop("message_key").withColumnRenamed("timestamp", "event_time")


def log_shipper_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Collect the honeypot, authentication and firewall logs; tag, route and archive them."""
    job = StreamJob(spark, data_dir, options)
    archive_table = job.table(layouts.ARCHIVE)
    topic_tables = [job.topic(topic) for topic in ROUTES.values()]

    def write_batch(batch: DataFrame, load_id: int) -> None:
        with cached(batch):
            archive_table.append(batch, load_id)
            for table in topic_tables:
                routed = batch.filter(F.col("topic") == table.topic)
                table.append(
                    to_messages(routed, F.col("record"), "received_at"), load_id
                )

    records = ship_records(job.source("log_lines"), job.source("syslog_payloads"))
    job.add_stage("log_shipper", records, write_batch)
    job.run()
    return archive_table.read().drop("record")
