"""Streaming jobs that load raw topics into the monthly indexes and the event table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import topics
from tripline.operators import conform, summary
from tripline.operators.indexing import index_name, is_type_mismatch, prepare_for_index
from tripline.operators.joins import union_by_name, deduplicate_by_keys
from tripline.operators.messages import MESSAGE_ID, message_key, repartition_messages
from tripline.operators.rejects import split_rejects
from tripline.operators.unify import UNPOPULATED_COLUMNS, unify_events
from tripline.sources import layouts
from tripline.sources.inputs import read_optional_table
from tripline.sources.log_files import LOG_FILE_PATTERN, read_log_lines
from tripline.sources.tables import Layout
from tripline.streaming.ingest import add_firewall_stage, add_log_file_stage
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions


class RawMessageWriter:
    """Transforms raw messages and writes each one once, to ``table`` or to ``quarantine``."""

    def __init__(
        self, job: StreamJob, prepare: Callable[[DataFrame], DataFrame], layout: Layout
    ):
        self.table = job.table(layout)
        self.quarantine = job.table(layouts.REJECTED_MESSAGES)
        self._prepare = prepare

    def write_batch(self, messages: DataFrame, load_id: int) -> None:
        """Write a batch of messages. The batch must already be deduplicated."""
        prepared = self._prepare(repartition_messages(messages))
        with split_rejects(prepared, "msg_value") as (valid, rejects):
            self.table.append_unseen(valid, load_id)
            self.quarantine.append_unseen(rejects, load_id)


def _add_raw_message_stage(
    job: StreamJob, prepare: Callable[[DataFrame], DataFrame], layout: Layout
) -> RawMessageWriter:
    """Add a stage that deduplicates and writes messages from the raw topics."""
    writer = RawMessageWriter(job, prepare, layout)

    def write_batch(messages: DataFrame, load_id: int) -> None:
        writer.write_batch(deduplicate_by_keys(messages, MESSAGE_ID), load_id)

    raw_messages = job.source("topic_messages").filter(F.col("topic").isin(*topics.RAW))
    job.add_stage(layout.name, raw_messages, write_batch)
    return writer


def topic_indexer_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Load the raw topics into typed monthly indexes and return the outcome of each message.

    Unparseable messages and documents with a field type mismatch are quarantined.
    """
    job = StreamJob(spark, data_dir, options)
    writer = _add_raw_message_stage(job, prepare_for_index, layouts.INDEXES)
    job.run()
    indexed = writer.table.read().select(
        *MESSAGE_ID,
        F.lit("indexed").alias("outcome"),
        "index_name",
        F.col("kafka_metadata.key").alias("message_key"),
    )
    rejected = writer.quarantine.read().select(
        *MESSAGE_ID,
        F.when(is_type_mismatch(), "refused").otherwise("unreadable").alias("outcome"),
        message_key().alias("message_key"),
    )
    return union_by_name(indexed, rejected)


def firewall_index_end_to_end(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Parse, publish and index firewall datagrams.

    Returns indexed and rejected event counts per index and severity, read from the output tables.
    """
    job = StreamJob(spark, data_dir, options)
    prepare = partial(prepare_for_index, templates=[conform.PARSED_FIREWALL])
    writer = RawMessageWriter(job, prepare, layouts.FIREWALL_INDEXES)
    job.follow(add_firewall_stage(job), writer.write_batch)
    job.run()
    indexed = writer.table.read().select("index_name", "document", "event_time")
    rejected = writer.quarantine.read().select(
        index_name().alias("index_name"),
        F.col("msg_value").cast("string").alias("document"),
        "reject_reason",
    )
    return (
        union_by_name(indexed, rejected)
        .groupBy(
            "index_name", F.get_json_object("document", "$.severity").alias("severity")
        )
        .agg(
            F.count_if(F.col("reject_reason").isNull()).alias("indexed"),
            F.count("reject_reason").alias("refused"),
            F.max("event_time").alias("newest_indexed"),
        )
    )


def unified_event_load_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Load raw topics with different schemas into one typed event table, partitioned by month."""
    job = StreamJob(spark, data_dir, options)
    events_table = _add_raw_message_stage(
        job, unify_events, layouts.UNIFIED_EVENTS
    ).table
    job.run()
    return events_table.read().drop(
        "event_id", "ingested_at", *UNPOPULATED_COLUMNS, "month"
    )


def topic_summary_end_to_end(
    spark: SparkSession, data_dir: str, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Load the raw topics into the event table, then update and return the hourly summary."""
    job = StreamJob(spark, data_dir, options)
    events_table = _add_raw_message_stage(
        job, unify_events, layouts.UNIFIED_EVENTS
    ).table
    summary_table = job.keyed_table(layouts.EVENTS_SUMMARY)

    def update_summary(new_events: DataFrame, load_id: int) -> None:
        summary_table.merge(
            summary.summarize_events(new_events), summary.merge_summaries, load_id
        )

    job.follow(events_table, update_summary)
    job.run()
    return summary.events_summary(summary_table.read()).drop("risk_score")


def index_log_files(
    spark: SparkSession,
    log_dir: str,
    data_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
    pattern: str = LOG_FILE_PATTERN,
) -> DataFrame:
    """Publish rotated honeypot logs to their topics and load them into the monthly indexes.

    ``data_dir`` contains the optional geo table; without it, events have no geolocation. Rejected
    documents and lines that are not JSON objects are quarantined. Returns the indexed documents.
    """
    job = StreamJob(spark, log_dir, options)
    lines = read_log_lines(spark, log_dir, pattern, True, options.files_per_batch)
    geo_ranges = read_optional_table(spark, data_dir or log_dir, "geo_ranges")
    cowrie_topic, dionaea_topic = add_log_file_stage(job, lines, geo_ranges)
    writer = RawMessageWriter(job, prepare_for_index, layouts.INDEXES)

    def index_honeypot_topics(cowrie_messages: DataFrame, load_id: int) -> None:
        writer.write_batch(
            cowrie_messages.union(dionaea_topic.read_load(load_id)), load_id
        )

    job.follow(cowrie_topic, index_honeypot_topics)
    job.run()
    return writer.table.read()
