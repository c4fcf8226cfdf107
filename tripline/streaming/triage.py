"""Streaming triage jobs that write alerts and training records for events."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import topics
from tripline.operators import health, triage
from tripline.operators.bursts import BURST_THRESHOLD, BURST_WINDOW
from tripline.operators.health import SERVICES, Service
from tripline.operators.joins import null_safe_anti_join
from tripline.operators.messages import (
    MESSAGE_ID,
    message_identity,
    message_key,
    repartition_messages,
    to_messages,
)
from tripline.operators.rejects import split_rejects
from tripline.sources import layouts
from tripline.sources.inputs import read_optional_table
from tripline.sources.topic_tables import parse_published_records
from tripline.streaming.correlation import BurstCorrelator
from tripline.streaming.ingest import add_honeypot_stage
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions


def _batch_time(now: datetime | None) -> Column:
    return F.lit(now or datetime.now(timezone.utc))


def _read_triage_events(
    messages_df: DataFrame, score_bursts: bool = False
) -> DataFrame:
    return triage.read_triage_events(
        repartition_messages(messages_df, *triage.TRIAGED_TOPICS), score_bursts
    )


class TriageAgent:
    """Writes a training record for each event and an alert for those at or above ``min_level``.

    Alerts are built from the persisted training records, so the two stay consistent across restarts.
    """

    def __init__(
        self,
        job: StreamJob,
        identity: Column,
        clock: Callable[[], Column],
        min_level: str = "low",
    ):
        self.training = job.table(layouts.MESSAGE_TRAINING)
        self.alerts = job.topic(topics.ALERTS)
        self._quarantine = job.table(layouts.REJECTED_MESSAGES)
        self._identity = identity
        self._clock = clock
        self._min_level = min_level

    def write_batch(self, batch_df: DataFrame, load_id: int) -> None:
        """Triage a micro-batch from ``read_triage_events`` and quarantine malformed rows."""
        with split_rejects(batch_df, "msg_value") as (valid_df, rejected_df):
            triaged_df = triage.triage(valid_df, self._identity, self._clock())
            training_df = self.training.append_new(
                triage.build_training_records(triaged_df), load_id
            )
            self._quarantine.append_new(rejected_df, load_id)
        alerts_df = triage.build_alerts(training_df, self._min_level)
        self.alerts.append(
            to_messages(alerts_df, F.col("alert"), "ts", message_identity()), load_id
        )


def triage_agent_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    now: datetime | None = None,
    min_level: str = "low",
    score_bursts: bool = False,
) -> DataFrame:
    """Triage the correlated and enriched events and return the result for each.

    Writes a training record for each event and an alert for those at or above ``min_level``. Both
    are timestamped with ``now``, which defaults to the micro-batch processing time.
    """
    job = StreamJob(spark, data_dir, options)
    agent = TriageAgent(job, message_identity(), partial(_batch_time, now), min_level)

    def write_batch(messages_df: DataFrame, load_id: int) -> None:
        agent.write_batch(_read_triage_events(messages_df, score_bursts), load_id)

    job.add_stage("triage", job.source("topic_messages"), write_batch)
    job.run()
    return triage.flatten_verdict(agent.training.read()).select(
        *MESSAGE_ID,
        "threat_level",
        "confidence",
        "attack_category",
        "priority",
        "description",
        "action_id",
        "action_type",
        "action_status",
        "auto_response",
        "threat_intelligence.reputation",
        F.col("threat_intelligence.confidence").alias("reputation_confidence"),
    )


def honeypot_alerts_end_to_end(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    now: datetime | None = None,
) -> DataFrame:
    """Run ingestion, burst correlation and triage as one job, from raw log lines to alerts.

    Each stage consumes the previous stage's topic. Each burst has one alert and one training
    record, partitioned by window month. The record is upserted as the burst grows. The alert is
    replaced only if the burst's analysis changes, and retains its key and action ID.
    """
    job = StreamJob(spark, data_dir, options)
    correlator = BurstCorrelator(job, BURST_WINDOW, BURST_THRESHOLD)
    training_table = job.keyed_table(layouts.BURST_TRAINING)
    alerts_topic = job.topic(topics.ALERTS)
    key_col = F.col("message_key")
    join_keys = ["message_key", "analysis"]

    def triage_bursts(batch_df: DataFrame, load_id: int) -> None:
        bursts_df = parse_published_records(batch_df, layouts.BURST_EVENT_SCHEMA)
        event_struct = F.struct(*bursts_df.drop("message_key").columns)
        events_df = bursts_df.withColumns(
            {"event": event_struct, **triage.burst_as_event()}
        )
        existing_df = training_table.read_near(bursts_df, load_id).select(
            *join_keys, F.col("ts").alias("since")
        )
        events_df = triage.classify_threat(events_df).join(
            existing_df, join_keys, "left"
        )
        triaged_df = triage.triage(
            events_df, key_col, F.coalesce("since", _batch_time(now))
        )
        training_table.upsert(
            triage.build_training_records(triaged_df, "window_start"), load_id
        )
        new_alerts_df = triage.build_alerts(
            null_safe_anti_join(
                training_table.read_load(load_id), existing_df, join_keys
            )
        )
        alerts_topic.append(
            to_messages(new_alerts_df, F.col("alert"), "ts", key_col), load_id
        )

    honeypot_output = add_honeypot_stage(
        job, read_optional_table(spark, data_dir, "geo_ranges")
    )
    job.follow(honeypot_output, correlator.write_batch)
    job.follow(correlator.topic, triage_bursts)
    job.run()
    return triage.flatten_verdict(training_table.read()).select(
        "event.window_start",
        "event.source_ip",
        "event.event_count",
        "threat_level",
        "confidence",
        "priority",
        "attack_category",
        "description",
        "threat_intelligence.reputation",
    )


def health_triage_end_to_end(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    services: Sequence[Service] = SERVICES,
) -> DataFrame:
    """Run the fleet monitor and the triage agent as one job, from host snapshots to alerts.

    Each snapshot's report is published once and triaged using its ingestion timestamp. Returns the
    report from each stored training record joined with the triage result from its stored alert.
    """
    job = StreamJob(spark, data_dir, options)
    reports_topic = job.topic(topics.ENRICHED)
    identity = F.concat(F.lit("snapshot/"), message_key())
    agent = TriageAgent(job, identity, lambda: F.col("appended_at"))
    health_df = health.with_host_health(
        health.with_service_health(job.source("host_snapshots"), services)
    )
    job.add_stage(
        "health_reports",
        health.reports_to_messages(health_df),
        reports_topic.append_new,
    )
    job.follow(
        reports_topic,
        lambda batch_df, load_id: agent.write_batch(
            _read_triage_events(batch_df), load_id
        ),
    )
    job.run()

    training_df = agent.training.read().withColumn("message_key", message_identity())
    verdict_schema = f"analysis {layouts.ANALYSIS_TYPE}, actions {layouts.ACTIONS_TYPE}"
    alerts_df = triage.flatten_verdict(
        parse_published_records(agent.alerts.read(), verdict_schema)
    ).select(
        "message_key",
        "threat_level",
        "confidence",
        "attack_category",
        "priority",
        "action_id",
    )
    reports_df = health.read_reports(training_df, "event", "index_name", "message_key")
    return reports_df.join(alerts_df, "message_key").drop("message_key")
