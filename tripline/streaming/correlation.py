"""Streaming correlation jobs that detect honeypot bursts and intruders allowed by a firewall."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import to_json
from tripline.functions.times import DAY, HOUR, to_micros, window_start
from tripline.operators import bursts, intruders
from tripline.operators.bursts import BURST_THRESHOLD, BURST_WINDOW
from tripline.operators.events import filter_with_time_and_source
from tripline.operators.joins import (
    prepare_lookup_side,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tripline.operators.messages import MESSAGE_ID, repartition_messages, to_messages
from tripline.operators.rejects import accepted, split_rejects
from tripline.session import cached
from tripline.sources import layouts
from tripline.sources.topic_tables import parse_published_records
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions

# Maximum expected arrival delay for telemetry.
MAX_LATENESS = 2 * DAY


def _burst_key(start: Column | str) -> Column:
    return F.concat_ws("_", "source_ip", F.unix_micros(start))


def _read_security_events(messages: DataFrame) -> DataFrame:
    return bursts.read_security_events(repartition_messages(messages, topics.COWRIE))


class BurstCorrelator:
    """Counts honeypot events per source IP and window, storing state in the job's tables."""

    def __init__(self, job: StreamJob, window: timedelta, threshold: int):
        self.topic = job.topic(topics.BURSTS)
        self._seen = job.table(layouts.CORRELATED_EVENTS)
        self._tallies = job.keyed_table(layouts.WINDOW_COUNTS)
        self._quarantine = job.table(layouts.REJECTED_MESSAGES)
        self._window = window
        self._threshold = threshold

    def write_batch(self, messages: DataFrame, load_id: int) -> None:
        """Publish bursts that exceed the threshold. Updates to a burst reuse its message key."""
        self._count(_read_security_events(messages), load_id)
        self.topic.append(self._messages(self._tallies.read_load(load_id)), load_id)

    def published(self) -> DataFrame:
        """Return the latest record for each published burst."""
        return parse_published_records(
            self.topic.read(), layouts.BURST_EVENT_SCHEMA
        ).drop("message_key")

    def _count(self, parsed: DataFrame, load_id: int) -> None:
        with split_rejects(parsed, "msg_value") as (events, rejects):
            new_events = self._seen.append_new(
                filter_with_time_and_source(events), load_id
            )
            self._quarantine.append_new(rejects, load_id)
        window_counts = bursts.aggregate_windows(new_events, self._window)
        self._tallies.merge(window_counts, bursts.merge_tallies, load_id)

    def _messages(self, window_counts: DataFrame) -> DataFrame:
        burst_events = bursts.filter_bursts(window_counts, self._threshold)
        body = to_json(*burst_events.columns)
        return to_messages(burst_events, body, "window_end", _burst_key("window_start"))


class ClosedWindowCorrelator(BurstCorrelator):
    """Publishes each burst exactly once, when its window is finalised by ``close``."""

    _closed_until: int | None = None

    def write_batch(self, messages: DataFrame, load_id: int) -> None:
        """Update window counts, quarantining new messages whose burst is already published."""
        with cached(_read_security_events(messages)) as parsed:
            events = filter_with_time_and_source(accepted(parsed))
            start = window_start("event_time", self._window)
            new_event_keys = null_safe_anti_join(
                events, self._seen.read_near(events, load_id), MESSAGE_ID
            ).select(
                *MESSAGE_ID,
                _burst_key(start).cast("binary").alias("msg_key"),
                (start + self._window).alias("appended_at"),
            )
            late_event_keys = null_safe_semi_join(
                new_event_keys,
                self.topic.read_near(new_event_keys, load_id),
                ["msg_key"],
            )
            late_reasons = prepare_lookup_side(
                late_event_keys.select(
                    *MESSAGE_ID, F.lit("burst_closed").alias("_late")
                )
            )
            flagged = parsed.join(late_reasons, list(MESSAGE_ID), "left")
            reject_reason = F.coalesce("reject_reason", "_late")
            self._count(flagged.withColumn("reject_reason", reject_reason), load_id)

    def close(self, until: datetime, load_id: int | None = None) -> None:
        """Publish pending bursts for windows that end at or before ``until``.

        The first call scans all windows. Later calls only need the windows closed since the
        previous call and those updated by the micro-batch for ``load_id``.
        """
        max_start_micros = to_micros(until - self._window)
        if self._closed_until is None or load_id is None:
            window_counts = self._tallies.read()
        else:
            newly_closed = self._tallies.read_during(
                [(self._closed_until, max_start_micros)]
            )
            window_counts = newly_closed.union(self._tallies.read_load(load_id))
        self.topic.append_new(
            self._messages(window_counts.filter(F.col("window_end") <= until)), load_id
        )
        self._closed_until = max_start_micros


def burst_correlation_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Publish a burst for each source IP with more than ``threshold`` honeypot events in a window.

    Late events are always counted. Returns the latest record for each burst.
    """
    job = StreamJob(spark, data_dir, options)
    correlator = BurstCorrelator(job, window, threshold)
    job.add_stage(
        "burst_correlation", _read_honeypot_messages(job), correlator.write_batch
    )
    job.run()
    return correlator.published()


def closed_bursts_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_THRESHOLD,
    wait: timedelta = MAX_LATENESS,
    now: datetime | None = None,
) -> DataFrame:
    """Publish each burst exactly once, when its window closes, for append-only consumers.

    A window closes ``wait`` after its end in processing time, which ``now`` overrides, and only
    once the backlog is processed. Sender clock skew and file order therefore cannot close it early.
    Messages that arrive after their burst was published are quarantined as ``burst_closed``. All
    other late messages are counted and can still trigger a burst.
    """
    job = StreamJob(spark, data_dir, options)
    correlator = ClosedWindowCorrelator(job, window, threshold)

    def close_windows(load_id: int | None = None) -> None:
        correlator.close((now or datetime.now(timezone.utc)) - wait, load_id)

    def write_batch(messages: DataFrame, load_id: int) -> None:
        correlator.write_batch(messages, load_id)
        if job.is_live:
            close_windows(load_id)

    job.add_stage("closed_bursts", _read_honeypot_messages(job), write_batch)
    job.run(on_caught_up=close_windows)
    return correlator.published()


def _read_honeypot_messages(job: StreamJob) -> DataFrame:
    return job.source("topic_messages").filter(F.col("topic") == topics.COWRIE)


def honeypot_then_firewall_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Flag connections that a firewall allowed from an IP recently seen on a honeypot.

    Either side may arrive first. A late honeypot event upserts findings for subsequent connections.
    """
    job = StreamJob(spark, data_dir, options)
    contacts_table = job.table(layouts.CONTACTS)
    findings_table = job.keyed_table(layouts.ALLOWED_INTRUDERS)

    def write_batch(batch: DataFrame, load_id: int) -> None:
        new_contacts = contacts_table.append_new(batch, load_id)
        contacts_in_range = contacts_table.read_near(
            new_contacts, before=load_id, margin=lookback
        )
        source_ips = prepare_lookup_side(new_contacts.select("source_ip").distinct())
        existing_contacts = contacts_in_range.join(source_ips, "source_ip", "left_semi")
        findings_table.upsert(
            intruders.detect_new_findings(new_contacts, existing_contacts, lookback),
            load_id,
        )

    contacts = intruders.read_contacts(job.source("topic_messages"))
    job.add_stage("allowed_intruders", contacts, write_batch)
    job.run()
    return findings_table.read()
