"""Parse Cowrie honeypot logs into normalised events, sessions and credentials."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.json_fields import (
    as_int,
    as_text,
    may_contain_word,
    with_fields,
)
from tripline.functions.text import format_nullable, trim_whitespace
from tripline.functions.times import iso_time
from tripline.operators.messages import field
from tripline.operators.parsing import Fields, quote_fractions, with_json_object

FEED = "cowrie"
SERVICE_FEED = "dionaea"

# Cowrie event IDs, matched case-insensitively.
LOGIN_SUCCESS = "cowrie.login.success"
LOGIN_FAILED = "cowrie.login.failed"
COMMAND_INPUT = "cowrie.command.input"
SESSION_CLOSED = "cowrie.session.closed"

# Cowrie's listening port, used when a log line has no destination port.
DEFAULT_PORT = 2222


def parse_json_logs(lines: DataFrame, fields: Fields) -> DataFrame:
    """Parse each line into ``doc``, setting ``reject_reason`` if it is not a JSON object."""
    reject_reason = (
        F.when(F.col("doc").isNotNull(), None)
        .when(trim_whitespace(F.col("line_text")) != "", "not_object")
        .otherwise("empty")
    )
    parsed = with_json_object(lines, "doc", F.col("line_text"), fields)
    return parsed.withColumn("reject_reason", reject_reason)


def filter_cowrie_lines(log_lines: DataFrame) -> DataFrame:
    """Return the log lines from the Cowrie feed."""
    return log_lines.filter(F.col("feed") == FEED)


def honeypot_severity(event_id: Column) -> Column:
    """Rate successful logins and commands ``high``, failed logins ``medium``, the rest ``low``."""
    event_type = F.lower(event_id)
    return (
        F.when(event_type.isin(LOGIN_SUCCESS, COMMAND_INPUT), "high")
        .when(event_type == LOGIN_FAILED, "medium")
        .otherwise("low")
    )


def normalize_cowrie(log_lines: DataFrame, trust_clock: bool = False) -> DataFrame:
    """Add normalised event columns and a severity to each Cowrie line, or a ``reject_reason``.

    The event time is ``received_at``; with ``trust_clock``, the logged timestamp takes precedence.
    Defaults apply only to missing fields: an explicit null stays null.
    """
    text_fields = ["src_ip", "src_port", "username", "password", "session", "eventid"]
    fields = Fields(
        text_fields + ["timestamp"] * trust_clock, variants=("dst_port", "input")
    )
    logged_time = iso_time(field("timestamp")) if trust_clock else F.lit(None)
    port, command = field("dst_port"), field("input")
    columns = {
        "event_time": F.coalesce(logged_time, "received_at"),
        "honeypot_type": F.lit(FEED),
        "source_ip": field("src_ip"),
        "source_port": as_int(field("src_port")),
        "destination_port": F.when(port.isNull(), DEFAULT_PORT).otherwise(
            as_int(as_text(port))
        ),
        "username": field("username"),
        "password": field("password"),
        "command": F.when(command.isNull(), "").otherwise(as_text(command)),
        "session_id": field("session"),
        "event_type": field("eventid"),
        "severity": honeypot_severity(field("eventid")),
        "raw_log": trim_whitespace(F.col("line_text")),
    }
    return (
        parse_json_logs(filter_cowrie_lines(log_lines), fields)
        .withColumns(columns)
        .drop("doc")
    )


def to_timestamped_documents(lines: DataFrame) -> DataFrame:
    """Add each JSON line as a ``document`` with a valid ``timestamp``, or a ``reject_reason``.

    A missing or non-ISO timestamp is replaced with ``received_at``; other fields are preserved.
    """
    text = trim_whitespace(F.col("line_text"))
    has_valid_timestamp = iso_time(as_text(field("timestamp"))).isNotNull()
    fallback_doc = with_fields(quote_fractions(text), F.col("doc"), ["timestamp"])
    return (
        parse_json_logs(lines, Fields(variants=["timestamp"]))
        .withColumn("timestamp", F.col("received_at"))
        .withColumn(
            "document", F.when(has_valid_timestamp, text).otherwise(fallback_doc)
        )
        .drop("doc", "timestamp")
    )


def with_message_key(events: DataFrame) -> DataFrame:
    """Add a ``<source>_<time>`` message key, which spreads a hot source across all partitions."""
    timestamp = F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return events.withColumn(
        "message_key", F.concat_ws("_", format_nullable(F.col("source_ip")), timestamp)
    )


def distinct_cowrie_records(log_lines: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate and parse Cowrie JSON lines, adding the lowercase event ID as ``kind``.

    If the log tailer read a line more than once, only the first occurrence is kept.
    """
    deduplicated = (
        filter_cowrie_lines(log_lines)
        .groupBy(trim_whitespace(F.col("line_text")).alias("line_text"))
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("received_at", "line_id").alias("received_at"),
        )
    )
    return (
        parse_json_logs(deduplicated, Fields([*fields, "eventid"]))
        .filter(F.col("doc").isNotNull())
        .select(
            "line_id", "received_at", "doc", F.lower(field("eventid")).alias("kind")
        )
    )


def rebuild_sessions(log_lines: DataFrame) -> DataFrame:
    """Return one row per session with its time range, login outcomes and ordered commands."""
    events = distinct_cowrie_records(
        log_lines, "session", "timestamp", "src_ip", "input"
    ).select(
        field("session").alias("session_id"),
        F.coalesce(iso_time(field("timestamp")), "received_at").alias("time"),
        "line_id",
        "kind",
        field("src_ip"),
        F.when(F.col("kind") == COMMAND_INPUT, field("input")).alias("command"),
    )

    def with_sort_key(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("time", "line_id", name))

    def count_events(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(with_sort_key("src_ip"))["src_ip"].alias("source_ip"),
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("event_count"),
            count_events(LOGIN_FAILED).alias("failed_logins"),
            (count_events(LOGIN_SUCCESS) > 0).alias("logged_in"),
            (count_events(SESSION_CLOSED) > 0).alias("closed"),
            F.sort_array(F.collect_list(with_sort_key("command")))["command"].alias(
                "commands"
            ),
        )
    )


def _cowrie_records_by_kind(
    log_lines: DataFrame, kinds: Sequence[str], *fields: str
) -> DataFrame:
    """Return ``distinct_cowrie_records`` of the given kinds, pre-filtering to reduce parsing."""
    prefilter = reduce(
        or_, [may_contain_word(F.col("line_text"), kind) for kind in kinds]
    )
    records = distinct_cowrie_records(log_lines.filter(prefilter), *fields)
    return records.filter(F.col("kind").isin(*kinds))


def extract_login_attempts(log_lines: DataFrame) -> DataFrame:
    """Return the honeypot login attempts that have both a username and a password."""
    return (
        _cowrie_records_by_kind(
            log_lines, [LOGIN_FAILED, LOGIN_SUCCESS], "src_ip", "username", "password"
        )
        .select(
            "received_at",
            field("src_ip").alias("source_ip"),
            field("username"),
            field("password"),
            (F.col("kind") == LOGIN_SUCCESS).alias("succeeded"),
        )
        .dropna(subset=["username", "password"])
    )


def rank_credentials(attempts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequently attempted username/password pairs per day."""
    daily_counts = attempts.groupBy(
        F.to_date("received_at").alias("received_date"), "username", "password"
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if("succeeded").alias("successes"),
        F.count_distinct("source_ip").alias("sources"),
    )
    # Spark applies the per-day top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("received_date").orderBy(
        F.desc("attempts"), "username", "password"
    )
    return daily_counts.select(
        "received_date",
        F.row_number().over(rank_window).alias("place"),
        *daily_counts.columns[1:]
    ).filter(F.col("place") <= top_n)


def extract_commands(log_lines: DataFrame) -> DataFrame:
    """Return the commands entered on the honeypots, with source IP, session and received time."""
    return (
        _cowrie_records_by_kind(
            log_lines, [COMMAND_INPUT], "src_ip", "session", "input"
        )
        .select(
            "received_at",
            field("src_ip").alias("source_ip"),
            field("session").alias("session_id"),
            field("input").alias("command"),
        )
        .filter(F.col("command").isNotNull())
    )
