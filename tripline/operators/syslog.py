"""Parsers for syslog headers, authentication logs and journal entries.

The parsers keep malformed records. Each record gets an ``event_time``, which falls back to
``received_at`` if it has no valid timestamp, and a ``parsed`` struct, null if parsing failed.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.json_fields import as_long
from tripline.functions.text import trim_whitespace
from tripline.functions.times import micros_to_timestamp, parse_syslog_timestamp
from tripline.operators import timeline
from tripline.operators.firewall import read_syslog_payloads
from tripline.operators.messages import field
from tripline.operators.parsing import Fields, with_groups, with_json_object

# Line formats: a firewall's syslog header, an authentication log line, and sshd's login message.
FIREWALL_HEADER = r"(\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2})\s+(\S+)\s+(\w+):\s*(.*)"
AUTH_LINE = r"(\w{3}\s+\d{1,2}\s+\d{2}:\d{2}:\d{2})\s+(\S+)\s+(\S+):\s*(.*)"
SSH_LOGIN = r"(Failed|Accepted) \S+ for (?:invalid user )?(\S+) from (\S+) port"

SSH_UNIT = "ssh.service"


def parse_firewall_headers(payloads: DataFrame) -> DataFrame:
    """Parse TCP syslog payloads into ``device``, ``log_type`` and ``message``."""
    raw_logs = read_syslog_payloads(payloads, "tcp")
    return _parse_syslog_fields(
        raw_logs, F.col("raw_log"), FIREWALL_HEADER, ("device", "log_type", "message")
    )


def parse_auth_logs(log_lines: DataFrame) -> DataFrame:
    """Parse authentication log lines into ``host``, ``ident`` and ``message``."""
    auth_lines = log_lines.filter(F.col("feed") == "authlog")
    return _parse_syslog_fields(
        auth_lines,
        trim_whitespace(F.col("line_text")),
        AUTH_LINE,
        ("host", "ident", "message"),
    )


def _parse_syslog_fields(
    records: DataFrame, text: Column, pattern: str, field_names: Sequence[str]
) -> DataFrame:
    parsed_df = with_groups(records, "parsed", text, pattern, ("stamp", *field_names))
    parsed_time = parse_syslog_timestamp(F.col("parsed.stamp"), F.col("received_at"))
    return parsed_df.withColumns(
        {
            "event_time": F.coalesce(parsed_time, "received_at"),
            "parsed": F.col("parsed").dropFields("stamp"),
        }
    )


def read_journal(log_lines: DataFrame, unit: str = SSH_UNIT) -> DataFrame:
    """Parse a systemd unit's journal entries into the same schema as ``parse_auth_logs``."""
    fields = Fields(["_SYSTEMD_UNIT", "__REALTIME_TIMESTAMP", "_HOSTNAME", "MESSAGE"])
    parsed_time = micros_to_timestamp(as_long(field("__REALTIME_TIMESTAMP")))
    parsed = F.struct(
        field("_HOSTNAME").alias("host"),
        F.lit(None).cast("string").alias("ident"),
        field("MESSAGE").alias("message"),
    )
    return (
        log_lines.filter(F.col("feed") == "journal")
        .transform(with_json_object, "doc", F.col("line_text"), fields)
        .filter(field("_SYSTEMD_UNIT") == unit)
        .withColumns(
            {"parsed": parsed, "event_time": F.coalesce(parsed_time, "received_at")}
        )
        .drop("doc")
    )


def read_auth_feed(log_lines: DataFrame) -> DataFrame:
    """Union the authentication log with the SSH unit's journal, including unparsed lines."""
    return parse_auth_logs(log_lines).unionByName(read_journal(log_lines))


def read_auth_records(log_lines: DataFrame) -> DataFrame:
    """Return the successfully parsed records of ``read_auth_feed`` with ``parsed`` flattened."""
    parsed_df = read_auth_feed(log_lines).filter(F.col("parsed").isNotNull())
    return parsed_df.select("line_id", "feed", "event_time", "parsed.*")


def extract_ssh_logins(records: DataFrame) -> DataFrame:
    """Extract SSH login attempts from auth records, deduplicated within and across feeds."""
    field_names = ("outcome", "username", "source_ip")
    return (
        records.filter(F.col("host").isNotNull())
        .groupBy("event_time", "host", "message")
        .agg(F.min("line_id").alias("line_id"))
        .transform(with_groups, "login", F.col("message"), SSH_LOGIN, field_names)
        .filter(F.col("login").isNotNull())
        .select("line_id", "event_time", "host", "login.*")
    )


def detect_brute_force_logins(
    logins: DataFrame, lookback: timedelta, min_failures: int
) -> DataFrame:
    """Return accepted logins preceded by at least ``min_failures`` failures within ``lookback``.

    Failures are counted per host and source IP.
    """
    window = timeline.TrailingWindow(("host", "source_ip"), "event_time", lookback)
    is_failure = F.col("outcome") == "Failed"
    measures = {
        "failures": timeline.count(is_failure),
        "first_failure": timeline.least(F.when(is_failure, F.col("event_time"))),
    }
    accepted_logins = timeline.trailing_aggregates(
        logins, ~is_failure, window, measures
    )
    suspicious_logins = accepted_logins.filter(F.col("failures") >= min_failures)
    with_user_counts = timeline.trailing_distinct_count(
        suspicious_logins, logins.filter(is_failure), window, "username"
    )
    return with_user_counts.select(
        "line_id",
        "event_time",
        *window.keys,
        "username",
        "failures",
        F.col("distinct_values").alias("users_tried"),
        "first_failure",
    )
